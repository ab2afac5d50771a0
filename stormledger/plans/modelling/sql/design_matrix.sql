WITH dummies AS (
    SELECT coalesce(list({'name': column_name, 'level': category} ORDER BY slot), []) AS levels
    FROM one_hot_levels
    WHERE slot IS NOT NULL
)
SELECT
    disaster_number,
    [
        coalesce(number, 0)::DOUBLE FOR number IN [
            declaration_year, declaration_month, declaration_quarter,
            declaration_lag_days, incident_open_flag, state_disaster_frequency
        ]
    ] || [
        coalesce(dummy.level = CASE dummy.name
            WHEN 'state' THEN state
            WHEN 'incident_type' THEN incident_type
            ELSE declaration_type
        END, false)::DOUBLE FOR dummy IN levels
    ] AS features,
    coalesce(log_cost, 0) AS label
FROM costed_rows, dummies
