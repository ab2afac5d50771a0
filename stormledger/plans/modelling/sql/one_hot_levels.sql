WITH levels AS (
    SELECT
        *,
        category > min(category) OVER (PARTITION BY dimension) AS is_dummy,
        list_position(['state', 'incident_type', 'declaration_type'], dimension) AS place
    FROM category_counts
    WHERE dimension <> 'incident_group'
)
SELECT
    dimension AS column_name,
    category,
    n,
    CASE WHEN is_dummy THEN dimension || '_' || category END AS feature,
    CASE WHEN is_dummy
        THEN 5 + row_number() OVER (PARTITION BY is_dummy ORDER BY place, category)
    END::INT AS slot
FROM levels
