-- Every record of every response, with the fields of all three sources as columns.
WITH elements AS (
    SELECT
        response_id, source_name, pull_id, page_skip, status_code, entity_key,
        unnest(records) AS record,
        (generate_subscripts(records, 1) - 1)::INT AS record_index
    FROM unwrapped_responses
),
fields AS (
    SELECT
        *,
        CASE WHEN json_type(record, '$.disasterNumber') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.disasterNumber' AS BIGINT) END AS disaster_number,
        CASE WHEN json_type(record, '$.pwNumber') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.pwNumber' AS BIGINT) END AS pw_number,
        nullif(record ->> '$.state', '') AS state,
        nullif(record ->> '$.incidentType', '') AS incident_type,
        nullif(record ->> '$.declarationDate', '') AS declaration_date,
        nullif(record ->> '$.incidentBeginDate', '') AS incident_begin_date,
        nullif(record ->> '$.incidentEndDate', '') AS incident_end_date,
        nullif(record ->> '$.declarationType', '') AS declaration_type,
        nullif(record ->> '$.stateNumberCode', '') AS state_number_code,
        nullif(record ->> '$.totalObligated', '') AS total_obligated,
        nullif(record ->> '$.projectSize', '') AS project_size,
        nullif(record ->> '$.totalAmountIhpApproved', '') AS total_amount_ihp_approved,
        nullif(record ->> '$.totalAmountHaApproved', '') AS total_amount_ha_approved,
        nullif(record ->> '$.totalAmountOnaApproved', '') AS total_amount_ona_approved,
        nullif(record ->> '$.totalObligatedAmountPa', '') AS total_obligated_amount_pa,
        nullif(record ->> '$.totalObligatedAmountHmgp', '') AS total_obligated_amount_hmgp
    FROM elements
)
SELECT * REPLACE (
    readable_amount(total_obligated) AS total_obligated,
    readable_amount(total_amount_ihp_approved) AS total_amount_ihp_approved,
    readable_amount(total_amount_ha_approved) AS total_amount_ha_approved,
    readable_amount(total_amount_ona_approved) AS total_amount_ona_approved,
    readable_amount(total_obligated_amount_pa) AS total_obligated_amount_pa,
    readable_amount(total_obligated_amount_hmgp) AS total_obligated_amount_hmgp
)
FROM fields
