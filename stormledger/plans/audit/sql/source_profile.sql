WITH present AS (
    SELECT 'declarations' AS table_name, (SELECT count(*) FROM declarations) AS row_count,
        row_number() OVER () AS position, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM declarations) ON COLUMNS(*))
    UNION ALL
    SELECT 'public_assistance', (SELECT count(*) FROM public_assistance), row_number() OVER (), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM public_assistance) ON COLUMNS(*))
    UNION ALL
    SELECT 'disaster_summaries', (SELECT count(*) FROM disaster_summaries), row_number() OVER (), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM disaster_summaries) ON COLUMNS(*))
)
SELECT
    table_name,
    name AS column_name,
    position::INT AS column_index,
    CASE WHEN name IN ('disaster_number', 'pw_number') THEN 'bigint' ELSE 'string' END AS data_type,
    row_count,
    value AS non_null_count,
    row_count - value AS null_count
FROM present
