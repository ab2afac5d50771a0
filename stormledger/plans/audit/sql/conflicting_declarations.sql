WITH texts AS (
    SELECT disaster_number, COLUMNS('^state$|_type$|_date$')::VARCHAR
    FROM declaration_features
    WHERE disaster_number IS NOT NULL
)
SELECT
    disaster_number,
    name AS column_name,
    count(DISTINCT value) AS variants,
    count(*) - list_max(map_values(histogram(value)))::BIGINT AS dissenting_rows
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE disaster_number))
GROUP BY disaster_number, name
HAVING variants > 1
