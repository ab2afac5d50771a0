SELECT
    name AS dimension,
    value AS category,
    count(*) AS n,
    row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INT AS count_rank
FROM (UNPIVOT (FROM grouped_rows) ON incident_type, incident_group, state, declaration_type)
GROUP BY name, value
