SELECT
    incident_type,
    count(*) AS n,
    median(cost) AS median_cost,
    row_number() OVER (ORDER BY median(cost) DESC, incident_type)::INT AS cost_rank
FROM costed_rows
WHERE incident_type IS NOT NULL
GROUP BY incident_type
