SELECT
    declaration_year,
    count(*) AS declaration_rows,
    count(*) FILTER (incident_begin_date IS NULL) AS without_begin,
    count(*) FILTER (incident_end_date IS NULL) AS without_end,
    count(*) FILTER (declaration_date < incident_begin_date) AS declared_before_begin,
    count(*) FILTER (incident_end_date < incident_begin_date) AS ended_before_begin
FROM declaration_features
GROUP BY declaration_year
