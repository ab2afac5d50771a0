SELECT
    disaster_number,
    count(pw_number) AS pa_project_count,
    coalesce(fsum(total_obligated), 0) AS pa_total_obligated_sum,
    favg(total_obligated) AS pa_total_obligated_mean,
    median(total_obligated) AS pa_total_obligated_median,
    max(total_obligated) AS pa_total_obligated_max
FROM parsed_projects
WHERE disaster_number IS NOT NULL
GROUP BY disaster_number
