SELECT
    disaster_number,
    pa_project_count, pa_total_obligated_sum, pa_total_obligated_mean, pa_total_obligated_max,
    coalesce(large, 0) AS large,
    coalesce(small, 0) AS small,
    coalesce(large_project_ratio, 0) AS large_project_ratio
FROM pa_rollup
LEFT JOIN project_size_pivot USING (disaster_number)
