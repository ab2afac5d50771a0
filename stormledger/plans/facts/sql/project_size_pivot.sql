SELECT
    disaster_number,
    count(pw_number) FILTER (lower(project_size) = 'large') AS large,
    count(pw_number) FILTER (lower(project_size) = 'small') AS small,
    coalesce(large / nullif(large + small, 0), 0) AS large_project_ratio
FROM public_assistance
WHERE disaster_number IS NOT NULL AND project_size IS NOT NULL
GROUP BY disaster_number
