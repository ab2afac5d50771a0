SELECT *, count(*) OVER () AS total_disasters
FROM project_size_pivot
WHERE large_project_ratio > 0.5
