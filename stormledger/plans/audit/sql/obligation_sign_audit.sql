SELECT
    count(*) AS project_rows,
    count(*) FILTER (total_obligated > 0) AS positive_rows,
    count(*) FILTER (total_obligated = 0) AS zero_rows,
    count(*) FILTER (total_obligated < 0) AS negative_rows,
    count(*) FILTER (total_obligated IS NULL) AS missing_rows,
    min(total_obligated) AS min_obligated
FROM parsed_projects
