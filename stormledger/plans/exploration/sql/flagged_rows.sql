SELECT
    *,
    (SELECT threshold FROM extreme_cost_threshold) AS threshold,
    (cost > (SELECT threshold FROM extreme_cost_threshold))::INT AS extreme_flag
FROM grouped_rows
