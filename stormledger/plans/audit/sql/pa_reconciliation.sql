SELECT
    disaster_number,
    total_obligated_amount_pa AS summary_pa,
    round(pa_total_obligated_sum, 2) AS project_sum,
    round(summary_pa - project_sum, 2) + 0 AS difference,
    difference = 0 AS matches
FROM joined_rows
