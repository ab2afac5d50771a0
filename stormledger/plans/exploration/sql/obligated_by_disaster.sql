WITH totals AS (
    SELECT disaster_number, round(pa_total_obligated_sum, 2) AS total_obligated FROM pa_rollup
)
SELECT *, row_number() OVER (ORDER BY total_obligated DESC, disaster_number) AS cost_rank
FROM totals
