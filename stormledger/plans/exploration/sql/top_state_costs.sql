SELECT
    state,
    row_number() OVER (ORDER BY count(*) DESC, state)::INT AS count_rank,
    count(*) AS n,
    avg(cost) AS mean_cost
FROM costed_rows
WHERE state IS NOT NULL
GROUP BY state
QUALIFY count_rank <= 10
