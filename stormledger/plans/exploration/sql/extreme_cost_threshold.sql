WITH sorted AS (
    SELECT list(cost ORDER BY cost) AS costs, count(*) AS n, 0.99 * (n - 1) AS position
    FROM costed_rows
),
neighbours AS (
    SELECT
        *,
        costs[floor(position)::BIGINT + 1] AS below,
        costs[ceil(position)::BIGINT + 1] AS above
    FROM sorted
),
interpolated AS (
    SELECT n, below + (above - below) * (position - floor(position)) AS threshold FROM neighbours
)
SELECT
    n AS fact_rows,
    threshold,
    (SELECT count(*) FROM costed_rows WHERE cost > threshold) AS extreme_rows
FROM interpolated
