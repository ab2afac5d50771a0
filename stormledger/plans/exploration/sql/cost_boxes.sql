-- Box statistics of log cost for every category, as text, of the four groupings.
WITH categories AS (
    SELECT log_cost, COLUMNS('^(incident_group|declaration_(month|type)|extreme_flag)$')::VARCHAR
    FROM flagged_rows
    WHERE log_cost IS NOT NULL
),
points AS (UNPIVOT categories ON COLUMNS(* EXCLUDE log_cost) INTO NAME dimension VALUE category),
boxes AS (
    SELECT
        dimension, category,
        quantile_cont(log_cost, 0.25) AS q1,
        quantile_cont(log_cost, 0.5) AS median,
        quantile_cont(log_cost, 0.75) AS q3
    FROM points
    GROUP BY ALL
),
marked AS (
    SELECT *, log_cost BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM points
    JOIN boxes USING (dimension, category)
)
SELECT
    dimension, category, count(*) AS n, q1, median, q3,
    least(q1, min(log_cost) FILTER (inside)) AS whisker_low,
    greatest(q3, max(log_cost) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM marked
GROUP BY dimension, category, q1, median, q3
