WITH ranges AS (
    SELECT
        feature,
        CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END::DOUBLE AS x_margin,
        CASE WHEN min(y) = max(y) THEN 0.5 ELSE 0 END::DOUBLE AS y_margin,
        min(x) - x_margin AS x_min, max(x) + x_margin AS x_max,
        min(y) - y_margin AS y_min, max(y) + y_margin AS y_max
    FROM cost_points
    GROUP BY feature
),
binned AS (
    SELECT
        *,
        least(49, floor(50 * (x - x_min) / (x_max - x_min)))::INT AS x_bin,
        least(49, floor(50 * (y - y_min) / (y_max - y_min)))::INT AS y_bin,
        (x_max - x_min) / 50 AS x_width,
        (y_max - y_min) / 50 AS y_width
    FROM cost_points
    JOIN ranges USING (feature)
)
SELECT
    feature, x_bin, y_bin,
    x_min + x_bin * x_width AS x_lo, x_min + (x_bin + 1) * x_width AS x_hi,
    y_min + y_bin * y_width AS y_lo, y_min + (y_bin + 1) * y_width AS y_hi,
    count(*) AS n
FROM binned
GROUP BY ALL
