WITH ranges AS (
    SELECT
        target_name,
        CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
        min(value) - margin AS lo,
        max(value) + margin AS hi
    FROM target_values
    GROUP BY target_name
),
binned AS (
    SELECT target_name, value, least(49, floor(50 * (value - lo) / (hi - lo))) AS bin
    FROM target_values
    JOIN ranges USING (target_name)
),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
SELECT
    target_name,
    bins.bin,
    lo + bins.bin * ((hi - lo) / 50) AS bin_lo,
    lo + (bins.bin + 1) * ((hi - lo) / 50) AS bin_hi,
    count(value) AS n
FROM bins
LEFT JOIN binned USING (target_name, bin)
GROUP BY ALL
