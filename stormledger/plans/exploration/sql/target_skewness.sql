WITH names (target_name) AS (
    VALUES
        ('target_pa_cost'), ('target_total_recovery_cost'),
        ('log_target_pa_cost'), ('log_target_total_cost')
),
centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY target_name) AS deviation FROM target_values
)
SELECT
    target_name,
    count(value) AS n,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    CASE WHEN min(value) < max(value) THEN avg(deviation ^ 3) / std_value ^ 3 END AS skew_value
FROM names
LEFT JOIN centred USING (target_name)
GROUP BY target_name
