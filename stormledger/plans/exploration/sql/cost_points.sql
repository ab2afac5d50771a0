SELECT feature, x, log_target_total_cost AS y
FROM (
    UNPIVOT (FROM fact_table) ON pa_project_count, incident_duration_days INTO NAME feature VALUE x
)
WHERE y IS NOT NULL
