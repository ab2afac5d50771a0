SELECT
    refresh_id, disaster_number, refreshed_at,
    target_total_recovery_cost AS refreshed_cost,
    threshold,
    disaster_number NOT IN (SELECT disaster_number FROM extreme_events) AS newly_extreme
FROM refreshed_costs
SEMI JOIN declarations USING (disaster_number)
JOIN extreme_cost_threshold ON target_total_recovery_cost > threshold
