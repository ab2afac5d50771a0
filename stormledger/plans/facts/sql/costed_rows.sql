-- The fact rows without project features, with short names for the total cost and its log.
SELECT *, target_total_recovery_cost AS cost, log_target_total_cost AS log_cost
FROM declaration_features
JOIN cost_targets USING (disaster_number)
