SELECT disaster_number, state, incident_type, target_total_recovery_cost
FROM costed_rows
WHERE state IN (SELECT state FROM top_state_costs)
