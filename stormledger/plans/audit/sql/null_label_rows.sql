SELECT
    disaster_number, state, incident_type, declaration_type,
    target_pa_cost, target_total_recovery_cost
FROM costed_rows
WHERE cost <= -1
