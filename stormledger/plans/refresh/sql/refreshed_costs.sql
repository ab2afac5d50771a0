-- Every distinct refresh with its amounts parsed and its cost targets.
WITH parsed AS (
    SELECT DISTINCT
        refresh_id, disaster_number, refreshed_at,
        readable_amount(total_amount_ihp_approved) AS total_amount_ihp_approved,
        readable_amount(total_amount_ha_approved) AS total_amount_ha_approved,
        readable_amount(total_amount_ona_approved) AS total_amount_ona_approved,
        readable_amount(total_obligated_amount_pa) AS total_obligated_amount_pa,
        readable_amount(total_obligated_amount_hmgp) AS total_obligated_amount_hmgp
    FROM summary_refreshes
)
SELECT
    *,
    coalesce(total_obligated_amount_pa, 0) AS target_pa_cost,
    coalesce(total_amount_ihp_approved, 0) + coalesce(total_obligated_amount_pa, 0)
        + coalesce(total_obligated_amount_hmgp, 0) AS target_total_recovery_cost,
    CASE WHEN target_pa_cost > -1 THEN ln(1 + target_pa_cost) END AS log_target_pa_cost,
    CASE WHEN target_total_recovery_cost > -1 THEN ln(1 + target_total_recovery_cost) END
        AS log_target_total_cost
FROM parsed
