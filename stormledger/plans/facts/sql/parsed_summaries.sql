SELECT
    disaster_number,
    readable_amount(total_amount_ihp_approved) AS total_amount_ihp_approved,
    readable_amount(total_amount_ha_approved) AS total_amount_ha_approved,
    readable_amount(total_amount_ona_approved) AS total_amount_ona_approved,
    readable_amount(total_obligated_amount_pa) AS total_obligated_amount_pa,
    readable_amount(total_obligated_amount_hmgp) AS total_obligated_amount_hmgp
FROM disaster_summaries
