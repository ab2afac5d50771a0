SELECT
    disaster_number,
    total_amount_ihp_approved,
    total_amount_ha_approved,
    total_amount_ona_approved,
    total_obligated_amount_pa,
    total_obligated_amount_hmgp
FROM delivered_records
WHERE source_name = 'disaster_summaries'
