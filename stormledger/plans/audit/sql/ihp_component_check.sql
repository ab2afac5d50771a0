SELECT
    disaster_number,
    total_amount_ihp_approved AS ihp,
    total_amount_ona_approved AS ona,
    total_amount_ha_approved AS ha,
    round(ihp - coalesce(ona, 0) - coalesce(ha, 0), 2) + 0 AS difference,
    difference = 0 AS matches
FROM parsed_summaries
WHERE ihp IS NOT NULL
