SELECT
    fact_rows,
    (SELECT min(declaration_year) FROM costed_rows) AS first_year,
    (SELECT max(declaration_year) FROM costed_rows) AS last_year,
    (SELECT category FROM category_counts WHERE dimension = 'incident_type' AND count_rank = 1)
        AS top_incident_type,
    (SELECT state FROM top_state_costs WHERE count_rank = 1) AS top_state,
    (SELECT state FROM top_state_costs ORDER BY mean_cost DESC, state LIMIT 1)
        AS costliest_top_state,
    (SELECT declaration_year FROM mean_cost_by_year ORDER BY mean_cost DESC, 1 LIMIT 1)
        AS peak_year,
    threshold AS extreme_threshold,
    extreme_rows
FROM extreme_cost_threshold
