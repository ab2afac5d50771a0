SELECT
    (SELECT count(*) FROM declarations) AS declaration_rows,
    (SELECT count(*) FROM public_assistance) AS project_rows,
    (SELECT count(*) FROM disaster_summaries) AS summary_rows,
    (SELECT zero_rows FROM obligation_sign_audit) AS zero_obligations,
    (SELECT count(DISTINCT disaster_number) FROM public_assistance) AS disasters_with_projects,
    (SELECT count(*) FROM large_project_disasters) AS large_project_disasters,
    (SELECT count(*) FROM ihp_component_check WHERE NOT matches) AS ihp_mismatches,
    (SELECT count(*) FROM joined_rows) AS joined_rows,
    (SELECT count(*) FROM declarations_without_summary) AS dropped_rows,
    (SELECT count(*) FROM costed_rows) AS fact_rows,
    (SELECT incident_type FROM median_cost_by_type WHERE cost_rank = 1) AS costliest_incident_type
