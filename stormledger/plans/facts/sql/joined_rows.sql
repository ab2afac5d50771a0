SELECT *
FROM declaration_features
LEFT JOIN cost_targets USING (disaster_number)
LEFT JOIN pa_rollup USING (disaster_number)
LEFT JOIN project_size_pivot USING (disaster_number)
