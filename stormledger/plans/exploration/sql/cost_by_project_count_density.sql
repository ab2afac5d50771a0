SELECT * EXCLUDE feature
FROM cost_densities
WHERE feature = 'pa_project_count'
