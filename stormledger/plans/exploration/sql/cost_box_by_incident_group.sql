SELECT category AS incident_group, * EXCLUDE (dimension, category)
FROM cost_boxes
WHERE dimension = 'incident_group'
