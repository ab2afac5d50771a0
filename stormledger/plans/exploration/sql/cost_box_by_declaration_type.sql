SELECT category AS declaration_type, * EXCLUDE (dimension, category)
FROM cost_boxes
WHERE dimension = 'declaration_type'
