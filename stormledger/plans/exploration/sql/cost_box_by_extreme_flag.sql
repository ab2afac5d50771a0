SELECT category::INT AS extreme_flag, * EXCLUDE (dimension, category)
FROM cost_boxes
WHERE dimension = 'extreme_flag'
