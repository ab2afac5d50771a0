SELECT target_name, value
FROM (UNPIVOT (FROM costed_rows) ON COLUMNS('^(log_)?target_') INTO NAME target_name VALUE value)
