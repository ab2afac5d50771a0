SELECT disaster_number, refresh_id, refreshed_at, COLUMNS('^(log_)?target_')
FROM latest_refreshes
