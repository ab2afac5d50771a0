SELECT *
FROM refreshed_costs
QUALIFY 1 = row_number() OVER (
    PARTITION BY disaster_number ORDER BY refreshed_at DESC, refresh_id DESC
)
