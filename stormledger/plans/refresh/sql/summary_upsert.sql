WITH applied AS (SELECT * FROM latest_refreshes SEMI JOIN declarations USING (disaster_number))
SELECT *, NULL::BIGINT AS refresh_id, 'kept' AS merge_action
FROM parsed_summaries
ANTI JOIN applied USING (disaster_number)
UNION ALL
SELECT disaster_number, COLUMNS('^total_'), refresh_id, CASE
    WHEN disaster_number IN (SELECT disaster_number FROM disaster_summaries) THEN 'updated'
    ELSE 'inserted'
END
FROM applied
