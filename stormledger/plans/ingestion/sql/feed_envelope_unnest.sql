-- The layout of record_json is free, so compare it as parsed JSON.
SELECT
    response_id, record_index, source_name, entity_key, disaster_number,
    coalesce(record::VARCHAR, 'null') AS record_json
FROM feed_records
WHERE status_code = 200
