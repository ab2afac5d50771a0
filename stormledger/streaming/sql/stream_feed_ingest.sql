SELECT
    pull_id, page_skip, record_index,
    pw_number, disaster_number, state_number_code, incident_type, total_obligated, project_size
FROM feed_records
WHERE readable_date(declaration_date) >= TIMESTAMP '2010-01-01' AND response_id IN (
    SELECT min(response_id)
    FROM unwrapped_responses
    WHERE source_name = 'public_assistance' AND status_code = 200 AND valid_body
    GROUP BY pull_id, page_skip
)
