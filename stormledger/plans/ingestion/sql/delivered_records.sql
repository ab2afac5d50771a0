SELECT *, readable_date(declaration_date) >= TIMESTAMP '2010-01-01' AS in_scope
FROM feed_records
JOIN feed_pull_scan USING (source_name, pull_id)
WHERE outcome = 'complete'
    AND page_skip < stop_skip
    AND response_id IN (SELECT response_id FROM page_answers)
