-- Each page's answer: the first of its first five responses that was not busy.
WITH attempts AS (
    SELECT * FROM unwrapped_responses
    QUALIFY
        row_number() OVER (PARTITION BY source_name, pull_id, page_skip ORDER BY response_id) <= 5
)
SELECT * FROM attempts
WHERE status_code NOT IN (429, 503) AND page_skip >= 0 AND page_skip % 1000 = 0
QUALIFY row_number() OVER (PARTITION BY source_name, pull_id, page_skip ORDER BY response_id) = 1
