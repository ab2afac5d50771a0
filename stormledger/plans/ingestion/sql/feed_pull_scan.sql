WITH offsets AS (
    SELECT source_name, pull_id, unnest(range(count(*) + 1)) * 1000 AS page_skip
    FROM feed_responses
    GROUP BY source_name, pull_id
),
asked AS (SELECT DISTINCT source_name, pull_id, page_skip, true AS was_asked FROM feed_responses),
pages AS (
    SELECT source_name, pull_id, page_skip, len(records) AS size, CASE
        WHEN was_asked IS NULL THEN 'missing_page'
        WHEN status_code IS NULL THEN 'busy'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN NOT valid_body THEN 'bad_body'
        WHEN size = 0 THEN 'complete'
    END AS stop
    FROM offsets
    LEFT JOIN asked USING (source_name, pull_id, page_skip)
    LEFT JOIN page_answers USING (source_name, pull_id, page_skip)
),
running AS (
    SELECT *, sum(size) OVER (PARTITION BY source_name, pull_id ORDER BY page_skip) AS so_far
    FROM pages
)
SELECT
    source_name, pull_id,
    arg_min(stop, page_skip) AS outcome,
    min(page_skip) AS stop_skip,
    CASE WHEN outcome = 'complete' THEN arg_min(so_far, page_skip) ELSE 0 END::BIGINT
        AS record_count
FROM running
WHERE stop IS NOT NULL
GROUP BY source_name, pull_id
