WITH landed (source_name, written_rows, disasters) AS (
    SELECT 'declarations', count(*), count(DISTINCT disaster_number) FROM ingest_declarations
    UNION ALL
    SELECT 'public_assistance', count(*), count(DISTINCT disaster_number)
    FROM ingest_public_assistance
    UNION ALL
    SELECT 'disaster_summaries', count(*), count(DISTINCT disaster_number)
    FROM ingest_disaster_summaries
)
SELECT
    source_name,
    count(*) FILTER (pulls.outcome = 'complete') AS complete_pulls,
    count(*) FILTER (pulls.outcome <> 'complete') AS failed_pulls,
    coalesce(sum(record_count), 0)::BIGINT AS fetched_rows,
    written_rows,
    disasters,
    CASE WHEN written_rows > 0 THEN 'written' ELSE 'empty' END AS outcome
FROM landed
LEFT JOIN feed_pull_scan AS pulls USING (source_name)
GROUP BY source_name, written_rows, disasters
