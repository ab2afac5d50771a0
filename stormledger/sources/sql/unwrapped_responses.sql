-- Each response with whether its body is a JSON object, and that object's records.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text END::JSON AS body
    FROM feed_responses
),
keyed AS (
    SELECT
        *,
        coalesce(json_type(body) = 'OBJECT', false) AS valid_body,
        [k FOR k IN json_keys(body) IF k <> 'metadata' AND json_type(body, '/' || k) = 'ARRAY'][1]
            AS entity_key
    FROM bodies
)
SELECT
    * EXCLUDE (body, body_text),
    coalesce(json_extract(json_extract(body, '/' || entity_key), '$[*]'), []) AS records
FROM keyed
