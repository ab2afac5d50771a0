-- Each accepted line of each file as a map from header name to field, without missing words.
WITH split AS (
    SELECT
        file_id, source_name,
        regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS lines
    FROM csv_files
),
numbered AS (
    SELECT file_id, source_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
),
tokenised AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM numbered
)
SELECT body.file_id, body.source_name, map(header.fields, [
    CASE WHEN NOT list_contains(missing.words, field) THEN field END
    FOR field IN list_resize(body.fields, len(header.fields))
]) AS record
FROM tokenised AS body
JOIN tokenised AS header ON header.file_id = body.file_id AND header.line_no = 1,
    (SELECT list(word) AS words FROM missing_words) AS missing
WHERE body.line_no > 1 AND body.line <> '' AND len(body.fields) <= len(header.fields)
