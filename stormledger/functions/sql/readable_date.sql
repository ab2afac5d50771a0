-- The UTC timestamp that a text spells, or null.
CASE WHEN regexp_full_match(
    $text,
    ' *\d{4}-\d\d-\d\d([Tt ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *'
) AND NOT starts_with(trim($text), '0000')
THEN try_cast(regexp_extract(upper(trim($text)), '^.{10}(.[\d:.]+)?') AS TIMESTAMP)
    - coalesce(try_cast(regexp_extract($text, ':.*\+(\d\d:\d\d)', 1) AS INTERVAL), INTERVAL 0 HOUR)
    + coalesce(try_cast(regexp_extract($text, ':.*-(\d\d:\d\d)', 1) AS INTERVAL), INTERVAL 0 HOUR)
END
