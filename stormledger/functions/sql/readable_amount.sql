-- The finite number that a text spells, or null.
CASE WHEN regexp_full_match($text, ' *[+-]?(\d+\.?\d*|\.\d+)([Ee][+-]?\d+)? *')
    AND isfinite(try_cast($text AS DOUBLE))
THEN try_cast($text AS DOUBLE) END
