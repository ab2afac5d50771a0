SELECT
    disaster_number,
    CASE
        WHEN d.n IS NULL THEN 'undeclared'
        WHEN s.n IS NULL THEN 'no_summary'
        WHEN s.n > 1 THEN 'repeated_summary'
    END AS finding,
    coalesce(d.n, 0) AS declaration_rows,
    coalesce(s.n, 0) AS summary_rows,
    coalesce(p.n, 0) AS project_rows
FROM (SELECT disaster_number, count(*) AS n FROM declarations GROUP BY ALL) AS d
FULL JOIN (SELECT disaster_number, count(*) AS n FROM disaster_summaries GROUP BY ALL) AS s
    USING (disaster_number)
FULL JOIN (SELECT disaster_number, count(*) AS n FROM public_assistance GROUP BY ALL) AS p
    USING (disaster_number)
WHERE disaster_number IS NOT NULL AND finding IS NOT NULL
