SELECT disaster_number, count(*) AS declaration_rows, count(*) OVER () AS total_disasters
FROM declarations
WHERE disaster_number IS NOT NULL
GROUP BY disaster_number
