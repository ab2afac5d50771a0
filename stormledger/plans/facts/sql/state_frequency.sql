SELECT state, count(disaster_number) AS state_disaster_frequency
FROM declarations
WHERE state IS NOT NULL
GROUP BY state
