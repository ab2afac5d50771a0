SELECT *
FROM declarations
ANTI JOIN disaster_summaries USING (disaster_number)
