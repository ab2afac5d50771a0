SELECT incident_group, count(*) AS n
FROM flagged_rows
WHERE extreme_flag = 1
GROUP BY incident_group
