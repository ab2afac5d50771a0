WITH ordered AS (
    SELECT
        *,
        row_number() OVER (ORDER BY disaster_number, summary_pa NULLS LAST) AS place,
        greatest(count(*) OVER () - 20, 0) AS before_tail
    FROM pa_reconciliation
    WHERE disaster_number IS NOT NULL
)
SELECT 'head' AS edge, place::INT AS row_no, disaster_number, summary_pa, project_sum
FROM ordered WHERE place <= 20
UNION ALL
SELECT 'tail', (place - before_tail)::INT, disaster_number, summary_pa, project_sum
FROM ordered WHERE place > before_tail
