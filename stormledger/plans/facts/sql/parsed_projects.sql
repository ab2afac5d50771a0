SELECT * REPLACE (readable_amount(total_obligated) AS total_obligated)
FROM public_assistance
