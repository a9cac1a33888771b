-- OPEX grains loaded more than once.
SELECT cost_center_id, expense_category, date_key, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM fact_opex GROUP BY ALL HAVING COUNT(*) > 1
