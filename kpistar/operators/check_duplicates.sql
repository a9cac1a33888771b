-- The first 20 repeated transaction ids in id order.
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM fact_revenue GROUP BY transaction_id HAVING COUNT(*) > 1
ORDER BY transaction_id LIMIT 20
