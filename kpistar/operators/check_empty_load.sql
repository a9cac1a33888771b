-- One row when nothing was loaded into the revenue fact on the check day.
SELECT CAST(COUNT(*) AS BIGINT) AS cnt FROM fact_revenue
WHERE _loaded_at >= CAST(CAST(TIMESTAMP '${as_of}' AS DATE) AS TIMESTAMP) AND _loaded_at <= TIMESTAMP '${as_of}'
HAVING COUNT(*) = 0
