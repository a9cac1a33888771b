-- Facts whose rows loaded on the check day differ from all earlier rows by
-- more than 10%, or are zero.
WITH c AS (
    SELECT 'fact_revenue' AS table_name,
           COUNT(*) FILTER (WHERE _loaded_at >= CAST(CAST(TIMESTAMP '${as_of}' AS DATE) AS TIMESTAMP)) AS current_count,
           COUNT(*) FILTER (WHERE _loaded_at < CAST(CAST(TIMESTAMP '${as_of}' AS DATE) AS TIMESTAMP)) AS prior_count
    FROM fact_revenue WHERE _loaded_at <= TIMESTAMP '${as_of}'
    UNION ALL
    SELECT 'fact_opex',
           COUNT(*) FILTER (WHERE _loaded_at >= CAST(CAST(TIMESTAMP '${as_of}' AS DATE) AS TIMESTAMP)),
           COUNT(*) FILTER (WHERE _loaded_at < CAST(CAST(TIMESTAMP '${as_of}' AS DATE) AS TIMESTAMP))
    FROM fact_opex WHERE _loaded_at <= TIMESTAMP '${as_of}'
)
SELECT table_name, CAST(current_count AS BIGINT) AS current_count, CAST(prior_count AS BIGINT) AS prior_count
FROM c WHERE abs(current_count - prior_count) > prior_count * 0.10 OR current_count = 0
