-- Required fields that are NULL.
WITH c AS (
    SELECT 'fact_revenue.net_revenue nulls' AS check_name,
           COUNT(*) FILTER (WHERE gross_amount + return_amount + adjustment_amount IS NULL) AS null_count
    FROM fact_revenue
    UNION ALL
    SELECT 'fact_revenue.division_id nulls', COUNT(*) FILTER (WHERE division_id IS NULL) FROM fact_revenue
    UNION ALL
    SELECT 'fact_opex.actual_amount nulls', COUNT(*) FILTER (WHERE actual_amount IS NULL) FROM fact_opex
)
SELECT check_name, CAST(null_count AS BIGINT) AS null_count FROM c WHERE null_count > 0
