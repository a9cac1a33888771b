-- Governed monthly net revenue per division over the current version of
-- each invoice line (its latest load).
WITH cur AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM fact_revenue
    ORDER BY transaction_id, _loaded_at DESC NULLS LAST, division_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             currency_id DESC NULLS LAST, date_key DESC NULLS LAST, gross_amount DESC NULLS LAST, return_amount DESC NULLS LAST,
             adjustment_amount DESC NULLS LAST, cogs DESC NULLS LAST, quantity DESC NULLS LAST, is_intercompany DESC NULLS LAST, is_test_data DESC NULLS LAST
), l AS (
    SELECT division_id, CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d,
           gross_amount + return_amount + adjustment_amount AS net
    FROM cur WHERE NOT is_intercompany AND NOT is_test_data
)
SELECT division_id, CAST(date_trunc('month', d) AS DATE) AS month, SUM(net) AS net_revenue,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM l WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
GROUP BY ALL
