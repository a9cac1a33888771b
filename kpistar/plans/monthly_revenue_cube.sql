-- Governed invoice lines on a real calendar date, summed per month, division, product and currency id.
WITH lines AS (
    SELECT *, CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue WHERE NOT is_intercompany AND NOT is_test_data
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, division_id, product_id, currency_id,
       SUM(gross_amount) AS gross_revenue, SUM(return_amount) AS returns, SUM(adjustment_amount) AS adjustments,
       SUM(gross_amount + return_amount + adjustment_amount) AS net_revenue, SUM(cogs) AS cogs,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS line_count
FROM lines WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
GROUP BY ALL
