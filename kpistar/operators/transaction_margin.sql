-- Gross profit and margin per governed invoice line on a real calendar date.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
)
SELECT transaction_id, division_id, product_id, customer_id, currency_id,
       CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(gross_amount + return_amount + adjustment_amount AS DECIMAL(17,2)) AS net_amount,
       cogs,
       CAST(gross_amount + return_amount + adjustment_amount - cogs AS DECIMAL(18,2)) AS gross_profit,
       CASE WHEN gross_amount + return_amount + adjustment_amount = 0 THEN NULL
            ELSE CAST(gross_amount + return_amount + adjustment_amount - cogs AS DOUBLE)
                 / CAST(gross_amount + return_amount + adjustment_amount AS DOUBLE) END AS margin_pct
FROM lines
WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
