-- Monthly revenue and units per division and product line under the
-- division, channel and month-range slicers.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
      AND f.customer_id IN (SELECT customer_id FROM dim_customer WHERE channel IN (${channels}))
)
SELECT dv.division, p.product_line, CAST(date_trunc('month', l.d) AS DATE) AS month,
       SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net_revenue,
       CAST(SUM(l.quantity) AS BIGINT) AS units
FROM lines l
JOIN dim_division dv ON l.division_id = dv.division_id
JOIN dim_product p ON l.product_id = p.product_id
WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
  AND dv.division IN (${divisions})
  AND CAST(date_trunc('month', l.d) AS DATE) BETWEEN DATE '${month_from}' AND DATE '${month_to}'
GROUP BY ALL
