-- Price against mix within each product line, year over year: prices are compared per product, then summed.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f WHERE NOT f.is_intercompany AND NOT f.is_test_data
), cells AS (
    SELECT dv.division, p.product_line, c.currency_code, l.product_id, CAST(date_trunc('month', l.d) AS DATE) AS month,
           COALESCE(SUM(l.gross_amount + l.return_amount + l.adjustment_amount), 0) AS n, COALESCE(SUM(l.quantity), 0) AS u
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), sides AS (
    SELECT division, product_line, currency_code, product_id, month, n AS n1, u AS u1, 0 AS n0, 0 AS u0 FROM cells
    UNION ALL
    SELECT division, product_line, currency_code, product_id, CAST(month + INTERVAL 12 MONTH AS DATE), 0, 0, n, u FROM cells
), products AS (
    SELECT division, product_line, currency_code, product_id, month,
           SUM(n1) AS n1, CAST(SUM(u1) AS DOUBLE) AS u1, SUM(n0) AS n0, CAST(SUM(u0) AS DOUBLE) AS u0
    FROM sides WHERE month <= (SELECT MAX(month) FROM cells) GROUP BY ALL
), groups AS (
    SELECT division, product_line, currency_code, month, SUM(n1) AS n1, SUM(n0) AS n0, SUM(u1) AS u1, SUM(u0) AS u0,
           COALESCE(SUM((CAST(n1 AS DOUBLE) / u1 - CAST(n0 AS DOUBLE) / u0) * u0) FILTER (WHERE u1 <> 0 AND u0 <> 0), 0) AS price_effect
    FROM products GROUP BY ALL
), effects AS (
    SELECT *, CASE WHEN u0 = 0 THEN 0 ELSE (u1 - u0) * CAST(n0 AS DOUBLE) / u0 END AS volume_effect FROM groups
)
SELECT division, product_line, currency_code, month, n1 AS net_revenue, n0 AS net_revenue_py, price_effect, volume_effect,
       CAST(n1 - n0 AS DOUBLE) - price_effect - volume_effect AS mix_effect
FROM effects
