-- Change in summed returns against the previous row of each series.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), cells AS (
    SELECT dv.division, p.product_line, CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.return_amount) AS returns
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), lagged AS (
    SELECT *, LAG(returns) OVER (PARTITION BY division, product_line ORDER BY month) AS returns_pp
    FROM cells
)
SELECT division, product_line, month, returns, returns_pp,
       COALESCE(returns, 0) - COALESCE(returns_pp, 0) AS returns_effect
FROM lagged
