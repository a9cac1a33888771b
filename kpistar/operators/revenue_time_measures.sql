-- Fiscal YTD, QTD and trailing 12-month revenue per division on a complete
-- calendar month spine.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), m AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), spine AS (
    SELECT d.division, CAST(s.month AS DATE) AS month
    FROM (SELECT DISTINCT division FROM m) d,
         (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM m) s
), g AS (
    SELECT s.division, s.month, m.net,
           year(s.month + INTERVAL 6 MONTH) AS fy, quarter(s.month + INTERVAL 6 MONTH) AS fq
    FROM spine s LEFT JOIN m ON m.division = s.division AND m.month = s.month
)
SELECT division, month, net AS net_revenue,
       SUM(net) OVER (PARTITION BY division, fy ORDER BY month) AS net_revenue_ytd,
       SUM(net) OVER (PARTITION BY division, fy, fq ORDER BY month) AS net_revenue_qtd,
       SUM(net) OVER (PARTITION BY division ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
           AS net_revenue_r12m
FROM g
