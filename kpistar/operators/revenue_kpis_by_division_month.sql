-- Revenue measures per division and month on calendar months.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), m AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net, SUM(l.cogs) AS cogs
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), j AS (
    SELECT c.division, c.month, c.net, c.cogs, p.net AS net_py, p.cogs AS cogs_py
    FROM m c LEFT JOIN m p ON p.division = c.division AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
), r AS (
    SELECT *,
      CASE WHEN net_py = 0 THEN NULL
           ELSE CAST(COALESCE(net, 0) - net_py AS DOUBLE) / CAST(net_py AS DOUBLE) END AS yoy,
      CASE WHEN net = 0 THEN NULL ELSE CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) END AS mg,
      CASE WHEN net_py = 0 THEN NULL ELSE CAST(net_py - cogs_py AS DOUBLE) / CAST(net_py AS DOUBLE) END AS mg_py
    FROM j
)
SELECT division, month, net AS net_revenue, net_py AS net_revenue_py, yoy AS yoy_pct,
       CAST(COALESCE(net, 0) - COALESCE(cogs, 0) AS DECIMAL(38,2)) AS gross_profit,
       mg AS gross_margin_pct, (mg - mg_py) * 100 AS gross_margin_yoy_pp,
       CAST(CASE WHEN yoy IS NULL THEN 0 WHEN yoy < -0.10 THEN -1 WHEN yoy < 0 THEN 0 ELSE 1 END AS INTEGER)
           AS revenue_trend_status
FROM r
