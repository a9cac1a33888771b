-- The revenue view as a division head sees it: only the division named by
-- the user, with the month rank recomputed among the visible rows.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), dated AS (
    SELECT *, CAST(date_trunc('month', d) AS DATE) AS month,
           CAST(year(d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year
    FROM lines WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), base AS (
    SELECT dv.division, dv.region, p.product_line, p.therapeutic_class, f.fiscal_year, f.month,
           SUM(f.gross_amount + f.return_amount + f.adjustment_amount) AS net_revenue, SUM(f.cogs) AS cogs
    FROM dated f
    JOIN dim_division dv ON f.division_id = dv.division_id
    JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY ALL
), view_ AS (
    SELECT *,
       CASE WHEN net_revenue IS NULL OR cogs IS NULL THEN NULL
            WHEN net_revenue = 0 THEN 0.0
            ELSE CAST(net_revenue - cogs AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS gross_margin_pct,
       LAG(net_revenue, 12) OVER (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class)
           AS net_revenue_py,
       SUM(net_revenue) OVER (PARTITION BY division, product_line, fiscal_year
                              ORDER BY month, region, therapeutic_class
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_revenue_ytd
    FROM base
)
SELECT division, region, product_line, therapeutic_class, month, net_revenue, gross_margin_pct,
       net_revenue_py, net_revenue_ytd,
       CAST(RANK() OVER (PARTITION BY month ORDER BY net_revenue DESC NULLS FIRST) AS INTEGER)
           AS division_revenue_rank
FROM view_ WHERE division = '${secured_user}'
