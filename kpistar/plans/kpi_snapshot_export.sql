-- The revenue view for the month before the check time, with company-wide
-- OPEX totals repeated on every row.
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
), v AS (
    SELECT *,
       CASE WHEN net_revenue IS NULL OR cogs IS NULL THEN NULL WHEN net_revenue = 0 THEN 0.0
            ELSE CAST(net_revenue - cogs AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS gross_margin_pct,
       LAG(net_revenue, 12) OVER w AS net_revenue_py,
       SUM(net_revenue) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS net_revenue_r12m,
       SUM(net_revenue) OVER (PARTITION BY division, product_line, fiscal_year
                              ORDER BY month, region, therapeutic_class
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_revenue_ytd
    FROM base
    WINDOW w AS (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class)
), m AS (SELECT CAST(date_trunc('month', TIMESTAMP '${as_of}') - INTERVAL 1 MONTH AS DATE) AS month),
ox AS (
    SELECT SUM(f.actual_amount) AS a, SUM(f.budget_amount) AS b
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id, m
    WHERE NOT f.is_test_data
      AND CAST(date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS DATE) = m.month
)
SELECT v.division, v.month, v.net_revenue, v.cogs, v.gross_margin_pct, v.net_revenue_ytd, v.net_revenue_r12m,
       v.net_revenue_py, CAST(ox.a AS DECIMAL(38,2)) AS actual_opex_total,
       CAST(ox.b AS DECIMAL(38,2)) AS budget_opex_total, CAST(ox.a - ox.b AS DECIMAL(38,2)) AS opex_variance,
       TIMESTAMP '${as_of}' AS snapshot_timestamp
FROM v, m, ox WHERE v.month = m.month
ORDER BY v.division, v.product_line NULLS FIRST, v.region, v.therapeutic_class
