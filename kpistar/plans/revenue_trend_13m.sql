-- Thirteen months of company revenue with prior year and month-over-month change.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), rv AS (
    SELECT dv.division, dv.region, p.product_line, p.therapeutic_class,
           CAST(date_trunc('month', l.d) AS DATE) AS month,
           CAST(year(l.d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
           CAST(quarter(l.d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_quarter,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net_revenue,
           SUM(l.cogs) AS cogs, CAST(SUM(l.quantity) AS BIGINT) AS units_sold
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), t AS (SELECT month, SUM(net_revenue) AS net FROM rv GROUP BY ALL),
spine AS (
    SELECT CAST(unnest(generate_series(CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE), DATE '${month}',
                                       INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT s.month, c.net AS net_revenue, p.net AS net_revenue_py, c.net - m.net AS mom_change,
       CASE WHEN p.net = 0 THEN NULL ELSE CAST(COALESCE(c.net, 0) - p.net AS DOUBLE) / CAST(p.net AS DOUBLE) END AS yoy_pct
FROM spine s
LEFT JOIN t c ON c.month = s.month
LEFT JOIN t p ON p.month = CAST(s.month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN t m ON m.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
