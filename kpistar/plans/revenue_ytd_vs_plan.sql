-- Company fiscal YTD revenue against the plan, month by month.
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
), spine AS (
    SELECT CAST(unnest(generate_series(CAST(make_date(year(DATE '${month}' + INTERVAL 6 MONTH) - 1, 7, 1) AS DATE),
                                       DATE '${month}', INTERVAL 1 MONTH)) AS DATE) AS month
), a AS (SELECT month, SUM(net_revenue) AS actual FROM rv GROUP BY ALL),
pl AS (SELECT month, SUM(plan_amount) AS plan FROM revenue_plan GROUP BY ALL),
j AS (
    SELECT s.month, a.actual, CAST(pl.plan AS DECIMAL(38,2)) AS plan
    FROM spine s LEFT JOIN a ON a.month = s.month LEFT JOIN pl ON pl.month = s.month
), r AS (
    SELECT *, SUM(actual) OVER (ORDER BY month) AS actual_ytd, SUM(plan) OVER (ORDER BY month) AS plan_ytd FROM j
)
SELECT month, actual, plan, actual_ytd, plan_ytd, actual_ytd - plan_ytd AS variance_ytd,
       CASE WHEN plan_ytd = 0 THEN NULL ELSE CAST(actual_ytd AS DOUBLE) / CAST(plan_ytd AS DOUBLE) END AS attainment_pct
FROM r
