-- Fiscal quarter-to-date net revenue for every row of the revenue view.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), dated AS (
    SELECT *, CAST(date_trunc('month', d) AS DATE) AS month,
           CAST(year(d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
           CAST(quarter(d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_quarter
    FROM lines WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), base AS (
    SELECT dv.division, dv.region, p.product_line, p.therapeutic_class,
           f.fiscal_year, f.fiscal_quarter, f.month,
           SUM(f.gross_amount + f.return_amount + f.adjustment_amount) AS net_revenue
    FROM dated f
    JOIN dim_division dv ON f.division_id = dv.division_id
    JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY ALL
)
SELECT division, region, product_line, therapeutic_class, month, fiscal_year, fiscal_quarter,
       net_revenue,
       SUM(net_revenue) OVER (PARTITION BY division, product_line, fiscal_year, fiscal_quarter
                              ORDER BY month, region, therapeutic_class
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_revenue_qtd
FROM base
