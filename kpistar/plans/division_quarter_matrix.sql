-- Division by fiscal quarter matrix with a monthly sparkline.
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
), m AS (
    SELECT division, month, fiscal_quarter, SUM(net_revenue) AS net_revenue FROM rv
    WHERE fiscal_year = year(DATE '${month}' + INTERVAL 6 MONTH) GROUP BY ALL
)
SELECT division, CAST(year(DATE '${month}' + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
       SUM(net_revenue) FILTER (WHERE fiscal_quarter = 1) AS q1,
       SUM(net_revenue) FILTER (WHERE fiscal_quarter = 2) AS q2,
       SUM(net_revenue) FILTER (WHERE fiscal_quarter = 3) AS q3,
       SUM(net_revenue) FILTER (WHERE fiscal_quarter = 4) AS q4,
       SUM(net_revenue) AS total,
       list({'month': month, 'net_revenue': net_revenue} ORDER BY month) AS sparkline
FROM m GROUP BY division
