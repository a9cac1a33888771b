-- Net revenue per division in the report month, ranked, with prior year.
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
), c AS (SELECT division, SUM(net_revenue) AS net FROM rv WHERE month = DATE '${month}' GROUP BY ALL),
p AS (SELECT division, SUM(net_revenue) AS py FROM rv
      WHERE month = CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE) GROUP BY ALL)
SELECT c.division, c.net AS net_revenue, p.py AS net_revenue_py,
       CASE WHEN p.py = 0 THEN NULL ELSE CAST(c.net - p.py AS DOUBLE) / CAST(p.py AS DOUBLE) END AS yoy_pct,
       CAST(RANK() OVER (ORDER BY c.net DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c LEFT JOIN p USING (division)
