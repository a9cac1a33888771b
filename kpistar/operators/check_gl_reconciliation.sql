-- Months where the revenue view and the general ledger differ by more than
-- 0.1%, or exist on one side only, or the ledger is zero.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), v AS (
    SELECT CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS view_revenue
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), g AS (SELECT month, SUM(gl_revenue) AS gl_revenue FROM gl_revenue GROUP BY ALL),
j AS (
    SELECT COALESCE(v.month, g.month) AS month, CAST(v.view_revenue AS DECIMAL(38,2)) AS view_revenue,
           CAST(g.gl_revenue AS DECIMAL(38,2)) AS gl_revenue,
           CAST(v.view_revenue - g.gl_revenue AS DECIMAL(38,2)) AS difference
    FROM v FULL OUTER JOIN g ON v.month = g.month
), p AS (
    SELECT *, CASE WHEN gl_revenue = 0 THEN NULL
                   ELSE CAST(abs(difference) AS DOUBLE) / CAST(abs(gl_revenue) AS DOUBLE) END AS pct_difference
    FROM j
)
SELECT * FROM p
WHERE view_revenue IS NULL OR gl_revenue IS NULL OR gl_revenue = 0 OR pct_difference > 0.001
