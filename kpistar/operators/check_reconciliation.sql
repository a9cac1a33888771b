-- Last calendar month's revenue view total against the governed raw total.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), m AS (
    SELECT CAST(date_trunc('month', TIMESTAMP '${as_of}') - INTERVAL 1 MONTH AS DATE) AS month
), v AS (
    SELECT SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS view_revenue
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id, m
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
      AND CAST(date_trunc('month', l.d) AS DATE) = m.month
), r AS (
    SELECT SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS raw_revenue
    FROM lines l, m WHERE CAST(date_trunc('month', l.d) AS DATE) = m.month
), j AS (
    SELECT v.view_revenue, r.raw_revenue, abs(v.view_revenue - r.raw_revenue) AS difference FROM v, r
)
SELECT CAST(view_revenue AS DECIMAL(38,2)) AS view_revenue, CAST(raw_revenue AS DECIMAL(38,2)) AS raw_revenue,
       CAST(difference AS DECIMAL(38,2)) AS difference,
       CASE WHEN raw_revenue = 0 THEN NULL ELSE CAST(difference AS DOUBLE) / CAST(raw_revenue AS DOUBLE) END
           AS pct_difference
FROM j
WHERE CASE WHEN raw_revenue = 0 THEN NULL ELSE CAST(difference AS DOUBLE) / CAST(raw_revenue AS DOUBLE) END > 0.001
