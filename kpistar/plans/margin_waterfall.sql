-- Company rate, volume and mix totals for the report month.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), cells AS (
    SELECT dv.division, p.product_line, CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net, CAST(SUM(l.quantity) AS BIGINT) AS units
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), priced AS (
    SELECT *, CASE WHEN units = 0 THEN 0.0 ELSE CAST(net AS DOUBLE) / CAST(units AS DOUBLE) END AS p FROM cells
), lagged AS (
    SELECT *, LAG(net) OVER w AS net0, LAG(units) OVER w AS u0, LAG(p) OVER w AS p0
    FROM priced WINDOW w AS (PARTITION BY division, product_line ORDER BY month)
), e AS (
    SELECT (p - COALESCE(p0, 0.0)) * COALESCE(u0, 0) AS rate_effect,
           (units - COALESCE(u0, 0)) * COALESCE(p0, 0.0) AS volume_effect,
           CAST(net - COALESCE(net0, 0) AS DOUBLE) - (p - COALESCE(p0, 0.0)) * COALESCE(u0, 0)
             - (units - COALESCE(u0, 0)) * COALESCE(p0, 0.0) AS mix_effect
    FROM lagged WHERE month = DATE '${month}'
), t AS (SELECT COALESCE(SUM(rate_effect), 0.0) AS r, COALESCE(SUM(volume_effect), 0.0) AS v,
                COALESCE(SUM(mix_effect), 0.0) AS m FROM e)
SELECT 'rate' AS step, 1 AS step_order, r AS value FROM t UNION ALL
SELECT 'volume', 2, v FROM t UNION ALL
SELECT 'mix', 3, m FROM t
