-- Rate, volume and mix against the previous calendar month, with new and
-- discontinued lines: one row per series with a cell in the month or in
-- its comparison month, for months from the first to the last cell month.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), cells AS (
    SELECT dv.division, p.product_line, CAST(date_trunc('month', l.d) AS DATE) AS month,
           COALESCE(SUM(l.gross_amount + l.return_amount + l.adjustment_amount), 0) AS net,
           CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), span AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM cells),
keys AS (
    SELECT division, product_line, month FROM cells
    UNION
    SELECT division, product_line, CAST(month + INTERVAL 1 MONTH AS DATE) FROM cells
), paired AS (
    SELECT k.division, k.product_line, k.month,
           CAST(COALESCE(c1.net, 0) AS DECIMAL(38,2)) AS n1, CAST(COALESCE(c0.net, 0) AS DECIMAL(38,2)) AS n0,
           COALESCE(c1.units, 0) AS u1, COALESCE(c0.units, 0) AS u0
    FROM keys k
    LEFT JOIN cells c1 ON c1.division = k.division AND c1.product_line IS NOT DISTINCT FROM k.product_line
                      AND c1.month = k.month
    LEFT JOIN cells c0 ON c0.division = k.division AND c0.product_line IS NOT DISTINCT FROM k.product_line
                      AND c0.month = CAST(k.month - INTERVAL 1 MONTH AS DATE)
    , span WHERE k.month BETWEEN span.lo AND span.hi
), priced AS (
    SELECT *, CASE WHEN u1 = 0 THEN 0.0 ELSE CAST(n1 AS DOUBLE) / CAST(u1 AS DOUBLE) END AS p1,
              CASE WHEN u0 = 0 THEN 0.0 ELSE CAST(n0 AS DOUBLE) / CAST(u0 AS DOUBLE) END AS p0
    FROM paired
), eff AS (
    SELECT *, CASE WHEN u1 = 0 THEN 0.0 ELSE (p1 - p0) * u0 END AS rate_effect,
              CASE WHEN u1 = 0 THEN -(p0 * u0) ELSE (u1 - u0) * p0 END AS volume_effect
    FROM priced
)
SELECT division, product_line, month, n1 AS net_revenue, n0 AS net_revenue_prior,
       u1 AS units, u0 AS units_prior, rate_effect, volume_effect,
       CAST(n1 - n0 AS DOUBLE) - rate_effect - volume_effect AS mix_effect
FROM eff
