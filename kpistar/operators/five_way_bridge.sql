-- USD revenue change per division and month against the previous calendar
-- month, split into rate, volume, mix, FX and returns effects.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), cells AS (
    SELECT dv.division, p.product_line, c.currency_code, CAST(date_trunc('month', l.d) AS DATE) AS month,
           CAST(COALESCE(SUM(l.gross_amount), 0) + COALESCE(SUM(l.adjustment_amount), 0) AS DECIMAL(38,2)) AS g,
           CAST(COALESCE(SUM(l.return_amount), 0) AS DECIMAL(38,2)) AS r,
           CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS u
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), span AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM cells),
keys AS (
    SELECT division, product_line, currency_code, month FROM cells
    UNION
    SELECT division, product_line, currency_code, CAST(month + INTERVAL 1 MONTH AS DATE) FROM cells
), rates AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
           CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS x
    FROM fact_fx_rates GROUP BY ALL
), paired AS (
    SELECT k.division, k.month,
           COALESCE(c1.g, 0) AS g1, COALESCE(c0.g, 0) AS g0, COALESCE(c1.r, 0) AS r1, COALESCE(c0.r, 0) AS r0,
           COALESCE(c1.u, 0) AS u1, COALESCE(c0.u, 0) AS u0,
           CASE WHEN k.currency_code = 'USD' THEN 1.0 ELSE x1.x END AS x1raw,
           CASE WHEN k.currency_code = 'USD' THEN 1.0 ELSE x0.x END AS x0raw
    FROM keys k
    LEFT JOIN cells c1 ON c1.division = k.division AND c1.product_line IS NOT DISTINCT FROM k.product_line
                      AND c1.currency_code = k.currency_code AND c1.month = k.month
    LEFT JOIN cells c0 ON c0.division = k.division AND c0.product_line IS NOT DISTINCT FROM k.product_line
                      AND c0.currency_code = k.currency_code
                      AND c0.month = CAST(k.month - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN rates x1 ON x1.currency_pair = k.currency_code || '/USD' AND x1.month = k.month
    LEFT JOIN rates x0 ON x0.currency_pair = k.currency_code || '/USD'
                      AND x0.month = CAST(k.month - INTERVAL 1 MONTH AS DATE)
    , span WHERE k.month BETWEEN span.lo AND span.hi
), fx AS (
    SELECT *, COALESCE(x1raw, x0raw) AS x1, COALESCE(x0raw, x1raw) AS x0,
           CASE WHEN u1 = 0 THEN 0.0 ELSE CAST(g1 AS DOUBLE) / CAST(u1 AS DOUBLE) END AS p1,
           CASE WHEN u0 = 0 THEN 0.0 ELSE CAST(g0 AS DOUBLE) / CAST(u0 AS DOUBLE) END AS p0
    FROM paired
), eff AS (
    SELECT division, month,
           CASE WHEN u1 = 0 THEN 0.0 ELSE (p1 - p0) * u0 * x0 END AS rate_effect,
           (u1 - u0) * p0 * x0 AS volume_effect,
           (CAST(g1 AS DOUBLE) - CAST(g0 AS DOUBLE)) * x0 AS gx,
           (CAST(r1 AS DOUBLE) - CAST(r0 AS DOUBLE)) * x0 AS returns_effect,
           (CAST(g1 AS DOUBLE) + CAST(r1 AS DOUBLE)) * (x1 - x0) AS fx_effect
    FROM fx WHERE x1 IS NOT NULL
), cellfx AS (
    SELECT division, month, rate_effect, volume_effect, gx - rate_effect - volume_effect AS mix_effect,
           fx_effect, returns_effect FROM eff
), agg AS (
    SELECT division, month, SUM(rate_effect) AS rate_effect, SUM(volume_effect) AS volume_effect,
           SUM(mix_effect) AS mix_effect, SUM(fx_effect) AS fx_effect, SUM(returns_effect) AS returns_effect
    FROM cellfx GROUP BY ALL
)
SELECT *, rate_effect + volume_effect + mix_effect + fx_effect + returns_effect AS total_change FROM agg
