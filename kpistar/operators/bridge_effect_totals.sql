-- Cell-level bridge effects, returns effects, FX impact and constant-
-- currency revenue summed per division and month.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), cells AS (
    SELECT dv.division, p.product_line, CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net,
           SUM(l.return_amount) AS returns, CAST(SUM(l.quantity) AS BIGINT) AS units
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    GROUP BY ALL
), priced AS (
    SELECT *, CASE WHEN units = 0 THEN 0.0 ELSE CAST(net AS DOUBLE) / CAST(units AS DOUBLE) END AS p
    FROM cells
), lagged AS (
    SELECT *, LAG(net) OVER w AS net0, LAG(units) OVER w AS u0, LAG(p) OVER w AS p0,
           LAG(returns) OVER w AS returns0
    FROM priced WINDOW w AS (PARTITION BY division, product_line ORDER BY month)
), bridge AS (
    SELECT division, month,
           SUM((p - COALESCE(p0, 0.0)) * COALESCE(u0, 0)) AS rate_effect,
           SUM((units - COALESCE(u0, 0)) * COALESCE(p0, 0.0)) AS volume_effect,
           SUM(CAST(net - COALESCE(net0, 0) AS DOUBLE) - (p - COALESCE(p0, 0.0)) * COALESCE(u0, 0)
               - (units - COALESCE(u0, 0)) * COALESCE(p0, 0.0)) AS mix_effect,
           SUM(COALESCE(returns, 0) - COALESCE(returns0, 0)) AS returns_effect
    FROM lagged GROUP BY ALL
), local_ AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month, c.currency_code,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS loc
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
    GROUP BY ALL
), m AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
           CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS avg_rate
    FROM fact_fx_rates GROUP BY ALL
), fx AS (
    SELECT currency_pair, month, avg_rate,
           LAG(avg_rate, 12) OVER (PARTITION BY currency_pair ORDER BY month) AS avg_rate_py
    FROM m
), ccr AS (
    SELECT r.division, r.month,
           SUM(CAST(r.loc AS DOUBLE) * fx.avg_rate
               - CAST(r.loc AS DOUBLE) * COALESCE(fx.avg_rate_py, fx.avg_rate)) AS fx_impact,
           SUM(CAST(r.loc AS DOUBLE) * fx.avg_rate_py) AS constant_currency_revenue
    FROM local_ r
    LEFT JOIN fx ON fx.currency_pair = r.currency_code || '/USD' AND fx.month = r.month
    GROUP BY ALL
)
SELECT COALESCE(b.division, c.division) AS division, COALESCE(b.month, c.month) AS month,
       b.rate_effect, b.volume_effect, b.mix_effect, b.returns_effect, c.fx_impact,
       c.constant_currency_revenue
FROM bridge b FULL OUTER JOIN ccr c ON b.division = c.division AND b.month = c.month
