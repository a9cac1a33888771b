-- Local revenue per division, month and currency translated at this
-- year's and last year's monthly mean rates.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), local_ AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month, c.currency_code,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net_revenue_local
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), m AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
           CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS avg_rate
    FROM fact_fx_rates GROUP BY ALL
), fx AS (
    SELECT currency_pair, month, avg_rate,
           LAG(avg_rate, 12) OVER (PARTITION BY currency_pair ORDER BY month) AS avg_rate_py
    FROM m
)
SELECT r.division, r.month, r.currency_code, r.net_revenue_local,
       CAST(r.net_revenue_local AS DOUBLE) * fx.avg_rate AS net_revenue_usd,
       CAST(r.net_revenue_local AS DOUBLE) * fx.avg_rate_py AS net_revenue_constant_currency,
       CAST(r.net_revenue_local AS DOUBLE) * fx.avg_rate
         - CAST(r.net_revenue_local AS DOUBLE) * COALESCE(fx.avg_rate_py, fx.avg_rate) AS fx_impact
FROM local_ r
LEFT JOIN fx ON fx.currency_pair = r.currency_code || '/USD' AND fx.month = r.month
