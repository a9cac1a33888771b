-- Governed revenue converted at each invoice date's rate: the mean of the
-- pair's rows on the latest date on or before the invoice date (1 for USD).
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), day_rates AS (
    SELECT currency_pair, rate_date, CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS day_rate
    FROM fact_fx_rates GROUP BY ALL
), l AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month, c.currency_code, l.d,
           l.gross_amount + l.return_amount + l.adjustment_amount AS net
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), rated AS (
    SELECT l.*,
           CASE WHEN l.currency_code = 'USD' THEN 1.0 ELSE
             (SELECT r.day_rate FROM day_rates r
               WHERE r.currency_pair = l.currency_code || '/USD' AND r.rate_date <= l.d
               ORDER BY r.rate_date DESC LIMIT 1) END AS rate
    FROM l
)
SELECT division, month, currency_code, SUM(net) AS net_revenue_local,
       SUM(CAST(net AS DOUBLE) * rate) AS net_revenue_usd,
       CAST(COUNT(*) FILTER (WHERE net IS NOT NULL AND rate IS NULL) AS BIGINT) AS unconverted_lines
FROM rated GROUP BY ALL
