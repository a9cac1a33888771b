-- Monthly mean rate per pair, and the mean 12 rows (months present) earlier.
WITH m AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
           CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS avg_rate, COUNT(rate) AS rate_rows
    FROM fact_fx_rates GROUP BY ALL
)
SELECT currency_pair, month, avg_rate,
       LAG(avg_rate, 12) OVER (PARTITION BY currency_pair ORDER BY month) AS avg_rate_py,
       CAST(rate_rows AS BIGINT) AS rate_rows
FROM m
