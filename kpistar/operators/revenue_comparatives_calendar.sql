-- Revenue comparatives on true calendar months: the same series 12 and 1
-- calendar months back, and the 12 calendar months ending with the row.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), dated AS (
    SELECT *, CAST(date_trunc('month', d) AS DATE) AS month
    FROM lines WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), base AS (
    SELECT dv.division, dv.region, p.product_line, p.therapeutic_class, f.month,
           SUM(f.gross_amount + f.return_amount + f.adjustment_amount) AS net_revenue
    FROM dated f
    JOIN dim_division dv ON f.division_id = dv.division_id
    JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY ALL
)
SELECT b.division, b.region, b.product_line, b.therapeutic_class, b.month, b.net_revenue,
       (SELECT SUM(x.net_revenue) FROM base x
         WHERE x.division = b.division AND x.region = b.region
           AND x.product_line IS NOT DISTINCT FROM b.product_line
           AND x.therapeutic_class = b.therapeutic_class
           AND x.month = CAST(b.month - INTERVAL 12 MONTH AS DATE)) AS net_revenue_py,
       (SELECT SUM(x.net_revenue) FROM base x
         WHERE x.division = b.division AND x.region = b.region
           AND x.product_line IS NOT DISTINCT FROM b.product_line
           AND x.therapeutic_class = b.therapeutic_class
           AND x.month = CAST(b.month - INTERVAL 1 MONTH AS DATE)) AS net_revenue_prior_month,
       (SELECT SUM(x.net_revenue) FROM base x
         WHERE x.division = b.division AND x.region = b.region
           AND x.product_line IS NOT DISTINCT FROM b.product_line
           AND x.therapeutic_class = b.therapeutic_class
           AND x.month BETWEEN CAST(b.month - INTERVAL 11 MONTH AS DATE) AND b.month) AS net_revenue_r12m
FROM base b
