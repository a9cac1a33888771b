-- Fiscal YTD actual against plan per division up to the report month.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), fy AS (SELECT CAST(make_date(year(DATE '${month}' + INTERVAL 6 MONTH) - 1, 7, 1) AS DATE) AS first),
a AS (
    SELECT dv.division, SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS actual_ytd
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id, fy
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
      AND CAST(date_trunc('month', l.d) AS DATE) BETWEEN fy.first AND DATE '${month}'
    GROUP BY ALL
), p AS (
    SELECT division, CAST(SUM(plan_amount) AS DECIMAL(38,2)) AS plan_ytd FROM revenue_plan, fy
    WHERE month BETWEEN fy.first AND DATE '${month}' GROUP BY ALL
)
SELECT COALESCE(a.division, p.division) AS division, a.actual_ytd, p.plan_ytd,
       a.actual_ytd - p.plan_ytd AS variance_ytd,
       CASE WHEN p.plan_ytd = 0 THEN NULL ELSE CAST(a.actual_ytd AS DOUBLE) / CAST(p.plan_ytd AS DOUBLE) END
           AS attainment_pct
FROM a FULL OUTER JOIN p ON a.division = p.division
