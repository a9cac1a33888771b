-- Executive summary cards for the report month.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), rv AS (
    SELECT CAST(date_trunc('month', l.d) AS DATE) AS month,
           SUM(l.gross_amount + l.return_amount + l.adjustment_amount) AS net, SUM(l.cogs) AS cogs
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), ox AS (
    SELECT SUM(f.actual_amount) AS actual, SUM(f.budget_amount) AS budget
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id
    WHERE NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '${month}' AND last_day(DATE '${month}')
), k AS (
    SELECT
      (SELECT net FROM rv WHERE month = DATE '${month}') AS net,
      (SELECT cogs FROM rv WHERE month = DATE '${month}') AS cogs,
      (SELECT net FROM rv WHERE month = CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE)) AS net_py,
      (SELECT cogs FROM rv WHERE month = CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE)) AS cogs_py,
      (SELECT SUM(net) FROM rv WHERE month BETWEEN
          CAST(make_date(year(DATE '${month}' + INTERVAL 6 MONTH) - 1, 7, 1) AS DATE) AND DATE '${month}') AS ytd,
      (SELECT SUM(net) FROM rv WHERE month BETWEEN
          CAST(DATE '${month}' - INTERVAL 11 MONTH AS DATE) AND DATE '${month}') AS r12m,
      (SELECT actual FROM ox) AS actual, (SELECT budget FROM ox) AS budget
), c AS (
    SELECT *,
      CASE WHEN net_py = 0 THEN NULL ELSE CAST(COALESCE(net, 0) - net_py AS DOUBLE) / CAST(net_py AS DOUBLE) END AS yoy,
      CASE WHEN net = 0 THEN NULL ELSE CAST(net - cogs AS DOUBLE) / CAST(net AS DOUBLE) END AS mg,
      CASE WHEN net_py = 0 THEN NULL ELSE CAST(net_py - cogs_py AS DOUBLE) / CAST(net_py AS DOUBLE) END AS mg_py,
      COALESCE(actual, 0) - COALESCE(budget, 0) AS var
    FROM k
), d AS (
    SELECT *, CASE WHEN budget = 0 THEN NULL ELSE CAST(var AS DOUBLE) / CAST(budget AS DOUBLE) END AS var_pct
    FROM c
)
SELECT DATE '${month}' AS month, net AS net_revenue, net_py AS net_revenue_py, yoy AS revenue_yoy_pct,
       mg AS gross_margin_pct, (mg - mg_py) * 100 AS gross_margin_yoy_pp,
       ytd AS net_revenue_ytd, r12m AS net_revenue_r12m,
       CAST(var AS DECIMAL(38,2)) AS opex_variance, var_pct AS opex_variance_pct,
       CAST(CASE WHEN var_pct > 0.05 THEN -1 WHEN var_pct > 0.02 THEN 0 ELSE 1 END AS INTEGER) AS opex_status,
       CAST(sign(yoy) AS INTEGER) AS revenue_direction,
       CAST(sign((mg - mg_py) * 100) AS INTEGER) AS margin_direction
FROM d
