-- OPEX per department in the report month, ranked by variance.
WITH ov AS (
    SELECT cc.cost_center_name AS cost_center, cc.department, f.expense_category,
           CAST(date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS DATE) AS month,
           SUM(f.actual_amount) AS actual_opex, SUM(f.budget_amount) AS budget_opex
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id
    WHERE NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), g AS (
    SELECT department, SUM(actual_opex) AS actual, SUM(budget_opex) AS budget FROM ov
    WHERE month = DATE '${month}' GROUP BY ALL
), v AS (SELECT *, CAST(COALESCE(actual, 0) - COALESCE(budget, 0) AS DECIMAL(38,2)) AS variance FROM g)
SELECT department, actual, budget, variance, CASE WHEN budget = 0 THEN NULL ELSE CAST(variance AS DOUBLE) / CAST(budget AS DOUBLE) END AS variance_pct,
       CAST(RANK() OVER (ORDER BY variance DESC NULLS LAST) AS INTEGER) AS variance_rank
FROM v
