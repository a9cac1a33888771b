-- The ten cost centers with the largest absolute variance, with a sparkline.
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
    SELECT cost_center, SUM(actual_opex) AS actual, SUM(budget_opex) AS budget FROM ov
    WHERE month = DATE '${month}' GROUP BY ALL
), v AS (SELECT *, CAST(COALESCE(actual, 0) - COALESCE(budget, 0) AS DECIMAL(38,2)) AS variance FROM g),
p AS (SELECT *, CASE WHEN budget = 0 THEN NULL ELSE CAST(variance AS DOUBLE) / CAST(budget AS DOUBLE) END AS variance_pct FROM v),
top AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(variance) DESC NULLS LAST, cost_center) AS INTEGER) AS position,
           cost_center, actual, budget, variance, variance_pct, COALESCE(variance_pct > 0.05, FALSE) AS over_5pct
    FROM p ORDER BY abs(variance) DESC NULLS LAST, cost_center LIMIT 10
), sl AS (
    SELECT cost_center, list({'month': month, 'actual': actual} ORDER BY month) AS sparkline
    FROM (SELECT cost_center, month, SUM(actual_opex) AS actual FROM ov
          WHERE month BETWEEN CAST(DATE '${month}' - INTERVAL 11 MONTH AS DATE) AND DATE '${month}' GROUP BY ALL)
    GROUP BY cost_center
)
SELECT top.*, sl.sparkline FROM top LEFT JOIN sl USING (cost_center)
