-- Monthly OPEX per cost center under the category and month-range slicers.
WITH rows_ AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_opex f WHERE NOT f.is_test_data AND f.expense_category IN (${categories})
), m AS (
    SELECT cc.cost_center_name AS cost_center, CAST(date_trunc('month', r.d) AS DATE) AS month,
           SUM(r.actual_amount) AS actual, SUM(r.budget_amount) AS budget
    FROM rows_ r JOIN dim_cost_center cc ON r.cost_center_id = cc.cost_center_id
    WHERE r.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
      AND CAST(date_trunc('month', r.d) AS DATE) BETWEEN DATE '${month_from}' AND DATE '${month_to}'
    GROUP BY ALL
), v AS (
    SELECT *, CAST(COALESCE(actual, 0) - COALESCE(budget, 0) AS DECIMAL(38,2)) AS variance
    FROM m
)
SELECT cost_center, month, actual, budget, variance,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(variance AS DOUBLE) / CAST(budget AS DOUBLE) END AS variance_pct
FROM v
