-- The OPEX view computed after the current reforecast replaces budgets.
WITH cur AS (
    SELECT cost_center_id, date_key, expense_category,
           arg_max(budget_amount, revised_at) AS rf_budget, MAX(revised_at) AS rf_at
    FROM budget_reforecast GROUP BY ALL
), adjusted AS (
    SELECT f.cost_center_id, f.date_key, f.expense_category, f.actual_amount,
           COALESCE(c.rf_budget, f.budget_amount) AS budget_amount, f.is_test_data
    FROM fact_opex f LEFT JOIN cur c USING (cost_center_id, date_key, expense_category)
    UNION ALL
    SELECT c.cost_center_id, c.date_key, c.expense_category, CAST(NULL AS DECIMAL(15,2)), c.rf_budget, FALSE
    FROM cur c
    WHERE NOT EXISTS (SELECT 1 FROM fact_opex f WHERE f.cost_center_id = c.cost_center_id
                      AND f.date_key = c.date_key AND f.expense_category = c.expense_category)
), rows_ AS (
    SELECT a.*, CAST(try_strptime(lpad(CAST(a.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM adjusted a WHERE NOT a.is_test_data
), base AS (
    SELECT cc.cost_center_name AS cost_center, cc.department, cc.function_area, r.expense_category,
           CAST(date_trunc('month', r.d) AS DATE) AS month,
           CAST(year(r.d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
           SUM(r.actual_amount) AS actual_opex, SUM(r.budget_amount) AS budget_opex
    FROM rows_ r JOIN dim_cost_center cc ON r.cost_center_id = cc.cost_center_id
    WHERE r.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT cost_center, department, function_area, expense_category, month, actual_opex, budget_opex,
       actual_opex - budget_opex AS opex_variance,
       CASE WHEN budget_opex = 0 THEN NULL
            ELSE CAST(actual_opex - budget_opex AS DOUBLE) / CAST(budget_opex AS DOUBLE) END AS opex_variance_pct,
       SUM(budget_opex) OVER (PARTITION BY cost_center, expense_category, fiscal_year
                              ORDER BY month, department, function_area
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS budget_opex_ytd
FROM base
