-- OPEX per month at cost center (0), department (1), function area (2)
-- and company (3) level.
WITH rows_ AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_opex f
    WHERE NOT f.is_test_data
), base AS (
    SELECT CAST(date_trunc('month', r.d) AS DATE) AS month, cc.function_area, cc.department,
           cc.cost_center_name AS cost_center, r.actual_amount, r.budget_amount
    FROM rows_ r JOIN dim_cost_center cc ON r.cost_center_id = cc.cost_center_id
    WHERE r.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), agg AS (
    SELECT month, function_area, department, cost_center,
           CAST(GROUPING(cost_center) + GROUPING(department) + GROUPING(function_area) AS INTEGER) AS level,
           SUM(actual_amount) AS actual_opex, SUM(budget_amount) AS budget_opex
    FROM base
    GROUP BY GROUPING SETS ((month, function_area, department, cost_center),
                            (month, function_area, department), (month, function_area), (month))
)
SELECT month, level, function_area, department, cost_center, actual_opex, budget_opex,
       actual_opex - budget_opex AS opex_variance,
       CASE WHEN budget_opex = 0 THEN NULL
            ELSE CAST(actual_opex - budget_opex AS DOUBLE) / CAST(budget_opex AS DOUBLE) END AS opex_variance_pct
FROM agg
