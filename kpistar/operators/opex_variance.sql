-- The OPEX reporting view: non-test rows on a real calendar date joined to
-- the cost center, summed per cost center, category and month, with
-- variance, fiscal YTD, 12-rows-back and a 3-row average.
WITH rows_ AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_opex f
    WHERE NOT f.is_test_data
), base AS (
    SELECT cc.cost_center_name AS cost_center, cc.department, cc.function_area, r.expense_category,
           CAST(date_trunc('month', r.d) AS DATE) AS month,
           CAST(year(r.d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
           CAST(quarter(r.d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_quarter,
           SUM(r.actual_amount) AS actual_opex, SUM(r.budget_amount) AS budget_opex
    FROM rows_ r JOIN dim_cost_center cc ON r.cost_center_id = cc.cost_center_id
    WHERE r.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT cost_center, department, function_area, expense_category, month, fiscal_year, fiscal_quarter,
       actual_opex, budget_opex, actual_opex - budget_opex AS opex_variance,
       CASE WHEN budget_opex = 0 THEN NULL
            ELSE CAST(actual_opex - budget_opex AS DOUBLE) / CAST(budget_opex AS DOUBLE) END AS opex_variance_pct,
       SUM(actual_opex) OVER y AS actual_opex_ytd,
       SUM(budget_opex) OVER y AS budget_opex_ytd,
       LAG(actual_opex, 12) OVER w AS actual_opex_py,
       CAST(SUM(actual_opex) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
           / COUNT(actual_opex) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS actual_opex_3m_avg
FROM base
WINDOW w AS (PARTITION BY cost_center, expense_category ORDER BY month, department, function_area),
       y AS (PARTITION BY cost_center, expense_category, fiscal_year ORDER BY month, department, function_area
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
