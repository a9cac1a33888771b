-- Company OPEX per month with its three-calendar-month average.
WITH ov AS (
    SELECT cc.cost_center_name AS cost_center, cc.department, f.expense_category,
           CAST(date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS DATE) AS month,
           SUM(f.actual_amount) AS actual_opex, SUM(f.budget_amount) AS budget_opex
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id
    WHERE NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
    GROUP BY ALL
), t AS (
    SELECT month, SUM(actual_opex) AS actual, SUM(budget_opex) AS budget FROM ov GROUP BY ALL
)
SELECT a.month, a.actual, a.budget,
       (SELECT CAST(SUM(b.actual) AS DOUBLE) / COUNT(b.actual) FROM t b
         WHERE b.month BETWEEN CAST(a.month - INTERVAL 2 MONTH AS DATE) AND a.month) AS actual_3m_avg
FROM t a
