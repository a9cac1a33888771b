-- Cost centers with fewer budgeted months than the check month's number,
-- comparing the fiscal year with the calendar year of the check time.
WITH r AS (
    SELECT f.cost_center_id,
           CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_opex f WHERE f.budget_amount IS NOT NULL
)
SELECT cc.cost_center_name, CAST(COUNT(DISTINCT date_trunc('month', r.d)) AS BIGINT) AS months_with_budget
FROM r JOIN dim_cost_center cc ON r.cost_center_id = cc.cost_center_id
WHERE r.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
  AND year(r.d + INTERVAL 6 MONTH) = year(TIMESTAMP '${as_of}')
GROUP BY cc.cost_center_name
HAVING COUNT(DISTINCT date_trunc('month', r.d)) < month(TIMESTAMP '${as_of}')
