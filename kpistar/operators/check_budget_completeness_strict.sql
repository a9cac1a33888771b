-- Every cost center with fewer budgeted months than have elapsed in the
-- fiscal year containing the check date.
WITH p AS (
    SELECT year(CAST(TIMESTAMP '${as_of}' AS DATE) + INTERVAL 6 MONTH) AS fy,
           month(CAST(TIMESTAMP '${as_of}' AS DATE) + INTERVAL 6 MONTH) AS elapsed,
           CAST(date_trunc('month', TIMESTAMP '${as_of}') AS DATE) AS m_now
), r AS (
    SELECT f.cost_center_id,
           CAST(date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS DATE) AS month
    FROM fact_opex f WHERE NOT f.is_test_data AND f.budget_amount IS NOT NULL
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), b AS (
    SELECT r.cost_center_id, COUNT(DISTINCT r.month) AS n
    FROM r, p WHERE year(r.month + INTERVAL 6 MONTH) = p.fy AND r.month <= p.m_now
    GROUP BY r.cost_center_id
)
SELECT cc.cost_center_name, CAST(COALESCE(b.n, 0) AS BIGINT) AS months_with_budget,
       CAST(p.elapsed AS INTEGER) AS months_elapsed
FROM dim_cost_center cc LEFT JOIN b ON b.cost_center_id = cc.cost_center_id, p
WHERE COALESCE(b.n, 0) < p.elapsed
