-- The refresh audit row: view row counts, division orphans, duplicated ids.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f WHERE NOT f.is_intercompany AND NOT f.is_test_data
), rv AS (
    SELECT DISTINCT dv.division, dv.region, p.product_line, p.therapeutic_class, date_trunc('month', l.d) AS month
    FROM lines l JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), ov AS (
    SELECT DISTINCT cc.cost_center_name, cc.department, cc.function_area, f.expense_category,
           date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS month
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id
    WHERE NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), c AS (
    SELECT (SELECT COUNT(*) FROM rv) AS rows_revenue, (SELECT COUNT(*) FROM ov) AS rows_opex,
           (SELECT COUNT(*) FROM fact_revenue f
             WHERE NOT EXISTS (SELECT 1 FROM dim_division d WHERE d.division_id = f.division_id)) AS orphans,
           (SELECT COUNT(*) FROM (SELECT transaction_id FROM fact_revenue GROUP BY 1 HAVING COUNT(*) > 1)) AS dups
)
SELECT CAST(${run_id} AS BIGINT) AS run_id, TIMESTAMP '${run_start}' AS run_start, TIMESTAMP '${as_of}' AS run_end,
       CASE WHEN orphans > 0 OR dups > 0 THEN 'failed' ELSE 'success' END AS status,
       CAST(rows_revenue AS BIGINT) AS rows_revenue, CAST(rows_opex AS BIGINT) AS rows_opex,
       CASE WHEN orphans > 0 OR dups > 0 THEN 'orphan_keys=' || orphans || ', duplicates=' || dups END AS error_message,
       NOT (orphans > 0 OR dups > 0) AS validation_pass
FROM c
