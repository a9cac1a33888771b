-- Row counts of the four stored reporting views.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f WHERE NOT f.is_intercompany AND NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), rv AS (
    SELECT DISTINCT dv.division, dv.region, p.product_line, p.therapeutic_class, date_trunc('month', l.d) AS month
    FROM lines l JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
), mb AS (
    SELECT DISTINCT dv.division, p.product_line, date_trunc('month', l.d) AS month
    FROM lines l JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
), cc AS (
    SELECT DISTINCT dv.division, date_trunc('month', l.d) AS month, c.currency_code
    FROM lines l JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_currency c ON l.currency_id = c.currency_id
), ov AS (
    SELECT DISTINCT cc.cost_center_name, cc.department, cc.function_area, f.expense_category,
           date_trunc('month', CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS month
    FROM fact_opex f JOIN dim_cost_center cc ON f.cost_center_id = cc.cost_center_id
    WHERE NOT f.is_test_data
      AND CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
          BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
)
SELECT 'revenue_by_division' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM rv UNION ALL
SELECT 'opex_variance', CAST(COUNT(*) AS BIGINT) FROM ov UNION ALL
SELECT 'constant_currency_revenue', CAST(COUNT(*) AS BIGINT) FROM cc UNION ALL
SELECT 'margin_bridge', CAST(COUNT(*) AS BIGINT) FROM mb
