-- Join paths with fact rows whose key is NULL or matches no dimension row.
WITH o AS (
    SELECT 'fact_revenue -> dim_division' AS join_path, COUNT(*) AS orphan_count
    FROM fact_revenue f WHERE NOT EXISTS (SELECT 1 FROM dim_division d WHERE d.division_id = f.division_id)
    UNION ALL
    SELECT 'fact_revenue -> dim_product', COUNT(*)
    FROM fact_revenue f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
    UNION ALL
    SELECT 'fact_opex -> dim_cost_center', COUNT(*)
    FROM fact_opex f WHERE NOT EXISTS (SELECT 1 FROM dim_cost_center d WHERE d.cost_center_id = f.cost_center_id)
)
SELECT join_path, CAST(orphan_count AS BIGINT) AS orphan_count FROM o WHERE orphan_count > 0
