-- Rows read from each table of the star.
SELECT 'fact_revenue' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM fact_revenue UNION ALL
SELECT 'fact_opex', COUNT(*) FROM fact_opex UNION ALL
SELECT 'fact_fx_rates', COUNT(*) FROM fact_fx_rates UNION ALL
SELECT 'dim_division', COUNT(*) FROM dim_division UNION ALL
SELECT 'dim_product', COUNT(*) FROM dim_product UNION ALL
SELECT 'dim_customer', COUNT(*) FROM dim_customer UNION ALL
SELECT 'dim_cost_center', COUNT(*) FROM dim_cost_center UNION ALL
SELECT 'dim_currency', COUNT(*) FROM dim_currency UNION ALL
SELECT 'late_returns', COUNT(*) FROM late_returns UNION ALL
SELECT 'budget_reforecast', COUNT(*) FROM budget_reforecast UNION ALL
SELECT 'revenue_plan', COUNT(*) FROM revenue_plan UNION ALL
SELECT 'gl_revenue', COUNT(*) FROM gl_revenue
