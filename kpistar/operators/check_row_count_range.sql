-- Listed tables whose row count lies outside its expected range.
WITH b(table_name, min_rows, max_rows) AS (VALUES ${bounds}),
c AS (
    SELECT 'fact_revenue' AS table_name, COUNT(*) AS n FROM fact_revenue UNION ALL
    SELECT 'fact_opex', COUNT(*) FROM fact_opex UNION ALL
    SELECT 'fact_fx_rates', COUNT(*) FROM fact_fx_rates UNION ALL
    SELECT 'dim_division', COUNT(*) FROM dim_division UNION ALL
    SELECT 'dim_product', COUNT(*) FROM dim_product UNION ALL
    SELECT 'dim_customer', COUNT(*) FROM dim_customer UNION ALL
    SELECT 'dim_cost_center', COUNT(*) FROM dim_cost_center UNION ALL
    SELECT 'dim_currency', COUNT(*) FROM dim_currency
)
SELECT b.table_name, CAST(c.n AS BIGINT) AS row_count, CAST(b.min_rows AS BIGINT) AS min_rows,
       CAST(b.max_rows AS BIGINT) AS max_rows
FROM b JOIN c USING (table_name)
WHERE c.n < b.min_rows OR c.n > b.max_rows
