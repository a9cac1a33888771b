-- Required fact fields whose null percentage exceeds 0.5.
WITH r AS (UNPIVOT (SELECT COUNT(*) AS row_count,
        COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
        COUNT(*) FILTER (WHERE division_id IS NULL) AS division_id,
        COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
        COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
        COUNT(*) FILTER (WHERE currency_id IS NULL) AS currency_id,
        COUNT(*) FILTER (WHERE date_key IS NULL) AS date_key,
        COUNT(*) FILTER (WHERE gross_amount IS NULL) AS gross_amount,
        COUNT(*) FILTER (WHERE return_amount IS NULL) AS return_amount,
        COUNT(*) FILTER (WHERE adjustment_amount IS NULL) AS adjustment_amount,
        COUNT(*) FILTER (WHERE cogs IS NULL) AS cogs,
        COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity
      FROM fact_revenue) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count),
o AS (UNPIVOT (SELECT COUNT(*) AS row_count,
        COUNT(*) FILTER (WHERE cost_center_id IS NULL) AS cost_center_id,
        COUNT(*) FILTER (WHERE date_key IS NULL) AS date_key,
        COUNT(*) FILTER (WHERE expense_category IS NULL) AS expense_category,
        COUNT(*) FILTER (WHERE actual_amount IS NULL) AS actual_amount
      FROM fact_opex) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count),
u AS (
    SELECT 'fact_revenue' AS table_name, column_name, null_count / row_count * 100 AS null_pct FROM r
    UNION ALL
    SELECT 'fact_opex', column_name, null_count / row_count * 100 FROM o
)
SELECT * FROM u WHERE null_pct > 0.5
