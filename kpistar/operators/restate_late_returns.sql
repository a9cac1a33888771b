-- Every invoice line with its late return memos netted into return_amount.
WITH memo AS (
    SELECT transaction_id, SUM(return_amount) AS late
    FROM late_returns WHERE return_amount IS NOT NULL GROUP BY ALL
)
SELECT f.transaction_id, f.division_id, f.product_id, f.customer_id, f.currency_id, f.date_key,
       f.gross_amount,
       CASE WHEN m.late IS NULL THEN f.return_amount
            ELSE CAST(f.return_amount + m.late AS DECIMAL(15,2)) END AS return_amount,
       f.adjustment_amount, f.cogs, f.quantity, f.is_intercompany, f.is_test_data, f._loaded_at
FROM fact_revenue f LEFT JOIN memo m ON f.transaction_id = m.transaction_id
