-- Late return memos whose transaction id matches no invoice line.
SELECT r.* FROM late_returns r
WHERE NOT EXISTS (SELECT 1 FROM fact_revenue f WHERE f.transaction_id = r.transaction_id)
