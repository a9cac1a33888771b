-- One row per transaction id: its latest load (among differing rows loaded
-- at the same instant, the larger row wins, NULL ranking lowest).
SELECT DISTINCT ON (transaction_id) *
FROM fact_revenue
ORDER BY transaction_id, _loaded_at DESC NULLS LAST, division_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
         currency_id DESC NULLS LAST, date_key DESC NULLS LAST, gross_amount DESC NULLS LAST, return_amount DESC NULLS LAST,
         adjustment_amount DESC NULLS LAST, cogs DESC NULLS LAST, quantity DESC NULLS LAST, is_intercompany DESC NULLS LAST, is_test_data DESC NULLS LAST
