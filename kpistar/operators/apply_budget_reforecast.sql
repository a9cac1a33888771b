-- OPEX rows with the latest reforecast budget per grain where it is
-- non-NULL, plus reforecast-only grains.
WITH cur AS (
    SELECT cost_center_id, date_key, expense_category,
           arg_max(budget_amount, revised_at) AS rf_budget, MAX(revised_at) AS rf_at
    FROM budget_reforecast GROUP BY ALL
)
SELECT f.cost_center_id, f.date_key, f.expense_category, f.actual_amount,
       COALESCE(c.rf_budget, f.budget_amount) AS budget_amount, f.is_test_data, f._loaded_at
FROM fact_opex f LEFT JOIN cur c USING (cost_center_id, date_key, expense_category)
UNION ALL
SELECT c.cost_center_id, c.date_key, c.expense_category, CAST(NULL AS DECIMAL(15,2)),
       c.rf_budget, FALSE, c.rf_at
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM fact_opex f WHERE f.cost_center_id = c.cost_center_id
                  AND f.date_key = c.date_key AND f.expense_category = c.expense_category)
