-- Every version of each budget: the loaded one, then its revisions in order of time.
WITH loaded AS (
    SELECT cost_center_id, date_key, expense_category, budget_amount
    FROM fact_opex WHERE NOT is_test_data
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cost_center_id, date_key, expense_category
                               ORDER BY _loaded_at DESC NULLS LAST, budget_amount DESC NULLS LAST) = 1
), revised AS (
    SELECT cost_center_id, date_key, expense_category, revised_at, MAX(budget_amount) AS budget_amount
    FROM budget_reforecast GROUP BY ALL
), versions AS (
    SELECT cost_center_id, date_key, expense_category, 0 AS version, budget_amount, CAST(NULL AS TIMESTAMP) AS valid_from FROM loaded
    UNION ALL
    SELECT r.cost_center_id, r.date_key, r.expense_category,
           CAST(ROW_NUMBER() OVER (PARTITION BY r.cost_center_id, r.date_key, r.expense_category ORDER BY r.revised_at) AS INTEGER),
           COALESCE(r.budget_amount, l.budget_amount), r.revised_at
    FROM revised r
    LEFT JOIN loaded l ON l.cost_center_id = r.cost_center_id AND l.date_key = r.date_key AND l.expense_category = r.expense_category
)
SELECT *, LEAD(valid_from) OVER w AS valid_to, budget_amount - LAG(budget_amount) OVER w AS budget_change
FROM versions
WINDOW w AS (PARTITION BY cost_center_id, date_key, expense_category ORDER BY version)
