-- Profit and loss in USD per fiscal quarter and year (quarter 0), each line counted by its latest load.
WITH latest AS (
    SELECT * FROM fact_revenue
    QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC NULLS LAST, division_id DESC NULLS LAST,
        product_id DESC NULLS LAST, customer_id DESC NULLS LAST, currency_id DESC NULLS LAST, date_key DESC NULLS LAST,
        gross_amount DESC NULLS LAST, return_amount DESC NULLS LAST, adjustment_amount DESC NULLS LAST, cogs DESC NULLS LAST,
        quantity DESC NULLS LAST, is_intercompany DESC NULLS LAST, is_test_data DESC NULLS LAST) = 1
), memos AS (
    SELECT transaction_id, SUM(return_amount) AS late FROM late_returns GROUP BY 1
), rates AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month, CAST(SUM(rate) AS DOUBLE) / COUNT(rate) AS rate
    FROM fact_fx_rates GROUP BY ALL
), lines AS (
    SELECT l.*, l.gross_amount + l.return_amount + l.adjustment_amount + COALESCE(m.late, 0) AS net, c.currency_code,
           CAST(try_strptime(lpad(CAST(l.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM latest l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN dim_currency c ON l.currency_id = c.currency_id
    LEFT JOIN memos m ON m.transaction_id = l.transaction_id
    WHERE NOT l.is_intercompany AND NOT l.is_test_data
), revenue AS (
    SELECT l.d, l.net, l.cogs, CASE WHEN l.currency_code = 'USD' THEN 1 ELSE r.rate END AS rate
    FROM lines l LEFT JOIN rates r ON r.currency_pair = l.currency_code || '/USD' AND r.month = CAST(date_trunc('month', l.d) AS DATE)
), expenses AS (
    SELECT *, CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d FROM (
        SELECT * FROM fact_opex
        QUALIFY ROW_NUMBER() OVER (PARTITION BY cost_center_id, date_key, expense_category ORDER BY _loaded_at DESC NULLS LAST,
            actual_amount DESC NULLS LAST, budget_amount DESC NULLS LAST, is_test_data DESC NULLS LAST) = 1)
    WHERE NOT is_test_data AND lower(trim(expense_category)) <> 'capitalized software'
      AND cost_center_id IN (SELECT cost_center_id FROM dim_cost_center)
), every AS (
    SELECT d, CAST(net AS DOUBLE) * rate AS net, CAST(cogs AS DOUBLE) * rate AS cogs, 0 AS opex, CAST(rate IS NULL AS INTEGER) AS unconverted FROM revenue
    UNION ALL SELECT d, 0, 0, actual_amount, 0 FROM expenses
), dated AS (
    SELECT *, CAST(year(d + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, CAST(quarter(d + INTERVAL 6 MONTH) AS INTEGER) AS q
    FROM every WHERE d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), periods AS (
    SELECT fiscal_year, CASE WHEN GROUPING(q) = 1 THEN 0 ELSE q END AS fiscal_quarter, COALESCE(SUM(net), 0) AS net_revenue,
           COALESCE(SUM(cogs), 0) AS cogs, COALESCE(SUM(opex), 0) AS opex, CAST(SUM(unconverted) AS BIGINT) AS unconverted_lines
    FROM dated GROUP BY GROUPING SETS ((fiscal_year, q), (fiscal_year))
)
SELECT fiscal_year, fiscal_quarter, net_revenue, cogs, net_revenue - cogs AS gross_profit, opex,
       net_revenue - cogs - opex AS operating_income, unconverted_lines
FROM periods
