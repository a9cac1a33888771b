-- Net revenue of months closed by one time, as known then and at a later time, with the change
-- split into lines that arrived late, lines sent again and late return memos.
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d,
           f._loaded_at <= TIMESTAMP '${then}' AS known
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data AND f._loaded_at <= TIMESTAMP '${now}'
), memos AS (
    SELECT transaction_id, COALESCE(SUM(return_amount) FILTER (WHERE _loaded_at <= TIMESTAMP '${then}'), 0) AS l0,
           COALESCE(SUM(return_amount) FILTER (WHERE _loaded_at <= TIMESTAMP '${now}'), 0) AS l1
    FROM late_returns GROUP BY transaction_id
), earlier AS (
    SELECT DISTINCT transaction_id FROM fact_revenue WHERE _loaded_at <= TIMESTAMP '${then}'
), net AS (
    SELECT dv.division, CAST(date_trunc('month', l.d) AS DATE) AS month, l.known, e.transaction_id IS NOT NULL AS sent,
           l.gross_amount + l.return_amount + l.adjustment_amount + COALESCE(m.l0, 0) AS then_,
           l.gross_amount + l.return_amount + l.adjustment_amount + COALESCE(m.l1, 0) AS now_
    FROM lines l
    JOIN dim_division dv ON l.division_id = dv.division_id
    JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN memos m ON m.transaction_id = l.transaction_id
    LEFT JOIN earlier e ON e.transaction_id = l.transaction_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), months AS (
    SELECT division, month,
           COALESCE(SUM(then_) FILTER (WHERE known), 0) AS net_then,
           COALESCE(SUM(now_) FILTER (WHERE NOT known AND NOT sent), 0) AS late_lines,
           COALESCE(SUM(now_) FILTER (WHERE NOT known AND sent), 0) AS resent_lines,
           COALESCE(SUM(now_ - then_) FILTER (WHERE known), 0) AS late_returns,
           COALESCE(SUM(now_), 0) AS net_now
    FROM net WHERE month + INTERVAL 1 MONTH <= TIMESTAMP '${then}'
    GROUP BY ALL
)
SELECT * FROM months WHERE late_lines <> 0 OR resent_lines <> 0 OR late_returns <> 0
