-- Net revenue and YoY per customer segment (channel as stored).
WITH lines AS (
    SELECT f.*, CAST(try_strptime(lpad(CAST(f.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
    FROM fact_revenue f
    WHERE NOT f.is_intercompany AND NOT f.is_test_data
), l AS (
    SELECT c.channel AS segment, CAST(date_trunc('month', l.d) AS DATE) AS month,
           l.gross_amount + l.return_amount + l.adjustment_amount AS net
    FROM lines l JOIN dim_customer c ON l.customer_id = c.customer_id
    WHERE l.d BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
), s AS (
    SELECT segment,
           SUM(net) FILTER (WHERE month = DATE '${month}') AS net_revenue,
           SUM(net) FILTER (WHERE month = CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE)) AS net_revenue_py
    FROM l WHERE month IN (DATE '${month}', CAST(DATE '${month}' - INTERVAL 12 MONTH AS DATE))
    GROUP BY segment
)
SELECT segment, net_revenue, net_revenue_py,
       CASE WHEN net_revenue_py = 0 THEN NULL
            ELSE CAST(COALESCE(net_revenue, 0) - net_revenue_py AS DOUBLE) / CAST(net_revenue_py AS DOUBLE) END AS yoy_pct
FROM s
