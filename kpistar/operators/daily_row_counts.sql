-- Rows loaded per day into each fact over the 30 days ending at the check date.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(TIMESTAMP '${as_of}' AS DATE) - INTERVAL 29 DAY,
                                       CAST(TIMESTAMP '${as_of}' AS DATE), INTERVAL 1 DAY)) AS DATE) AS load_date
), t AS (SELECT 'fact_revenue' AS table_name UNION ALL SELECT 'fact_opex'),
c AS (
    SELECT 'fact_revenue' AS table_name, CAST(_loaded_at AS DATE) AS load_date, COUNT(*) AS n
    FROM fact_revenue GROUP BY ALL
    UNION ALL
    SELECT 'fact_opex', CAST(_loaded_at AS DATE), COUNT(*) FROM fact_opex GROUP BY ALL
)
SELECT t.table_name, d.load_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows_loaded
FROM t CROSS JOIN days d LEFT JOIN c ON c.table_name = t.table_name AND c.load_date = d.load_date
