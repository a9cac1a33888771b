-- Facts whose latest load is more than 18 hours old (hour-truncated).
WITH l AS (
    SELECT 'fact_revenue' AS table_name, MAX(_loaded_at) AS last_refresh
    FROM fact_revenue WHERE _loaded_at <= TIMESTAMP '${as_of}'
    UNION ALL
    SELECT 'fact_opex', MAX(_loaded_at) FROM fact_opex WHERE _loaded_at <= TIMESTAMP '${as_of}'
), h AS (
    SELECT table_name, last_refresh,
           CAST(date_diff('hour', date_trunc('hour', last_refresh), date_trunc('hour', TIMESTAMP '${as_of}')) AS BIGINT)
               AS hours_since_refresh
    FROM l
)
SELECT * FROM h WHERE hours_since_refresh > 18
