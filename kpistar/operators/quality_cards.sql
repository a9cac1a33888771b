-- Last load time and row count of each fact as of the check time.
SELECT TIMESTAMP '${as_of}' AS as_of,
       (SELECT MAX(_loaded_at) FROM fact_revenue WHERE _loaded_at <= TIMESTAMP '${as_of}') AS revenue_last_load,
       (SELECT MAX(_loaded_at) FROM fact_opex WHERE _loaded_at <= TIMESTAMP '${as_of}') AS opex_last_load,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM fact_revenue WHERE _loaded_at <= TIMESTAMP '${as_of}') AS revenue_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM fact_opex WHERE _loaded_at <= TIMESTAMP '${as_of}') AS opex_rows
