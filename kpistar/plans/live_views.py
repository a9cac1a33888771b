"""The four reporting views as views in Spark's catalog.

SQL users query them by name from any session that shares the catalog: any session of
one application, or all applications where the catalog is a metastore.  A view is kept as
SQL text over the tables' folders, so every query reads what the tables hold at that
moment and nothing has to be refreshed.  The rows equal those of the views built in
``operators``; as there, lines are summed per month before they meet a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpistar.config import CALENDAR_END, CALENDAR_START, FISCAL_YEAR_END_MONTH
from kpistar.sources.star import Star, table_path

_PERIOD = """CAST(date_trunc('month', d) AS DATE) AS month,
           year(add_months(d, {shift})) AS fiscal_year, quarter(add_months(d, {shift})) AS fiscal_quarter"""
_DATED = "date_key BETWEEN {first:%Y%m%d} AND {last:%Y%m%d}"
_DATE = "try_to_date(lpad(CAST(date_key AS STRING), 8, '0'), 'yyyyMMdd') AS d"

#: Governed invoice lines on a real date, summed per month and the keys that the dimensions join on.
_REVENUE = f"""lines AS (
    SELECT *, gross_amount + return_amount + adjustment_amount AS net_amount, {_DATE}
    FROM {{fact_revenue}} WHERE NOT is_intercompany AND NOT is_test_data AND {_DATED}
), sums AS (
    SELECT division_id, product_id, currency_id, {_PERIOD},
           SUM(gross_amount) AS gross_revenue, SUM(return_amount) AS returns, SUM(adjustment_amount) AS adjustments,
           SUM(net_amount) AS net_revenue, SUM(cogs) AS cogs, SUM(quantity) AS units
    FROM lines WHERE d IS NOT NULL GROUP BY ALL
)"""
_MONEY = "DECIMAL(38,2)"

VIEWS = {
    "v_rpt_revenue_by_division": f"""WITH {_REVENUE}, base AS (
    SELECT division, region, product_line, therapeutic_class, fiscal_year, fiscal_quarter, month,
           CAST(SUM(gross_revenue) AS {_MONEY}) AS gross_revenue, CAST(SUM(returns) AS {_MONEY}) AS returns,
           CAST(SUM(adjustments) AS {_MONEY}) AS adjustments, CAST(SUM(net_revenue) AS {_MONEY}) AS net_revenue,
           CAST(SUM(cogs) AS {_MONEY}) AS cogs, CAST(SUM(units) AS BIGINT) AS units_sold
    FROM sums JOIN {{dim_division}} USING (division_id) JOIN {{dim_product}} USING (product_id)
    GROUP BY division, region, product_line, therapeutic_class, fiscal_year, fiscal_quarter, month
)
SELECT *, CASE WHEN net_revenue IS NULL OR cogs IS NULL THEN NULL WHEN net_revenue = 0 THEN 0D
               ELSE CAST(net_revenue - cogs AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS gross_margin_pct,
       LAG(net_revenue, 12) OVER series AS net_revenue_py,
       CAST(SUM(net_revenue) OVER (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class
                                   ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS {_MONEY}) AS net_revenue_r12m,
       CAST(SUM(net_revenue) OVER (PARTITION BY division, product_line, fiscal_year ORDER BY month, region, therapeutic_class
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {_MONEY}) AS net_revenue_ytd,
       LAG(net_revenue, 1) OVER series AS net_revenue_prior_month,
       RANK() OVER (PARTITION BY month ORDER BY net_revenue DESC NULLS FIRST) AS division_revenue_rank
FROM base
WINDOW series AS (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class)""",

    "v_rpt_opex_variance": f"""WITH spending AS (
    SELECT *, {_DATE} FROM {{fact_opex}} WHERE NOT is_test_data AND {_DATED}
), sums AS (
    SELECT cost_center_id, expense_category, {_PERIOD}, SUM(actual_amount) AS actual, SUM(budget_amount) AS budget
    FROM spending WHERE d IS NOT NULL GROUP BY ALL
), base AS (
    SELECT cost_center_name AS cost_center, department, function_area, expense_category, month, fiscal_year, fiscal_quarter,
           CAST(SUM(actual) AS {_MONEY}) AS actual_opex, CAST(SUM(budget) AS {_MONEY}) AS budget_opex
    FROM sums JOIN {{dim_cost_center}} USING (cost_center_id)
    GROUP BY cost_center_name, department, function_area, expense_category, month, fiscal_year, fiscal_quarter
)
SELECT *, CAST(actual_opex - budget_opex AS {_MONEY}) AS opex_variance,
       CAST(actual_opex - budget_opex AS DOUBLE) / NULLIF(CAST(budget_opex AS DOUBLE), 0) AS opex_variance_pct,
       CAST(SUM(actual_opex) OVER year AS {_MONEY}) AS actual_opex_ytd, CAST(SUM(budget_opex) OVER year AS {_MONEY}) AS budget_opex_ytd,
       LAG(actual_opex, 12) OVER (PARTITION BY cost_center, expense_category ORDER BY month, department, function_area) AS actual_opex_py,
       CAST(SUM(actual_opex) OVER last_three AS DOUBLE) / NULLIF(COUNT(actual_opex) OVER last_three, 0) AS actual_opex_3m_avg
FROM base
WINDOW year AS (PARTITION BY cost_center, expense_category, fiscal_year ORDER BY month, department, function_area
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       last_three AS (PARTITION BY cost_center, expense_category ORDER BY month, department, function_area
                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""",

    "v_rpt_constant_currency_revenue": f"""WITH {_REVENUE}, local AS (
    SELECT division, month, currency_code, CAST(SUM(net_revenue) AS {_MONEY}) AS net_revenue_local
    FROM sums JOIN {{dim_division}} USING (division_id) JOIN {{dim_currency}} USING (currency_id)
    GROUP BY division, month, currency_code
), monthly AS (
    SELECT currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
           CAST(SUM(rate) AS DOUBLE) / NULLIF(COUNT(rate), 0) AS rate
    FROM {{fact_fx_rates}} GROUP BY ALL
), rates AS (
    SELECT *, LAG(rate, 12) OVER (PARTITION BY currency_pair ORDER BY month) AS rate_py FROM monthly
)
SELECT division, local.month, currency_code, net_revenue_local,
       CAST(net_revenue_local AS DOUBLE) * rate AS net_revenue_usd,
       CAST(net_revenue_local AS DOUBLE) * rate_py AS net_revenue_constant_currency,
       CAST(net_revenue_local AS DOUBLE) * rate - CAST(net_revenue_local AS DOUBLE) * COALESCE(rate_py, rate) AS fx_impact
FROM local LEFT JOIN rates ON currency_pair = currency_code || '/USD' AND rates.month = local.month""",

    "v_rpt_margin_bridge": f"""WITH {_REVENUE}, cells AS (
    SELECT division, product_line, month, CAST(SUM(net_revenue) AS {_MONEY}) AS net_revenue,
           CAST(SUM(cogs) AS {_MONEY}) AS cogs, SUM(units) AS units
    FROM sums JOIN {{dim_division}} USING (division_id) JOIN {{dim_product}} USING (product_id)
    GROUP BY division, product_line, month
), priced AS (
    SELECT *, CASE WHEN units = 0 THEN 0D ELSE CAST(net_revenue AS DOUBLE) / units END AS price FROM cells
), paired AS (
    SELECT *, LAG(net_revenue) OVER series AS net_revenue_pp, LAG(cogs) OVER series AS cogs_pp,
           COALESCE(LAG(units) OVER series, 0) AS units_pp, COALESCE(LAG(price) OVER series, 0D) AS price_pp
    FROM priced WINDOW series AS (PARTITION BY division, product_line ORDER BY month)
), effects AS (
    SELECT *, (price - price_pp) * units_pp AS rate_effect, (units - units_pp) * price_pp AS volume_effect FROM paired
)
SELECT division, product_line, month, net_revenue, cogs, CAST(net_revenue - cogs AS {_MONEY}) AS gross_profit,
       net_revenue_pp, cogs_pp, CAST(COALESCE(net_revenue_pp, 0) - COALESCE(cogs_pp, 0) AS {_MONEY}) AS gross_profit_pp,
       rate_effect, volume_effect,
       CAST(net_revenue - COALESCE(net_revenue_pp, 0) AS DOUBLE) - rate_effect - volume_effect AS mix_effect
FROM effects""",
}


def publish_live_views(spark: SparkSession, location: str, calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                       fy_end_month: int = FISCAL_YEAR_END_MONTH) -> None:
    """Create the four views over the tables at ``location``, or replace them.

    They report from the first to the last day of ``calendar``.  The names are created in
    the session's current database.
    """
    tables = {name: f"parquet.`{table_path(location, name).replace('`', '``')}`" for name in Star.TABLES}
    for name, text in VIEWS.items():
        query = text.format(first=calendar[0], last=calendar[1], shift=12 - fy_end_month, **tables)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def describe_live_views(spark: SparkSession) -> DataFrame:
    """One row per view, read through its name: its rows and its first and last month (NULL when empty)."""
    parts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count"),
                                   F.min("month").alias("first_month"), F.max("month").alias("last_month")) for name in VIEWS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
