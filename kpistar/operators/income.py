"""The company's income statement: from net revenue to operating income, in USD.

Revenue and expenses are first reduced to the latest load of each line, so that what
was loaded twice counts once, and late return memos are netted into their invoice month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.functions.money import money
from kpistar.operators.adjustments import latest_expenses, latest_lines, restate_late_returns
from kpistar.operators.dims import bounded, with_month
from kpistar.operators.fx import BASE_CURRENCY, fx_monthly_rates
from kpistar.operators.opex import governed_opex
from kpistar.operators.revenue import dated_lines
from kpistar.sources.star import Star

PERIOD = ["fiscal_year", "fiscal_quarter"]
#: Spending that is an investment, not an expense of the period.
CAPITALIZED = ("Capitalized Software",)


def _revenue_usd(star: Star, base_currency: str) -> DataFrame:
    """Net revenue and cost of goods per fiscal quarter at the mean rate of the invoice month,
    and how many lines have no rate."""
    lines = dated_lines(star, ["date_key", "division_id", "product_id", "currency_id", "net_amount", "cogs"])
    cells = lines.groupBy("division_id", "product_id", "currency_id", "month", *PERIOD).agg(
        F.sum("net_amount").alias("net"), F.sum("cogs").alias("cogs"), F.count("*").alias("lines"))
    cells = (cells.join(star.dim_division.select("division_id"), "division_id").join(star.dim_product.select("product_id"), "product_id")
             .join(star.dim_currency.select("currency_id", "currency_code"), "currency_id", "left"))
    rates = bounded(fx_monthly_rates(star.fact_fx_rates).select("currency_pair", "month", "avg_rate"))
    cells = cells.withColumn("currency_pair", F.concat("currency_code", F.lit(f"/{BASE_CURRENCY}"))).join(
        rates, ["currency_pair", "month"], "left")
    rate = F.when(F.col("currency_code") == base_currency, F.lit(1.0)).otherwise(F.col("avg_rate"))
    return cells.groupBy(*PERIOD).agg(
        F.sum(F.col("net").cast("double") * rate).alias("net_revenue"), F.sum(F.col("cogs").cast("double") * rate).alias("cogs"),
        F.sum(F.when(rate.isNull(), F.col("lines")).otherwise(0)).alias("unconverted_lines"))


def income_statement(star: Star, capitalized: tuple[str, ...] = CAPITALIZED, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """One row per fiscal year and quarter, and one per year with quarter 0.

    Lines whose currency is unknown or has no rate in their month are left out of the
    amounts and counted in unconverted_lines.  Expenses are in USD as loaded; the
    ``capitalized`` categories (whatever their case and outer spaces) don't count.  A
    period appears if it has a line of either kind; a sum without lines is 0.
    """
    lines = restate_late_returns(latest_lines(star.fact_revenue), star.late_returns)
    revenue = _revenue_usd(star.replace(fact_revenue=lines), base_currency)
    category = F.lower(F.trim("expense_category"))
    expenses = governed_opex(latest_expenses(star.fact_opex)).where(
        category.isNull() | ~category.isin([c.lower() for c in capitalized]))
    expenses = (with_month(expenses, star.calendar).groupBy("cost_center_id", *PERIOD).agg(F.sum("actual_amount").alias("opex"))
                .join(star.dim_cost_center.select("cost_center_id"), "cost_center_id").groupBy(*PERIOD).agg(F.sum("opex").alias("opex")))
    both = revenue.unionByName(expenses, allowMissingColumns=True)
    periods = both.groupingSets([PERIOD, PERIOD[:1]], *PERIOD).agg(
        F.grouping("fiscal_quarter").alias("whole_year"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("net_revenue", "cogs", "opex", "unconverted_lines")])
    gross_profit = F.col("net_revenue") - F.col("cogs")
    return periods.select(
        "fiscal_year", F.when(F.col("whole_year") == 1, 0).otherwise(F.col("fiscal_quarter")).alias("fiscal_quarter"),
        "net_revenue", "cogs", gross_profit.alias("gross_profit"), money("opex").alias("opex"),
        (gross_profit - F.col("opex").cast("double")).alias("operating_income"), "unconverted_lines")
