"""Exchange rates and the constant-currency view.

Rates are USD per unit of foreign currency, one row per pair and trading
day.  Monthly rates are unweighted means of the daily rows.  The rate table
reduced to pairs x months (or pairs x days) is bounded by the number of
currencies and the calendar, so it is broadcast to the revenue side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.functions.money import money
from kpistar.operators.dims import bounded
from kpistar.operators.revenue import dated_lines
from kpistar.sources.star import Star

BASE_CURRENCY = "USD"


def fx_monthly_rates(fx: DataFrame) -> DataFrame:
    """Mean rate per pair and month, and the mean 12 rows earlier.

    ``avg_rate_py`` counts rows of the pair's months, so a missing month
    shifts it (the reporting view's rule).  Repeated and restated rows each
    count; NULL rates are ignored.
    """
    monthly = (fx.select("currency_pair", F.trunc("rate_date", "month").alias("month"), "rate")
               .groupBy("currency_pair", "month")
               .agg(F.sum("rate").alias("_s"), F.count("rate").alias("rate_rows")))
    avg = F.when(F.col("rate_rows") > 0, F.col("_s").cast("double") / F.col("rate_rows"))
    w = Window.partitionBy("currency_pair").orderBy("month")
    return (monthly.withColumn("avg_rate", avg)
            .select("currency_pair", "month", "avg_rate",
                    F.lag("avg_rate", 12).over(w).alias("avg_rate_py"),
                    F.col("rate_rows").cast("bigint").alias("rate_rows")))


def revenue_by_currency(star: Star) -> DataFrame:
    """Governed local net revenue by division, month and currency code.

    No product join, so lines with unknown products still count here.
    """
    lines = dated_lines(star, ["division_id", "currency_id", "net_amount"])
    pre = lines.groupBy("division_id", "currency_id", "month").agg(
        F.sum("net_amount").alias("net"))
    div = star.dim_division.select("division_id", "division")
    cur = star.dim_currency.select("currency_id", "currency_code")
    return (pre.join(div, "division_id").join(cur, "currency_id")
            .groupBy("division", "month", "currency_code")
            .agg(money(F.sum("net")).alias("net_revenue_local")))


def constant_currency_revenue(star: Star, base_identity: bool = False,
                              base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Local revenue translated at this year's and last year's monthly rates.

    A currency without a ``<code>/USD`` pair (SEK, and USD itself unless
    ``base_identity``) gets NULL in all three USD columns; with no
    prior-year rate the constant-currency value is NULL and the FX impact 0.
    ``base_identity=True`` gives the base currency a rate of 1 in both years.
    """
    local = revenue_by_currency(star)
    rates = bounded(fx_monthly_rates(star.fact_fx_rates).select(
        "currency_pair", F.col("month").alias("_rm"), "avg_rate", "avg_rate_py"))
    joined = local.join(
        rates, (F.concat(F.col("currency_code"), F.lit("/USD")) == F.col("currency_pair"))
        & (F.col("month") == F.col("_rm")), "left")
    rate, rate_py = F.col("avg_rate"), F.col("avg_rate_py")
    if base_identity:
        is_base = F.col("currency_code") == base_currency
        rate = F.when(is_base, F.lit(1.0)).otherwise(rate)
        rate_py = F.when(is_base, F.lit(1.0)).otherwise(rate_py)
    loc = F.col("net_revenue_local").cast("double")
    usd = loc * rate
    return joined.select(
        "division", "month", "currency_code", "net_revenue_local",
        usd.alias("net_revenue_usd"),
        (loc * rate_py).alias("net_revenue_constant_currency"),
        (usd - loc * F.coalesce(rate_py, rate)).alias("fx_impact"))


def daily_rates(fx: DataFrame, end: dt.date) -> DataFrame:
    """Rate of each pair on every calendar day, carried forward over days
    without a published rate (weekends, holidays, gaps).

    The rate of a day is the mean of that day's rows; a day without rows
    takes the latest earlier day that has some.  The spine runs from the
    pair's first rate to ``end`` (pairs x days, bounded by the calendar).
    """
    day_mean = fx.groupBy("currency_pair", "rate_date").agg(
        (F.sum("rate").cast("double") / F.count("rate")).alias("day_rate"))
    spine = (fx.groupBy("currency_pair").agg(F.min("rate_date").alias("_first"))
             .select("currency_pair", F.explode(F.sequence(
                 F.col("_first"), F.greatest(F.col("_first"), F.lit(end)))).alias("rate_date")))
    w = (Window.partitionBy("currency_pair").orderBy("rate_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spine.join(day_mean, ["currency_pair", "rate_date"], "left")
            .select("currency_pair", "rate_date",
                    F.last("day_rate", ignorenulls=True).over(w).alias("rate")))


def revenue_at_daily_rates(star: Star, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Governed revenue converted at each invoice date's rate.

    Lines are summed per division, currency and invoice date before the
    rate join (one rate applies to the whole day), so the as-of lookup is an
    equi-join of day totals to a broadcast pair x day table.
    """
    lines = dated_lines(star, ["date_key", "division_id", "currency_id", "net_amount"])
    day = (lines.groupBy("division_id", "currency_id", "date_key", "month")
           .agg(F.sum("net_amount").alias("net"),
                F.count("net_amount").alias("n_lines")))
    div = star.dim_division.select("division_id", "division")
    cur = star.dim_currency.select("currency_id", "currency_code")
    rates = bounded(daily_rates(star.fact_fx_rates, star.calendar[1]).select(
        "currency_pair", F.col("rate_date").alias("_rd"), "rate"))
    d = day.join(div, "division_id").join(cur, "currency_id").withColumn(
        "_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    j = d.join(rates, (F.concat(F.col("currency_code"), F.lit("/USD")) == F.col("currency_pair"))
               & (F.col("_date") == F.col("_rd")), "left")
    rate = F.when(F.col("currency_code") == base_currency, F.lit(1.0)).otherwise(F.col("rate"))
    j = j.withColumn("_rate", rate)
    return j.groupBy("division", "month", "currency_code").agg(
        money(F.sum("net")).alias("net_revenue_local"),
        F.sum(F.col("net").cast("double") * F.col("_rate")).alias("net_revenue_usd"),
        F.sum(F.when(F.col("_rate").isNull(), F.col("n_lines")).otherwise(0))
        .cast("bigint").alias("unconverted_lines"))
