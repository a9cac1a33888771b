"""The OPEX reporting view: actual against budget by cost center and category.

Test rows are dropped (a NULL flag drops the row).  Categories are matched
as stored, so 'travel ' and 'Travel' are separate rows.  A NULL budget
means the budget was not loaded: the view's variance is then NULL, while
the measures treat a blank budget as zero (see ``measures``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.functions.money import money, ratio
from kpistar.operators.dims import with_month
from kpistar.sources.star import Star

OPEX_GRAIN = ["cost_center", "department", "function_area", "expense_category",
              "month", "fiscal_year", "fiscal_quarter"]

OPEX_VIEW_COLUMNS = [
    "cost_center", "department", "function_area", "expense_category", "month", "fiscal_year",
    "fiscal_quarter", "actual_opex", "budget_opex", "opex_variance", "opex_variance_pct",
    "actual_opex_ytd", "budget_opex_ytd", "actual_opex_py", "actual_opex_3m_avg"]


def governed_opex(fact: DataFrame, exclude_categories: Iterable[str] = ()) -> DataFrame:
    out = fact.where(~F.col("is_test_data"))
    excluded = list(exclude_categories)
    if excluded:
        cat = F.col("expense_category")
        out = out.where(cat.isNull() | ~cat.isin(excluded))
    return out


def opex_monthly(star: Star, exclude_categories: Iterable[str] = ()) -> DataFrame:
    """Monthly actual and budget per cost center name, department, function
    area and category, summed before the cost-center join."""
    f = governed_opex(star.fact_opex, exclude_categories).select(
        "cost_center_id", "date_key", "expense_category", "actual_amount", "budget_amount")
    pre = (with_month(f, star.calendar)
           .groupBy("cost_center_id", "expense_category", "month", "fiscal_year", "fiscal_quarter")
           .agg(F.sum("actual_amount").alias("actual_opex"),
                F.sum("budget_amount").alias("budget_opex")))
    cc = star.dim_cost_center.select("cost_center_id", F.col("cost_center_name").alias("cost_center"),
                                     "department", "function_area")
    return (pre.join(cc, "cost_center_id").repartition("cost_center", "expense_category")
            .groupBy(*OPEX_GRAIN)
            .agg(money(F.sum("actual_opex")).alias("actual_opex"),
                 money(F.sum("budget_opex")).alias("budget_opex")))


def with_opex_comparatives(base: DataFrame, basis: str = "rows") -> DataFrame:
    """Variance, fiscal YTD, prior year and 3-month average.

    ``basis="rows"`` (the reporting view's rule) takes the prior year 12
    rows back and averages the last three rows; ``basis="calendar"`` uses
    the same calendar month a year earlier and the months m-2..m.
    """
    series = ["cost_center", "expense_category"]
    order = ["month", "department", "function_area"]
    w = Window.partitionBy(*series).orderBy(*order)
    ytd = (Window.partitionBy(*series, "fiscal_year").orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    actual, budget = F.col("actual_opex"), F.col("budget_opex")
    if basis == "rows":
        last3 = w.rowsBetween(-2, Window.currentRow)
        py = F.lag(actual, 12).over(w)
    elif basis == "calendar":
        base = base.withColumn("_mi", F.year("month") * 12 + F.month("month"))
        cw = Window.partitionBy(*series, "department", "function_area").orderBy("_mi")
        last3 = cw.rangeBetween(-2, 0)
        py = F.sum(actual).over(cw.rangeBetween(-12, -12))
    else:
        raise ValueError(f"basis must be 'rows' or 'calendar', not {basis!r}")
    variance = actual - budget
    return base.select(
        "*",
        money(variance).alias("opex_variance"),
        ratio(variance, budget).alias("opex_variance_pct"),
        money(F.sum(actual).over(ytd)).alias("actual_opex_ytd"),
        money(F.sum(budget).over(ytd)).alias("budget_opex_ytd"),
        money(py).alias("actual_opex_py"),
        (F.sum(actual).over(last3).cast("double") / F.count(actual).over(last3))
        .alias("actual_opex_3m_avg"),
    ).select(*OPEX_VIEW_COLUMNS)


def opex_variance(star: Star, exclude_categories: Iterable[str] = (),
                  basis: str = "rows") -> DataFrame:
    """The OPEX reporting view, optionally leaving out categories such as
    capitalized software or restructuring."""
    return with_opex_comparatives(opex_monthly(star, exclude_categories), basis)


def with_measure_variance(df: DataFrame, actual: str, budget: str,
                          variance: str = "variance", pct: str = "variance_pct") -> DataFrame:
    """variance = coalesce(actual, 0) - coalesce(budget, 0); pct = variance /
    budget, NULL when budget is 0 or NULL."""
    a, b = F.col(actual), F.col(budget)
    v = F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    return df.withColumn(variance, money(v)).withColumn(pct, ratio(F.col(variance), b))


def opex_rollup(star: Star) -> DataFrame:
    """Actual, budget and variance per month at four levels: cost center (0),
    department (1), function area (2) and company (3).

    One grouping-sets aggregate over the monthly view rows; a NULL department
    at levels 0-1 is a real group, told apart from a rolled-up one by
    ``grouping()``.
    """
    base = opex_monthly(star)
    keys = ["month", "function_area", "department", "cost_center"]
    agg = base.groupingSets(
        [keys, keys[:3], keys[:2], keys[:1]], *keys
    ).agg(money(F.sum("actual_opex")).alias("actual_opex"),
          money(F.sum("budget_opex")).alias("budget_opex"),
          (F.grouping("cost_center") + F.grouping("department") + F.grouping("function_area"))
          .cast("int").alias("level"))
    variance = F.col("actual_opex") - F.col("budget_opex")
    return agg.select("month", "level", "function_area", "department", "cost_center",
                      "actual_opex", "budget_opex", money(variance).alias("opex_variance"),
                      ratio(variance, "budget_opex").alias("opex_variance_pct"))
