"""The revenue reporting view and its relatives.

Governed lines are invoice lines that are neither intercompany nor test
data; a NULL flag drops the line.  Net revenue is gross + returns +
adjustments per line, so a line with one NULL part adds nothing to net
revenue while its other amounts still count.

Amounts are summed in the line's own currency: the revenue view reports
them unconverted.  USD figures come from the constant-currency view and
the five-way bridge.

Plan shape: the fact is scanned once with only the needed columns and the
two flag predicates pushed to Parquet, joined to the broadcast calendar,
and partially aggregated on the map side to (division_id, product_id,
month).  Only those partial sums are shuffled, so the shuffle volume grows
with divisions x products x months, not with invoice lines.  Dimensions are
joined to that small result; the windows then run on monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.functions.calendar import fiscal_quarter, fiscal_year
from kpistar.functions.money import line_net, money, ratio, view_margin_pct
from kpistar.operators.dims import with_month
from kpistar.sources.star import Star

VIEW_GRAIN = ["division", "region", "product_line", "therapeutic_class",
              "fiscal_year", "fiscal_quarter", "month"]
SERIES = ["division", "product_line"]
SERIES_ORDER = ["month", "region", "therapeutic_class"]

REVENUE_VIEW_COLUMNS = [
    "division", "region", "product_line", "therapeutic_class", "fiscal_year", "fiscal_quarter",
    "month", "gross_revenue", "returns", "adjustments", "net_revenue", "cogs", "units_sold",
    "gross_margin_pct", "net_revenue_py", "net_revenue_r12m", "net_revenue_ytd",
    "net_revenue_prior_month", "division_revenue_rank"]


def governed(fact: DataFrame) -> DataFrame:
    """Lines with both exclusion flags FALSE (a NULL flag drops the line)."""
    return fact.where(~F.col("is_intercompany") & ~F.col("is_test_data"))


def governed_lines(fact: DataFrame) -> DataFrame:
    """Governed lines with their net amount; NULL when any part is NULL."""
    return governed(fact).withColumn("net_amount", line_net())


def dated_lines(star: Star, columns: list[str]) -> DataFrame:
    """Governed lines on a date of the star's calendar, with month and fiscal period.

    If the star has monthly revenue, its rows stand for the lines, unless a column is asked
    for that they lack.  They give the same sums per month, but not the same counts.
    """
    if star.monthly_revenue is not None and set(columns) <= {*CELL_KEYS, *_SUMS.values()}:
        cells = star.monthly_revenue.withColumnsRenamed(CELL_SUMS)
        return cells.select(*dict.fromkeys(columns), "month", fiscal_year(F.col("month")).alias("fiscal_year"),
                            fiscal_quarter(F.col("month")).alias("fiscal_quarter"))
    lines = governed_lines(star.fact_revenue).select(*dict.fromkeys(["date_key", *columns]))
    return with_month(lines, star.calendar)


_SUMS = {
    "gross_revenue": "gross_amount",
    "returns": "return_amount",
    "adjustments": "adjustment_amount",
    "net_revenue": "net_amount",
    "cogs": "cogs",
    "units_sold": "quantity",
}


#: What monthly revenue is kept by, and its sums with the line amounts they add up.
CELL_KEYS = ["division_id", "product_id", "currency_id"]
CELL_SUMS = _SUMS


def revenue_cells_by_month(star: Star) -> DataFrame:
    """Governed revenue per month, division, product and currency id, with the number of lines.
    Ids that no dimension knows are kept, as are NULL ones; a sum of NULLs only is NULL."""
    lines = dated_lines(star, ["date_key", *CELL_KEYS, *_SUMS.values()])
    return lines.groupBy("month", *CELL_KEYS).agg(
        *[(F.sum(c) if k == "units_sold" else money(F.sum(c))).alias(k) for k, c in _SUMS.items()], F.count("*").alias("line_count"))


def _sum_all(src: dict[str, str]) -> list:
    return [F.sum(c).alias(name) for name, c in src.items()]


def revenue_monthly(star: Star) -> DataFrame:
    """Governed revenue by division, region, product line, class and month.

    Sums gross_revenue, returns, adjustments, net_revenue, cogs and
    units_sold.  NULL attributes group together.
    """
    lines = dated_lines(star, ["division_id", "product_id", *_SUMS.values()])
    pre = (lines.groupBy("division_id", "product_id", "month", "fiscal_year", "fiscal_quarter")
           .agg(*_sum_all({k: v for k, v in _SUMS.items()})))
    div = star.dim_division.select("division_id", "division", "region")
    prod = star.dim_product.select("product_id", "product_line", "therapeutic_class")
    # Partition by series once: the final sums and every series window then
    # run without a further shuffle.
    joined = pre.join(div, "division_id").join(prod, "product_id").repartition(*SERIES)
    out = joined.groupBy(*VIEW_GRAIN).agg(*_sum_all({k: k for k in _SUMS}))
    return out.select(*VIEW_GRAIN, *[money(k).alias(k) for k in _SUMS if k != "units_sold"],
                      F.col("units_sold").cast("bigint").alias("units_sold"))


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy(*SERIES_ORDER)


def with_revenue_comparatives(base: DataFrame, basis: str = "rows") -> DataFrame:
    """Margin, prior year, rolling 12, fiscal YTD, prior month and rank.

    With ``basis="rows"`` (the reporting view's rule) prior periods count
    rows of the series: after a missing month, "12 rows back" is not the
    same month last year.  ``basis="calendar"`` takes true calendar months
    (range frames over a month index); the fiscal YTD is the same on both.
    """
    w = _series_window()
    ytd = (Window.partitionBy(*SERIES, "fiscal_year").orderBy(*SERIES_ORDER)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_month = Window.partitionBy("month").orderBy(F.col("net_revenue").desc_nulls_first())
    net = F.col("net_revenue")
    if basis == "rows":
        py = F.lag(net, 12).over(w)
        r12 = F.sum(net).over(w.rowsBetween(-11, Window.currentRow))
        prior = F.lag(net, 1).over(w)
    elif basis == "calendar":
        base = base.withColumn("_mi", F.year("month") * 12 + F.month("month"))
        cw = Window.partitionBy(*SERIES, "region", "therapeutic_class").orderBy("_mi")
        py = F.sum(net).over(cw.rangeBetween(-12, -12))
        r12 = F.sum(net).over(cw.rangeBetween(-11, 0))
        prior = F.sum(net).over(cw.rangeBetween(-1, -1))
    else:
        raise ValueError(f"basis must be 'rows' or 'calendar', not {basis!r}")
    return base.select(
        "*",
        F.when(net.isNotNull() & F.col("cogs").isNotNull(),
               view_margin_pct("net_revenue", "cogs")).alias("gross_margin_pct"),
        money(py).alias("net_revenue_py"),
        money(r12).alias("net_revenue_r12m"),
        money(F.sum(net).over(ytd)).alias("net_revenue_ytd"),
        money(prior).alias("net_revenue_prior_month"),
        F.rank().over(by_month).cast("int").alias("division_revenue_rank"),
    ).select(*REVENUE_VIEW_COLUMNS)


def revenue_by_division(star: Star, basis: str = "rows") -> DataFrame:
    """The revenue reporting view: one row per division, region, product
    line, therapeutic class and month, with margin and comparatives."""
    return with_revenue_comparatives(revenue_monthly(star), basis)


def revenue_qtd(star: Star) -> DataFrame:
    """Fiscal quarter-to-date net revenue for every row of the revenue view."""
    base = revenue_monthly(star)
    w = (Window.partitionBy(*SERIES, "fiscal_year", "fiscal_quarter").orderBy(*SERIES_ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return base.select("division", "region", "product_line", "therapeutic_class", "month",
                       "fiscal_year", "fiscal_quarter", "net_revenue",
                       money(F.sum("net_revenue").over(w)).alias("net_revenue_qtd"))


def revenue_comparatives_calendar(star: Star) -> DataFrame:
    """Revenue comparatives on true calendar months.

    Prior year and prior month take the series' row exactly 12 or 1
    calendar months earlier (NULL when that month has no row); the rolling
    sum covers the 12 calendar months ending with the row.  All three use
    one range-framed window over a month index, so they share one shuffle
    and one sort.
    """
    base = revenue_monthly(star).withColumn("_mi", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("division", "region", "product_line", "therapeutic_class").orderBy("_mi")
    net = F.col("net_revenue")
    return base.select(
        "division", "region", "product_line", "therapeutic_class", "month", "net_revenue",
        money(F.sum(net).over(w.rangeBetween(-12, -12))).alias("net_revenue_py"),
        money(F.sum(net).over(w.rangeBetween(-1, -1))).alias("net_revenue_prior_month"),
        money(F.sum(net).over(w.rangeBetween(-11, 0))).alias("net_revenue_r12m"),
    )


def transaction_margin(star: Star) -> DataFrame:
    """Gross profit and margin per governed invoice line, in its own currency.

    No dimension join, so lines with unknown keys stay; a narrow map-only
    plan (scan, broadcast calendar join, projection) with no shuffle.
    """
    cols = ["transaction_id", "division_id", "product_id", "customer_id", "currency_id",
            "net_amount", "cogs"]
    lines = dated_lines(star, cols)
    gp = F.col("net_amount") - F.col("cogs")
    return lines.select(
        "transaction_id", "division_id", "product_id", "customer_id", "currency_id", "month",
        F.col("net_amount").cast("decimal(17,2)").alias("net_amount"), "cogs",
        gp.cast("decimal(18,2)").alias("gross_profit"),
        ratio(gp, "net_amount").alias("margin_pct"))
