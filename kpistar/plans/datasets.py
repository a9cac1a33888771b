"""Dashboard datasets: the tables behind each visual of the six pages.

Every dataset is computed from one shared monthly base (the revenue view's
rows and the OPEX view's rows, both already aggregated from the facts), so
a full dashboard refresh scans each fact once when the base is persisted.
Top-N lists break ties on the member's key; sparklines are arrays of
(month, value) structs sorted by month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpistar.config import DEFAULT_THRESHOLDS
from kpistar.functions.calendar import month_index
from kpistar.functions.money import change_pct, margin_pct, money, ratio
from kpistar.functions.status import direction, opex_variance_status
from kpistar.operators import bridge, opex, quality, revenue
from kpistar.operators.dims import within
from kpistar.operators.opex import with_measure_variance
from kpistar.session import shared_dir
from kpistar.sources.star import Star


@dataclass
class ReportBase:
    """The star plus its two monthly reporting bases."""

    star: Star
    revenue: DataFrame
    opex: DataFrame

    @classmethod
    def of(cls, star: Star, first: dt.date | None = None, last: dt.date | None = None) -> "ReportBase":
        """Both bases from the month of ``first`` to that of ``last`` (default: all)."""
        return cls(star, revenue.revenue_monthly(star.replace(fact_revenue=within(star.fact_revenue, first, last))),
                   opex.opex_monthly(star.replace(fact_opex=within(star.fact_opex, first, last))))

    def persist(self) -> "ReportBase":
        """Keep both bases for reuse by many datasets.  They are monthly
        aggregates (divisions x lines x months, cost centers x categories x
        months), so they stay small however large the facts grow."""
        self.revenue = self.revenue.persist(StorageLevel.MEMORY_AND_DISK)
        self.opex = self.opex.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.revenue.unpersist()
        self.opex.unpersist()


def months_back(m: dt.date, n: int) -> dt.date:
    i = m.year * 12 + m.month - 1 - n
    return dt.date(i // 12, i % 12 + 1, 1)


def _lit(m: dt.date) -> Column:
    return F.lit(m)


def _month_spine(spark, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(
        _lit(first), _lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def _position(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a top-k: each task
    keeps its best n, then one final merge of at most n rows per task)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# -- Executive summary ---------------------------------------------------------------

def executive_cards(base: ReportBase, m: dt.date) -> DataFrame:
    """One row of summary cards for month ``m``.

    Every card is a conditional sum over the monthly bases (month m, m-12,
    the fiscal year to date, the trailing twelve months), so the cards come
    from one aggregate of each base; ratios are recomputed from those sums.
    """
    py_m, r12_first = months_back(m, 12), months_back(m, 11)
    fy_first = dt.date(m.year if m.month >= 7 else m.year - 1, 7, 1)
    month = F.col("month")

    def in_month(x: dt.date, col: str) -> Column:
        return F.sum(F.when(month == _lit(x), F.col(col)))

    def between(lo: dt.date, col: str) -> Column:
        return F.sum(F.when(month.between(_lit(lo), _lit(m)), F.col(col)))

    rev = base.revenue.where(month.between(_lit(min(py_m, fy_first)), _lit(m))).agg(
        money(in_month(m, "net_revenue")).alias("net_revenue"),
        money(in_month(m, "cogs")).alias("_cogs"),
        money(in_month(py_m, "net_revenue")).alias("net_revenue_py"),
        money(in_month(py_m, "cogs")).alias("_cogs_py"),
        money(between(fy_first, "net_revenue")).alias("net_revenue_ytd"),
        money(between(r12_first, "net_revenue")).alias("net_revenue_r12m"))
    opx = base.opex.where(month == _lit(m)).agg(
        money(F.sum("actual_opex")).alias("_actual"), money(F.sum("budget_opex")).alias("_budget"))
    cards = with_measure_variance(rev.crossJoin(opx), "_actual", "_budget",  # two one-row totals
                                  "opex_variance", "opex_variance_pct")
    yoy = change_pct("net_revenue", "net_revenue_py")
    margin = margin_pct("net_revenue", "_cogs")
    yoy_pp = (margin - margin_pct("net_revenue_py", "_cogs_py")) * 100
    return cards.select(
        _lit(m).alias("month"), "net_revenue", "net_revenue_py", yoy.alias("revenue_yoy_pct"),
        margin.alias("gross_margin_pct"), yoy_pp.alias("gross_margin_yoy_pp"),
        "net_revenue_ytd", "net_revenue_r12m", "opex_variance", "opex_variance_pct",
        opex_variance_status(F.col("opex_variance_pct")).alias("opex_status"),
        direction(yoy).alias("revenue_direction"), direction(yoy_pp).alias("margin_direction"))


def company_monthly(base: ReportBase) -> DataFrame:
    return base.revenue.groupBy("month").agg(
        money(F.sum("net_revenue")).alias("net_revenue"), money(F.sum("cogs")).alias("cogs"))


def revenue_ytd_vs_plan(base: ReportBase, m: dt.date) -> DataFrame:
    """Company fiscal YTD revenue against plan, month by month up to ``m``."""
    spark = base.revenue.sparkSession
    first = dt.date(m.year if m.month >= 7 else m.year - 1, 7, 1)
    spine = _month_spine(spark, first, m)
    actual = company_monthly(base).where(F.col("month").between(_lit(first), _lit(m))).select(
        "month", F.col("net_revenue").alias("actual"))
    plan = (base.star.revenue_plan.where(F.col("month").between(_lit(first), _lit(m)))
            .groupBy("month").agg(money(F.sum("plan_amount")).alias("plan")))
    j = spine.join(actual, "month", "left").join(plan, "month", "left")
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # at most 12 rows
    j = j.select("month", "actual", "plan", money(F.sum("actual").over(run)).alias("actual_ytd"),
                 money(F.sum("plan").over(run)).alias("plan_ytd"))
    return j.select("*", money(F.col("actual_ytd") - F.col("plan_ytd")).alias("variance_ytd"),
                    ratio("actual_ytd", "plan_ytd").alias("attainment_pct"))


def plan_attainment_by_division(base: ReportBase, m: dt.date) -> DataFrame:
    """Fiscal YTD actual against plan per division up to month ``m``.

    Divisions are matched by name, as the plan is kept; a division with a
    plan but no revenue (or the reverse) still gets a row.
    """
    first = dt.date(m.year if m.month >= 7 else m.year - 1, 7, 1)
    actual = (base.revenue.where(F.col("month").between(_lit(first), _lit(m)))
              .groupBy("division").agg(money(F.sum("net_revenue")).alias("actual_ytd")))
    plan = (base.star.revenue_plan.where(F.col("month").between(_lit(first), _lit(m)))
            .groupBy("division").agg(money(F.sum("plan_amount")).alias("plan_ytd")))
    j = actual.join(plan, "division", "full_outer")
    return j.select("division", "actual_ytd", "plan_ytd",
                    money(F.col("actual_ytd") - F.col("plan_ytd")).alias("variance_ytd"),
                    ratio("actual_ytd", "plan_ytd").alias("attainment_pct"))


def revenue_trend_13m(base: ReportBase, m: dt.date) -> DataFrame:
    """13 months of company revenue ending ``m`` with prior year and MoM change.

    Each monthly total is exploded into the month it belongs to, the month
    a year later (as that month's prior year) and the next month (as its
    previous month), then summed by month: one pass over the base.
    """
    spark = base.revenue.sparkSession
    first = months_back(m, 12)
    tot = base.revenue.groupBy("month").agg(F.sum("net_revenue").alias("net"),
                                            F.count(F.lit(1)).alias("n"))
    shifted = tot.select(F.explode(F.array(
        *[F.struct(F.add_months("month", k).alias("month"), F.lit(k).alias("k"), "net", "n")
          for k in (0, 12, 1)])).alias("s")).select("s.*")
    shifted = shifted.where(F.col("month").between(_lit(first), _lit(m)))

    def side(k: int) -> Column:
        return F.when(F.col("k") == k, F.col("net"))

    def present(k: int) -> Column:
        return F.sum(F.when(F.col("k") == k, F.col("n"))) > 0

    by_month = shifted.groupBy("month").agg(
        F.when(present(0), money(F.sum(side(0)))).alias("net_revenue"),
        F.when(present(12), money(F.sum(side(12)))).alias("net_revenue_py"),
        F.when(present(1), money(F.sum(side(1)))).alias("_prev"))
    j = _month_spine(spark, first, m).join(by_month, "month", "left")
    return j.select("month", "net_revenue", "net_revenue_py",
                    money(F.col("net_revenue") - F.col("_prev")).alias("mom_change"),
                    change_pct("net_revenue", "net_revenue_py").alias("yoy_pct"))


def division_ranking(base: ReportBase, m: dt.date) -> DataFrame:
    """Net revenue per division in ``m``, ranked, with prior year."""
    py_m = months_back(m, 12)
    r = base.revenue.where(F.col("month").isin(_lit(m), _lit(py_m)))
    agg = r.groupBy("division").agg(
        F.sum(F.when(F.col("month") == _lit(m), F.col("net_revenue"))).alias("_net"),
        F.count_if(F.col("month") == _lit(m)).alias("_rows"),
        F.sum(F.when(F.col("month") == _lit(py_m), F.col("net_revenue"))).alias("_py"))
    agg = agg.where(F.col("_rows") > 0).select(
        "division", money("_net").alias("net_revenue"), money("_py").alias("net_revenue_py"))
    w = Window.orderBy(F.col("net_revenue").desc_nulls_last())  # one row per division
    return agg.select("division", "net_revenue", "net_revenue_py",
                      ratio(F.col("net_revenue") - F.col("net_revenue_py"), "net_revenue_py")
                      .alias("yoy_pct"), F.rank().over(w).cast("int").alias("revenue_rank"))


def product_line_trend(base: ReportBase, m: dt.date) -> DataFrame:
    r = base.revenue.where(F.col("month").between(_lit(months_back(m, 12)), _lit(m)))
    return r.groupBy("product_line", "month").agg(money(F.sum("net_revenue")).alias("net_revenue"))


def division_quarter_matrix(base: ReportBase, m: dt.date) -> DataFrame:
    """Division x fiscal quarter matrix for m's fiscal year, with a sparkline."""
    fy = m.year + 1 if m.month >= 7 else m.year
    monthly = (base.revenue.where(F.col("fiscal_year") == fy)
               .groupBy("division", "month", "fiscal_quarter")
               .agg(money(F.sum("net_revenue")).alias("net_revenue")))
    q = {i: money(F.sum(F.when(F.col("fiscal_quarter") == i, F.col("net_revenue")))).alias(f"q{i}")
         for i in range(1, 5)}
    return monthly.groupBy("division").agg(
        F.lit(fy).cast("int").alias("fiscal_year"), q[1], q[2], q[3], q[4],
        money(F.sum("net_revenue")).alias("total"),
        F.array_sort(F.collect_list(F.struct("month", "net_revenue"))).alias("sparkline"))


def _customer_months(star: Star, m: dt.date) -> DataFrame:
    """Governed net revenue per customer in m and m-12 (summed before the
    customer join; partial aggregation absorbs the hot customers)."""
    py_m = months_back(m, 12)
    keys = [(x.year * 10000 + x.month * 100 + 1, x.year * 10000 + x.month * 100 + 31)
            for x in (m, py_m)]
    dk = F.col("date_key")
    fact = star.fact_revenue.where(dk.between(*keys[0]) | dk.between(*keys[1]))
    lines = revenue.dated_lines(star.replace(fact_revenue=fact), ["customer_id", "net_amount"])
    return (lines.where(F.col("month").isin(_lit(m), _lit(py_m)))
            .groupBy("customer_id").agg(
                F.sum(F.when(F.col("month") == _lit(m), F.col("net_amount"))).alias("_net"),
                F.count_if(F.col("month") == _lit(m)).alias("_n"),
                F.sum(F.when(F.col("month") == _lit(py_m), F.col("net_amount"))).alias("_py"),
                F.count_if(F.col("month") == _lit(py_m)).alias("_npy")))


def segment_revenue(base: ReportBase, m: dt.date) -> DataFrame:
    """Net revenue and YoY per customer segment (the customer's channel)."""
    cm = _customer_months(base.star, m)
    cust = base.star.dim_customer.select("customer_id", F.col("channel").alias("segment"))
    seg = cm.join(cust, "customer_id").groupBy("segment").agg(
        money(F.sum("_net")).alias("net_revenue"), F.sum("_n").alias("_n"),
        money(F.sum("_py")).alias("net_revenue_py"), F.sum("_npy").alias("_npy"))
    return seg.where((F.col("_n") > 0) | (F.col("_npy") > 0)).select(
        "segment", "net_revenue", "net_revenue_py",
        change_pct("net_revenue", "net_revenue_py").alias("yoy_pct"))


def top_customers(base: ReportBase, m: dt.date, n: int = 20) -> DataFrame:
    """The top ``n`` customers by net revenue in ``m``, with prior year."""
    cm = _customer_months(base.star, m).where(F.col("_net").isNotNull())
    cust = base.star.dim_customer.select("customer_id", "customer_name")
    j = cm.join(cust, "customer_id").select(
        "customer_id", "customer_name", money("_net").alias("net_revenue"),
        money("_py").alias("net_revenue_py"))
    top = _position(j, [F.col("net_revenue").desc(), F.col("customer_id")], n)
    return top.select("position", "customer_id", "customer_name", "net_revenue", "net_revenue_py",
                      ratio(F.col("net_revenue") - F.col("net_revenue_py"), "net_revenue_py")
                      .alias("yoy_pct"))


def drill_through(base: ReportBase, division: str | None = None,
                  product_line: str | None = None) -> DataFrame:
    """Monthly revenue, units and average price of one division or product line."""
    if (division is None) == (product_line is None):
        raise ValueError("give exactly one of division or product_line")
    r = base.revenue.where(F.col("division") == division if division is not None
                           else F.col("product_line") == product_line)
    agg = r.groupBy("month").agg(money(F.sum("net_revenue")).alias("net_revenue"),
                                 F.sum("units_sold").cast("bigint").alias("units_sold"))
    return agg.withColumn("avg_price", ratio("net_revenue", "units_sold"))


# -- Profitability -------------------------------------------------------------------

def margin_summary(base: ReportBase, m: dt.date) -> DataFrame:
    """Gross profit and margin in ``m`` per division and product line, with
    division subtotals (level 1) and a company total (level 2)."""
    r = base.revenue.where(F.col("month") == _lit(m))
    agg = r.groupingSets([["division", "product_line"], ["division"], []],
                         "division", "product_line").agg(
        money(F.sum("net_revenue")).alias("net_revenue"), money(F.sum("cogs")).alias("cogs"),
        (F.grouping("division") + F.grouping("product_line")).cast("int").alias("level"))
    return agg.select(
        "level", "division", "product_line", "net_revenue", "cogs",
        money(F.coalesce(F.col("net_revenue"), F.lit(0)) - F.coalesce(F.col("cogs"), F.lit(0)))
        .alias("gross_profit"),
        margin_pct("net_revenue", "cogs").alias("gross_margin_pct"))


def margin_trend_top5(base: ReportBase, m: dt.date, n: int = 5) -> DataFrame:
    """Trailing-12-month margin of the ``n`` largest divisions, the rest as 'Other'.

    Divisions are first summed per month; the ranking and the pooled sums
    are both taken from that small table.
    """
    r = base.revenue.where(F.col("month").between(_lit(months_back(m, 11)), _lit(m)))
    monthly = r.groupBy("division", "month").agg(F.sum("net_revenue").alias("net_revenue"),
                                                 F.sum("cogs").alias("cogs"))
    total = F.sum("net_revenue").over(Window.partitionBy("division"))
    ranked = monthly.withColumn("_t", total).withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.col("_t").desc(), F.col("division"))))
    j = ranked  # at most divisions x 12 rows in the global ranking window
    grp = F.when(F.col("_rank") <= n, F.col("division")).otherwise(F.lit("Other")).alias(
        "division_group")
    agg = j.groupBy(grp, "month").agg(money(F.sum("net_revenue")).alias("net_revenue"),
                                      money(F.sum("cogs")).alias("cogs"))
    return agg.withColumn("gross_margin_pct", margin_pct("net_revenue", "cogs"))


def margin_waterfall(base: ReportBase, m: dt.date) -> DataFrame:
    """Company rate, volume and mix totals for ``m``, one row per effect."""
    star = base.star.replace(fact_revenue=within(base.star.fact_revenue, last=m))  # the previous row may be any earlier month
    b = bridge.margin_bridge(star).where(F.col("month") == _lit(m))
    tot = b.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
                  for c in ("rate_effect", "volume_effect", "mix_effect")])
    steps = [F.struct(F.lit(name).alias("step"), F.lit(i).alias("step_order"),
                      F.col(col).alias("value"))
             for i, (name, col) in enumerate([("rate", "rate_effect"), ("volume", "volume_effect"),
                                               ("mix", "mix_effect")], start=1)]
    return tot.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


def division_scatter(base: ReportBase, m: dt.date) -> DataFrame:
    r = base.revenue.where(F.col("month") == _lit(m))
    agg = r.groupBy("division").agg(money(F.sum("net_revenue")).alias("net_revenue"),
                                    money(F.sum("cogs")).alias("cogs"),
                                    F.sum("units_sold").cast("bigint").alias("units_sold"))
    return agg.withColumn("gross_margin_pct", margin_pct("net_revenue", "cogs"))


# -- OPEX ------------------------------------------------------------------------------

def _opex_by(base: ReportBase, by: list[str], months: Column) -> DataFrame:
    o = base.opex.where(months)
    agg = o.groupBy(*by).agg(money(F.sum("actual_opex")).alias("actual"),
                             money(F.sum("budget_opex")).alias("budget"))
    return with_measure_variance(agg, "actual", "budget")


def opex_by_department(base: ReportBase, m: dt.date) -> DataFrame:
    d = _opex_by(base, ["department"], F.col("month") == _lit(m))
    w = Window.orderBy(F.col("variance").desc_nulls_last())  # one row per department
    return d.withColumn("variance_rank", F.rank().over(w).cast("int"))


def opex_trend(base: ReportBase) -> DataFrame:
    """Company OPEX per month with the mean over the calendar months m-2..m
    that have rows."""
    t = base.opex.groupBy("month").agg(money(F.sum("actual_opex")).alias("actual"),
                                       money(F.sum("budget_opex")).alias("budget"))
    w = Window.orderBy(month_index(F.col("month"))).rangeBetween(-2, 0)  # one row per month
    return t.withColumn("actual_3m_avg",
                        F.sum("actual").over(w).cast("double") / F.count("actual").over(w))


def opex_heatmap(base: ReportBase, m: dt.date) -> DataFrame:
    h = _opex_by(base, ["cost_center", "month"],
                 F.col("month").between(_lit(months_back(m, 11)), _lit(m)))
    return h.select("cost_center", "month", "variance", "variance_pct")


def top_cost_centers_by_pct(base: ReportBase, m: dt.date, n: int = 5) -> DataFrame:
    c = _opex_by(base, ["cost_center"], F.col("month") == _lit(m)).withColumn(
        "status", opex_variance_status(F.col("variance_pct")))
    top = _position(c, [F.col("variance_pct").desc_nulls_last(), F.col("cost_center")], n)
    return top.select("position", "cost_center", "actual", "budget", "variance", "variance_pct",
                      "status")


def top_opex_overruns(base: ReportBase, m: dt.date, n: int = 10) -> DataFrame:
    c = _opex_by(base, ["cost_center"], F.col("month") == _lit(m)).where(F.col("variance") > 0)
    top = _position(c, [F.col("variance").desc(), F.col("cost_center")], n)
    return top.select("position", "cost_center", "actual", "budget", "variance", "variance_pct")


def top_cost_centers_by_abs(base: ReportBase, m: dt.date, n: int = 10) -> DataFrame:
    c = _opex_by(base, ["cost_center"], F.col("month") == _lit(m)).withColumn(
        "over_5pct", F.coalesce(F.col("variance_pct") > DEFAULT_THRESHOLDS.opex_red, F.lit(False)))
    top = _position(c, [F.abs(F.col("variance")).desc_nulls_last(), F.col("cost_center")], n)
    spark_rows = (base.opex.where(F.col("month").between(_lit(months_back(m, 11)), _lit(m)))
                  .groupBy("cost_center", "month").agg(money(F.sum("actual_opex")).alias("actual"))
                  .groupBy("cost_center").agg(
                      F.array_sort(F.collect_list(F.struct("month", "actual"))).alias("sparkline")))
    return top.join(spark_rows, "cost_center", "left").select(
        "position", "cost_center", "actual", "budget", "variance", "variance_pct", "over_5pct",
        "sparkline")


# -- Variance bridge ---------------------------------------------------------------------

def _since_prior_period(star: Star, m: dt.date, compare: str) -> Star:
    """The revenue that the bridge of ``m`` reads.  Later months stay in: a line
    discontinued in ``m`` only shows while some month from ``m`` on has revenue."""
    first = months_back(m, bridge.COMPARE_MONTHS[compare])
    return star.replace(fact_revenue=within(star.fact_revenue, first))


def revenue_waterfall(base: ReportBase, m: dt.date, compare: str = "mom") -> DataFrame:
    """Seven ordered USD steps for ``m``: prior, rate, volume, mix, FX,
    returns, current, with running totals."""
    cells = bridge.five_way_cells(_since_prior_period(base.star, m, compare), compare).where(F.col("month") == _lit(m))
    steps = ["prior_usd", "rate_effect", "volume_effect", "mix_effect", "fx_effect",
             "returns_effect", "current_usd"]
    tot = cells.agg(*[F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in steps])
    names = ["prior", "rate", "volume", "mix", "fx", "returns", "current"]
    structs = []
    running = F.lit(0.0)
    for i, (s, name) in enumerate(zip(steps, names), start=1):
        running = F.col(s) if s == "current_usd" else running + F.col(s)
        structs.append(F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                                F.col(s).alias("value"), running.alias("running_total")))
    return tot.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def bridge_by_division(base: ReportBase, m: dt.date, compare: str = "mom") -> DataFrame:
    b = bridge.five_way_bridge(_since_prior_period(base.star, m, compare), compare).where(F.col("month") == _lit(m))
    return b.select("division", "rate_effect", "volume_effect", "mix_effect", "fx_effect",
                    "returns_effect", F.col("total_change").alias("total_variance"))


# -- Data quality -------------------------------------------------------------------------

def quality_datasets(base: ReportBase, as_of: dt.datetime) -> dict[str, DataFrame]:
    s = base.star
    return {
        "quality_cards": quality.quality_cards(s, as_of),
        "null_rates": quality.null_rates(s),
        "daily_row_counts": quality.daily_row_counts(s, as_of.date()),
        "orphan_counts": quality.orphan_counts(s),
    }


def all_datasets(base: ReportBase, m: dt.date, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Every dashboard page's dataset for report month ``m``."""
    out = {
        "executive_cards": executive_cards(base, m),
        "revenue_ytd_vs_plan": revenue_ytd_vs_plan(base, m),
        "revenue_trend_13m": revenue_trend_13m(base, m),
        "division_ranking": division_ranking(base, m),
        "top_cost_centers_by_pct": top_cost_centers_by_pct(base, m),
        "product_line_trend": product_line_trend(base, m),
        "division_quarter_matrix": division_quarter_matrix(base, m),
        "segment_revenue": segment_revenue(base, m),
        "top_customers": top_customers(base, m),
        "margin_summary": margin_summary(base, m),
        "margin_trend_top5": margin_trend_top5(base, m),
        "margin_waterfall": margin_waterfall(base, m),
        "division_scatter": division_scatter(base, m),
        "opex_by_department": opex_by_department(base, m),
        "opex_trend": opex_trend(base),
        "opex_heatmap": opex_heatmap(base, m),
        "top_opex_overruns": top_opex_overruns(base, m),
        "top_cost_centers_by_abs": top_cost_centers_by_abs(base, m),
        "revenue_waterfall": revenue_waterfall(base, m),
        "bridge_by_division": bridge_by_division(base, m),
    }
    out.update(quality_datasets(base, as_of))
    return out


def refresh_dashboard_datasets(star: Star, m: dt.date, as_of: dt.datetime, out_dir: str
                               ) -> DataFrame:
    """Build and store every dataset for month ``m`` from one shared monthly base.

    The invoice lines are summed per month once, and all revenue and bridge
    datasets roll up from these sums.
    Each dataset is written as partition ``report_month=m`` of its own
    table (dynamic overwrite: a rerun replaces exactly that month, and a
    stop before a dataset's commit leaves its previous copy whole).  The
    manifest of (dataset, row_count) is written last.
    """
    from kpistar.sources.sinks import read_partition, replace_partition, write_manifest

    spark = star.session
    shared_dir(spark)
    star = star.with_monthly_revenue(revenue.revenue_cells_by_month(star).checkpoint())
    base = ReportBase.of(star).persist()
    key = m.isoformat()
    counts = []
    try:
        for name, df in all_datasets(base, m, as_of).items():
            path = f"{out_dir}/{name}"
            replace_partition(df, path, "report_month", key)
            counts.append((name, read_partition(spark, path, "report_month", key).count()))
    finally:
        base.unpersist()
    return write_manifest(spark, f"{out_dir}/_manifest", "report_month", key, counts, "dataset")


