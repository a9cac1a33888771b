"""Data-quality checks and the quality page's datasets.

A check returns only violations: zero rows is a pass.  Every check is a
single aggregate (or an anti-join and an aggregate) over the facts, so it
runs on the executors and only the handful of violation rows ever reach a
caller.  An explicit ``as_of`` replaces the clock, so a check is
reproducible; thresholds default to ``config.Thresholds``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpistar.config import DEFAULT_THRESHOLDS
from kpistar.functions.calendar import date_of_key, fiscal_month, fiscal_year, wall_time
from kpistar.functions.money import line_net, money, ratio
from kpistar.operators.dims import with_month
from kpistar.operators.revenue import governed, revenue_monthly
from kpistar.sources.star import Star

FACT_KEYS = {
    "fact_revenue -> dim_division": ("fact_revenue", "division_id", "dim_division"),
    "fact_revenue -> dim_product": ("fact_revenue", "product_id", "dim_product"),
    "fact_revenue -> dim_customer": ("fact_revenue", "customer_id", "dim_customer"),
    "fact_revenue -> dim_currency": ("fact_revenue", "currency_id", "dim_currency"),
    "fact_opex -> dim_cost_center": ("fact_opex", "cost_center_id", "dim_cost_center"),
}
CHECKED_PATHS = ["fact_revenue -> dim_division", "fact_revenue -> dim_product",
                 "fact_opex -> dim_cost_center"]

REQUIRED_FIELDS = {
    "fact_revenue": ["transaction_id", "division_id", "product_id", "customer_id", "currency_id",
                     "date_key", "gross_amount", "return_amount", "adjustment_amount", "cogs",
                     "quantity"],
    "fact_opex": ["cost_center_id", "date_key", "expense_category", "actual_amount"],
}


def _ts(value: dt.datetime) -> Column:
    return wall_time(value)


def _midnight(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime.combine(as_of.date(), dt.time())


def loaded_by(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows loaded at or before ``as_of``: the table as it stood at that time."""
    return fact.where(F.col("_loaded_at") <= _ts(as_of))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _facts(star: Star) -> dict[str, DataFrame]:
    return {"fact_revenue": star.fact_revenue, "fact_opex": star.fact_opex}


def load_counts(star: Star, as_of: dt.datetime, baseline: str = "history") -> DataFrame:
    """Rows loaded on as_of's day (from midnight to as_of) and a baseline.

    ``baseline="history"`` counts every row loaded before that midnight;
    ``"previous_load"`` counts the rows of the latest earlier load day.
    Both come from one aggregate per fact over its rows per load day.
    """
    midnight = _ts(_midnight(as_of))
    parts = []
    for name, fact in _facts(star).items():
        ts = F.col("_loaded_at")
        if baseline == "history":
            counts = loaded_by(fact, as_of).agg(
                F.count_if(ts >= midnight).alias("current_count"),
                F.count_if(ts < midnight).alias("prior_count"))
        elif baseline == "previous_load":
            days = (loaded_by(fact, as_of).groupBy(F.to_date(ts).alias("_d"))
                    .agg(F.count(F.lit(1)).alias("_n")))
            today = F.lit(as_of.date())
            counts = days.agg(
                F.coalesce(F.sum(F.when(F.col("_d") == today, F.col("_n"))), F.lit(0))
                .alias("current_count"),
                F.coalesce(F.max_by(F.col("_n"), F.when(F.col("_d") < today, F.col("_d"))),
                           F.lit(0)).alias("prior_count"))
        else:
            raise ValueError(f"baseline must be 'history' or 'previous_load', not {baseline!r}")
        parts.append(counts.select(F.lit(name).alias("table_name"),
                                   F.col("current_count").cast("bigint"),
                                   F.col("prior_count").cast("bigint")))
    return _union(parts)


def check_row_counts(star: Star, as_of: dt.datetime,
                     threshold: float = DEFAULT_THRESHOLDS.row_count_deviation,
                     baseline: str = "history") -> DataFrame:
    """Facts whose rows loaded today differ from the baseline by more than
    ``threshold``, or are zero.  With the default baseline (the whole
    history) an appended table nearly always fires: use it as a load-size
    alarm, or compare with the previous load day."""
    cur, prior = F.col("current_count"), F.col("prior_count")
    return load_counts(star, as_of, baseline).where(
        (F.abs(cur - prior) > prior * F.lit(threshold)) | (cur == 0))


def orphan_counts(star: Star, paths: Iterable[str] = tuple(FACT_KEYS)) -> DataFrame:
    """Fact rows whose key is NULL or matches no dimension row, per join path.

    Every row counts, excluded and repeated ones included.  Each fact is
    scanned once: its keys for all paths are exploded into (path, key)
    pairs and counted per distinct key (a map-side partial count), and only
    those small per-key counts are anti-joined to the dimensions.
    """
    tables = star.tables()
    by_fact: dict[str, list[str]] = {}
    for path in paths:
        by_fact.setdefault(FACT_KEYS[path][0], []).append(path)
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for fact_name, fact_paths in by_fact.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("join_path"),
                                             F.col(FACT_KEYS[p][1]).alias("key"))
                                    for p in fact_paths])).alias("_k")
        keys = (tables[fact_name].select(pairs).select("_k.*")
                .groupBy("join_path", "key").agg(F.count(F.lit(1)).alias("n")))
        dim_keys = _union([tables[FACT_KEYS[p][2]].select(
            F.lit(p).alias("join_path"), F.col(FACT_KEYS[p][1]).alias("key")) for p in fact_paths])
        # A NULL key equals nothing, so the anti-join keeps it as an orphan.
        orphans = (keys.join(dim_keys, ["join_path", "key"], "left_anti")
                   .groupBy("join_path").agg(F.sum("n").alias("_n")))
        listed = spark.createDataFrame([(p,) for p in fact_paths], "join_path STRING")
        parts.append(listed.join(orphans, "join_path", "left").select(
            "join_path", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("orphan_count")))
    return _union(parts)


def check_orphans(star: Star) -> DataFrame:
    """Join paths from a fact to its dimensions with at least one orphan."""
    return orphan_counts(star, CHECKED_PATHS).where(F.col("orphan_count") > 0)


def check_required_nulls(star: Star) -> DataFrame:
    """Required amounts and keys that are NULL: net amount parts, the
    revenue division and the OPEX actual."""
    rev = star.fact_revenue.agg(
        F.count_if(line_net().isNull()).alias("net"),
        F.count_if(F.col("division_id").isNull()).alias("division"))
    opx = star.fact_opex.agg(F.count_if(F.col("actual_amount").isNull()).alias("actual"))
    names = {"net": "fact_revenue.net_revenue nulls",
             "division": "fact_revenue.division_id nulls",
             "actual": "fact_opex.actual_amount nulls"}
    parts = [df.unpivot([], df.columns, "_check", "null_count") for df in (rev, opx)]
    label = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("_check")]
    return _union(parts).where(F.col("null_count") > 0).select(
        label.alias("check_name"), F.col("null_count").cast("bigint").alias("null_count"))


def _month_before(as_of: dt.datetime) -> dt.date:
    first = as_of.date().replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def _month_key_range(month: dt.date) -> tuple[int, int]:
    start = month.year * 10000 + month.month * 100
    return start + 1, start + 31


def check_reconciliation(star: Star, as_of: dt.datetime,
                         tolerance: float = DEFAULT_THRESHOLDS.reconciliation_tolerance,
                         strict: bool = False) -> DataFrame:
    """Last calendar month's revenue view total against the governed raw
    fact total.  Flags a gap above ``tolerance``.  By default it passes
    silently when a total is NULL or the raw total is 0; ``strict=True``
    flags those cases too."""
    month = _month_before(as_of)
    lo, hi = _month_key_range(month)
    # One scan: the month's governed lines summed per division and product,
    # so the raw total and the view total (lines whose division, product and
    # date all match) come from the same small table.
    d = date_of_key(F.col("date_key"))
    lines = (governed(star.fact_revenue)
             .where(F.col("date_key").between(lo, hi))   # lets Parquet skip row groups
             .where((d >= F.lit(month)) & (d <= F.last_day(F.lit(month)))))
    reported = d.between(*[F.lit(day) for day in star.calendar])  # the view has no other days
    keyed = lines.groupBy("division_id", "product_id").agg(
        F.sum(line_net()).alias("_net"), F.sum(F.when(reported, line_net())).alias("_reported"))
    divisions = star.dim_division.select("division_id", F.lit(True).alias("_d")).distinct()
    products = star.dim_product.select("product_id", F.lit(True).alias("_p")).distinct()
    flagged = keyed.join(divisions, "division_id", "left").join(products, "product_id", "left")
    totals = flagged.agg(
        money(F.sum(F.when(F.col("_d") & F.col("_p"), F.col("_reported")))).alias("view_revenue"),
        money(F.sum("_net")).alias("raw_revenue"))
    diff = F.abs(F.col("view_revenue") - F.col("raw_revenue"))
    out = totals.select(
        "view_revenue", "raw_revenue", money(diff).alias("difference"),
        ratio(diff, "raw_revenue").alias("pct_difference"))
    flagged = F.col("pct_difference") > tolerance
    if strict:
        flagged = (F.coalesce(flagged, F.lit(False)) | F.col("view_revenue").isNull()
                   | F.col("raw_revenue").isNull() | (F.col("raw_revenue") <= 0))
    return out.where(flagged)


def duplicate_ids(fact: DataFrame) -> DataFrame:
    """transaction_id values that occur more than once, with their counts."""
    return (fact.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_duplicates(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` repeated transaction ids in id order."""
    return duplicate_ids(fact).orderBy("transaction_id").limit(limit)


def check_budget_completeness(star: Star, as_of: dt.datetime) -> DataFrame:
    """Cost centers with fewer budgeted months than as_of's month number.

    This reproduces the warehouse check: it compares the fiscal year with
    the calendar year of as_of, keeps test rows, and misses cost centers
    that have no budget at all.  See ``check_budget_completeness_strict``.
    """
    f = with_month(star.fact_opex.where(F.col("budget_amount").isNotNull())
                   .select("cost_center_id", "date_key"), star.calendar)
    cc = star.dim_cost_center.select("cost_center_id", "cost_center_name")
    return (f.where(F.col("fiscal_year") == as_of.year).join(cc, "cost_center_id")
            .groupBy("cost_center_name")
            .agg(F.count_distinct("month").alias("months_with_budget"))
            .where(F.col("months_with_budget") < as_of.month))


def check_budget_completeness_strict(star: Star, as_of: dt.datetime) -> DataFrame:
    """Every cost center, budgeted or not, with fewer budgeted months than
    have elapsed in the fiscal year containing as_of (test rows excluded)."""
    day = F.lit(as_of.date())
    fy = fiscal_year(day)
    elapsed = fiscal_month(day)
    month_now = F.trunc(day, "month")
    budgeted = (with_month(star.fact_opex
                           .where(~F.col("is_test_data") & F.col("budget_amount").isNotNull())
                           .select("cost_center_id", "date_key"), star.calendar)
                .where((F.col("fiscal_year") == fy) & (F.col("month") <= month_now))
                .groupBy("cost_center_id").agg(F.count_distinct("month").alias("_n")))
    cc = star.dim_cost_center.select("cost_center_id", "cost_center_name")
    return (cc.join(budgeted, "cost_center_id", "left")
            .select("cost_center_name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("months_with_budget"),
                    elapsed.cast("int").alias("months_elapsed"))
            .where(F.col("months_with_budget") < F.col("months_elapsed")))


def last_loads(star: Star, as_of: dt.datetime) -> DataFrame:
    parts = [loaded_by(fact, as_of).agg(F.max("_loaded_at").alias("last_refresh"))
             .select(F.lit(name).alias("table_name"), "last_refresh")
             for name, fact in _facts(star).items()]
    return _union(parts)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours between two times after truncating both to the hour, so
    05:59 to 00:01 the next day counts 19 hours."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def check_freshness(star: Star, as_of: dt.datetime,
                    max_hours: int = DEFAULT_THRESHOLDS.max_staleness_hours) -> DataFrame:
    """Facts whose latest load is more than ``max_hours`` old at as_of."""
    hours = hours_between(F.col("last_refresh"), _ts(as_of)).cast("bigint")
    return (last_loads(star, as_of)
            .select("table_name", "last_refresh", hours.alias("hours_since_refresh"))
            .where(F.col("hours_since_refresh") > max_hours))


def check_empty_load(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row (cnt = 0) when nothing was loaded on as_of's day by as_of."""
    return (loaded_by(fact, as_of).where(F.col("_loaded_at") >= _ts(_midnight(as_of)))
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") == 0))


def null_rates(star: Star, fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Null count and rate per column of the two facts (one scan each)."""
    facts = _facts(star)
    parts = []
    for name, fact in facts.items():
        cols = fields[name] if fields else fact.columns
        counts = fact.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot(["_rows"], cols, "column_name", "null_count")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col("null_count").cast("bigint").alias("null_count"),
            ratio("null_count", "_rows").alias("null_rate")))
    return _union(parts)


def check_null_rates(star: Star, max_pct: float = DEFAULT_THRESHOLDS.max_null_pct) -> DataFrame:
    """Required fact fields whose null percentage exceeds ``max_pct``."""
    rates = null_rates(star, REQUIRED_FIELDS)
    return rates.select("table_name", "column_name",
                        (F.col("null_rate") * 100).alias("null_pct")).where(
        F.col("null_pct") > max_pct)


def check_gl_reconciliation(star: Star,
                            tolerance: float = DEFAULT_THRESHOLDS.reconciliation_tolerance
                            ) -> DataFrame:
    """Months where the revenue view and the general ledger differ by more
    than ``tolerance``, or where either side is missing or the ledger is 0."""
    view = revenue_monthly(star).groupBy("month").agg(
        money(F.sum("net_revenue")).alias("view_revenue"))
    gl = star.gl_revenue.groupBy("month").agg(money(F.sum("gl_revenue")).alias("gl_revenue"))
    j = view.join(gl, "month", "full_outer")
    diff = F.col("view_revenue") - F.col("gl_revenue")
    pct = ratio(F.abs(diff), F.abs(F.col("gl_revenue")))
    out = j.select("month", "view_revenue", "gl_revenue", money(diff).alias("difference"),
                   pct.alias("pct_difference"))
    return out.where(F.col("view_revenue").isNull() | F.col("gl_revenue").isNull()
                     | (F.col("gl_revenue") == 0) | (F.col("pct_difference") > tolerance))


def check_opex_duplicates(fact: DataFrame) -> DataFrame:
    """OPEX grains (cost center, category, month) loaded more than once."""
    return (fact.groupBy("cost_center_id", "expense_category", "date_key")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_row_count_range(star: Star, bounds: Iterable[tuple[str, int | None, int | None]]
                          ) -> DataFrame:
    """Listed tables whose row count lies outside [min_rows, max_rows]
    (a NULL bound is open).  Only facts and dimensions can be listed."""
    tables = {name: df for name, df in star.tables().items() if name.startswith(("fact_", "dim_"))}
    parts = []
    for name, lo, hi in bounds:
        if name not in tables:
            raise ValueError(f"unknown table in bounds: {name}")
        parts.append(tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.lit(lo).cast("bigint").alias("min_rows"), F.lit(hi).cast("bigint").alias("max_rows")))
    if not parts:
        return star.fact_revenue.sparkSession.createDataFrame(
            [], "table_name STRING, row_count BIGINT, min_rows BIGINT, max_rows BIGINT")
    rc, lo, hi = F.col("row_count"), F.col("min_rows"), F.col("max_rows")
    return _union(parts).where((lo.isNotNull() & (rc < lo)) | (hi.isNotNull() & (rc > hi)))


def daily_row_counts(star: Star, day: dt.date, days: int = 30) -> DataFrame:
    """Rows loaded per day into each fact over the ``days`` days ending at
    ``day``, zeros included so a missed load shows as 0."""
    spark = star.fact_revenue.sparkSession
    first = day - dt.timedelta(days=days - 1)
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(day))).alias("load_date"))
    parts = []
    for name, fact in _facts(star).items():
        ts = F.col("_loaded_at")
        counts = (fact.where((ts >= _ts(dt.datetime.combine(first, dt.time())))
                             & (ts < _ts(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))))
                  .groupBy(F.to_date(ts).alias("load_date")).agg(F.count(F.lit(1)).alias("n")))
        parts.append(spine.join(counts, "load_date", "left").select(
            F.lit(name).alias("table_name"), "load_date",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_loaded")))
    return _union(parts)


def quality_cards(star: Star, as_of: dt.datetime) -> DataFrame:
    """Last load time and row count of each fact as of ``as_of``."""
    rev = loaded_by(star.fact_revenue, as_of).agg(
        F.max("_loaded_at").alias("revenue_last_load"), F.count(F.lit(1)).alias("revenue_rows"))
    opx = loaded_by(star.fact_opex, as_of).agg(
        F.max("_loaded_at").alias("opex_last_load"), F.count(F.lit(1)).alias("opex_rows"))
    return rev.crossJoin(opx).select(
        _ts(as_of).alias("as_of"), "revenue_last_load", "opex_last_load",
        F.col("revenue_rows").cast("bigint"), F.col("opex_rows").cast("bigint"))
