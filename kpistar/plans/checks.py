"""Running checks and recording their results.

A check is a name and a function returning its violations DataFrame.  The
runner evaluates each with one aggregate job that returns its violation
count and one sample row, so only a summary row per check reaches the
driver.  A check that raises fails with row_count -1 and the others still
run.  Results can be appended to a check log partitioned by run, so a
rerun replaces its own results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpistar.functions.calendar import wall_time
from kpistar.operators import quality
from kpistar.operators.quality import loaded_by
from kpistar.sources.schemas import CHECK_RESULT
from kpistar.sources.sinks import replace_partition
from kpistar.sources.star import Star

Check = tuple[str, Callable[[], DataFrame]]


def summarize(violations: DataFrame, cap: int | None = None) -> tuple[int, str | None]:
    """Violation row count (at most ``cap``) and one violation row as JSON."""
    df = violations if cap is None else violations.limit(cap)
    row = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.first("j").alias("sample")).first()
    return int(row["n"]), row["sample"]


def evaluate(name: str, check: Callable[[], DataFrame],
             count: Callable[[DataFrame], tuple[int, str | None]] = summarize
             ) -> tuple[str, bool, int, str]:
    try:
        n, sample = count(check())
    except Exception as exc:  # a failing check must not stop the others
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return name, False, -1, message
    if n == 0:
        return name, True, 0, "clean"
    return name, False, n, f"{n} issue(s) found: {sample}"


def run_checks(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    """Evaluate checks in order: name, passed, row_count, detail."""
    rows = [evaluate(name, fn) for name, fn in checks]
    return spark.createDataFrame(rows, CHECK_RESULT)


def append_check_log(results: DataFrame, log_path: str, run_key: str,
                     run_time: dt.datetime) -> None:
    """Append results stamped with ``run_time`` to the check log; the log is
    partitioned by run, so rerunning ``run_key`` replaces its rows."""
    stamped = results.withColumn("run_time", wall_time(run_time))
    replace_partition(stamped, log_path, "run_key", run_key)


def warehouse_checks(star: Star, as_of: dt.datetime) -> list[Check]:
    """The seven warehouse validation checks with default parameters."""
    return [
        ("check_row_counts", lambda: quality.check_row_counts(star, as_of)),
        ("check_orphans", lambda: quality.check_orphans(star)),
        ("check_required_nulls", lambda: quality.check_required_nulls(star)),
        ("check_reconciliation", lambda: quality.check_reconciliation(star, as_of)),
        ("check_duplicates", lambda: quality.check_duplicates(star.fact_revenue)),
        ("check_budget_completeness", lambda: quality.check_budget_completeness(star, as_of)),
        ("check_freshness", lambda: quality.check_freshness(star, as_of)),
    ]


def run_validation_checks(star: Star, as_of: dt.datetime,
                          log_path: str | None = None) -> DataFrame:
    """Run the seven warehouse checks and optionally log the results."""
    spark = star.session
    results = run_checks(spark, warehouse_checks(star, as_of))
    if log_path:
        append_check_log(results, log_path, as_of.strftime("%Y%m%dT%H%M%S"), as_of)
    return results


SUITE_NAMES = [
    "Row count deviation",
    "Orphan keys: revenue -> division",
    "Orphan keys: revenue -> product",
    "Null revenue amounts",
    "Duplicate transaction IDs",
    "Refresh freshness (>18 hours stale)",
]


def _one_if_any(df: DataFrame) -> tuple[int, str | None]:
    n, sample = summarize(df, cap=1)
    return n, sample


def post_refresh_checks(star: Star, as_of: dt.datetime) -> list[tuple[Check, Callable]]:
    """The post-refresh script's six checks, each with its row counting.

    Every check builds its own plan when it runs, so a table that cannot be
    read fails the checks that need it and no others.
    """
    def lines() -> DataFrame:
        return loaded_by(star.fact_revenue, as_of)

    def orphan_path(path: str) -> DataFrame:
        return quality.orphan_counts(star.replace(fact_revenue=lines()), [path]).where(F.col("orphan_count") > 0)

    def null_amounts() -> DataFrame:
        return lines().agg(F.count_if(
            (F.col("gross_amount") + F.col("return_amount") + F.col("adjustment_amount")).isNull()
        ).alias("n")).where(F.col("n") > 0)

    def stale() -> DataFrame:
        return quality.check_freshness(star, as_of).where(F.col("table_name") == "fact_revenue")

    return [
        ((SUITE_NAMES[0], lambda: quality.check_empty_load(lines(), as_of)), _one_if_any),
        ((SUITE_NAMES[1], lambda: orphan_path("fact_revenue -> dim_division")), _one_if_any),
        ((SUITE_NAMES[2], lambda: orphan_path("fact_revenue -> dim_product")), _one_if_any),
        ((SUITE_NAMES[3], null_amounts), _one_if_any),
        ((SUITE_NAMES[4], lambda: quality.duplicate_ids(lines()).orderBy("transaction_id")),
         lambda df: summarize(df, cap=5)),
        ((SUITE_NAMES[5], stale), _one_if_any),
    ]


def validation_suite(star: Star, as_of: dt.datetime, log_path: str | None = None,
                     run_key: str | None = None) -> DataFrame:
    """Run the six post-refresh checks in order and tally the passes.

    One row per check (seq 1-6) with passed, row_count, detail and the
    number of passing checks repeated on every row.
    """
    spark = star.session
    rows = []
    for seq, ((name, fn), count) in enumerate(post_refresh_checks(star, as_of), start=1):
        rows.append((seq, *evaluate(name, fn, count)))
    results = spark.createDataFrame(
        rows, "seq INT, name STRING, passed BOOLEAN, row_count BIGINT, detail STRING")
    passed = sum(1 for r in rows if r[2])
    results = results.withColumn("passed_total", F.lit(passed).cast("bigint"))
    if log_path:
        append_check_log(results, log_path, run_key or as_of.strftime("%Y%m%dT%H%M%S"), as_of)
    return results


def latest_check_results(log: DataFrame) -> DataFrame:
    """The results of the most recent run in a check log, for the quality page."""
    latest = log.agg(F.max("run_time").alias("_latest"))
    return (log.join(latest, F.col("run_time") == F.col("_latest"))
            .select("run_time", "name",
                    F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("status"),
                    "row_count", "detail"))
