"""Corrections applied to the facts before reporting.

Late return memos are netted into their original invoice line, so the
return lands in the invoice month and restates it.  A budget reforecast
replaces the loaded budget at the same grain.  Re-sent invoice lines are
merged so that the latest load of each transaction wins.

Each is a key-based aggregate plus a join: the correction side is first
reduced to one row per key (partial aggregation on the map side), so the
join never fans out and the large fact is shuffled at most once, by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.sources import schemas

GRAIN = ["cost_center_id", "date_key", "expense_category"]


def late_return_totals(returns: DataFrame) -> DataFrame:
    """Sum of non-NULL late return amounts per transaction id."""
    return (returns.where(F.col("return_amount").isNotNull())
            .groupBy("transaction_id").agg(F.sum("return_amount").alias("_late")))


def restate_late_returns(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Every fact row with its return_amount increased by its late memos.

    A NULL original stays NULL; every copy of a repeated transaction id
    receives the same sum; memos that match no line drop out (see
    ``unmatched_late_returns``).
    """
    totals = late_return_totals(returns)
    j = fact.join(totals, "transaction_id", "left")
    restated = F.when(F.col("_late").isNull(), F.col("return_amount")).otherwise(
        (F.col("return_amount") + F.col("_late")).cast(schemas.MONEY))
    return j.select(*[restated.alias(c) if c == "return_amount" else F.col(c)
                      for c in schemas.FACT_REVENUE.fieldNames()])


def unmatched_late_returns(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Late return memos whose transaction id matches no invoice line.

    The lines' ids are first reduced to those that memos name, so that the memos are
    compared with a table no larger than themselves."""
    named = returns.select("transaction_id").distinct()
    found = fact.select("transaction_id").join(named, "transaction_id", "left_semi").distinct()
    return returns.join(found, "transaction_id", "left_anti").select(*returns.columns)


def current_reforecast(reforecast: DataFrame) -> DataFrame:
    """The latest revision of each grain (ties resolved by the larger row)."""
    latest = F.max_by(F.struct("budget_amount", "revised_at"), F.col("revised_at"))
    return (reforecast.groupBy(*GRAIN).agg(latest.alias("_r"))
            .select(*GRAIN, F.col("_r.budget_amount").alias("_rf_budget"),
                    F.col("_r.revised_at").alias("_rf_at")))


def apply_budget_reforecast(fact: DataFrame, reforecast: DataFrame) -> DataFrame:
    """OPEX rows with the current reforecast's budget where it is non-NULL,
    plus one row per reforecast-only grain (NULL actual, not test data,
    loaded at its revision time).  Actual amounts never change."""
    cur = current_reforecast(reforecast)
    j = fact.join(cur, GRAIN, "left")
    kept = j.select(
        *GRAIN, "actual_amount",
        F.coalesce(F.col("_rf_budget"), F.col("budget_amount")).cast(schemas.MONEY)
        .alias("budget_amount"), "is_test_data", "_loaded_at")
    # A grain key with a NULL part never matches, so it is added as new.
    new = cur.join(fact.select(*GRAIN), GRAIN, "left_anti").select(
        *GRAIN, F.lit(None).cast(schemas.MONEY).alias("actual_amount"),
        F.col("_rf_budget").cast(schemas.MONEY).alias("budget_amount"),
        F.lit(False).alias("is_test_data"), F.col("_rf_at").alias("_loaded_at"))
    return kept.unionByName(new).select(*schemas.FACT_OPEX.fieldNames())


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row per transaction id: its row with the greatest _loaded_at.

    ``max`` of a struct led by _loaded_at is an ordinary aggregate, so it
    combines partially on the map side and needs no sort of the lines;
    identical rows collapse into one, and among differing rows loaded at
    the same instant the larger one wins deterministically.
    """
    cols = [c for c in schemas.FACT_REVENUE.fieldNames() if c != "transaction_id"]
    ordered = ["_loaded_at"] + [c for c in cols if c != "_loaded_at"]
    best = F.max(F.struct(*[F.col(c) for c in ordered]))
    return (lines.groupBy("transaction_id").agg(best.alias("_b"))
            .select("transaction_id", *[F.col(f"_b.{c}").alias(c) for c in cols])
            .select(*schemas.FACT_REVENUE.fieldNames()))


def latest_expenses(opex: DataFrame) -> DataFrame:
    """One row per cost center, month and category: the one loaded last.  Of rows
    loaded at one time the greater wins, column by column, NULL being lowest."""
    cols = ["_loaded_at", "actual_amount", "budget_amount", "is_test_data"]
    return (opex.groupBy(*GRAIN).agg(F.max(F.struct(*cols)).alias("_b")).select(*GRAIN, "_b.*")
            .select(*schemas.FACT_OPEX.fieldNames()))


def merge_loads(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge a load of invoice lines into the current table (latest wins).

    Merging is idempotent and order-free: merging the same load twice, or
    the loads in any grouping into batches, gives the same table.
    """
    both = load if current is None else current.unionByName(load)
    return latest_lines(both)
