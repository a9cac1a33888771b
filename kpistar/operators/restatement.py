"""Why closed months changed between two points in time.

A closed month is restated by lines that arrive late, by lines that are sent again and
by late return memos.  Amounts are split by what was known at the earlier time, line by
line, and only then summed, so the three effects add up to the change exactly.

Few lines are loaded after their month has closed, and few have a late memo.  Only
those meet the rest of the fact by transaction id; all other lines are summed where
they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.functions.calendar import wall_time
from kpistar.functions.money import money
from kpistar.operators.adjustments import late_return_totals
from kpistar.operators.dims import with_month, within
from kpistar.operators.revenue import CELL_KEYS, dated_lines, governed_lines, revenue_cells_by_month
from kpistar.sources.star import Star

EFFECTS = ["late_lines", "resent_lines", "late_returns"]
_AMOUNTS = ["net_then", *EFFECTS]


def with_late_returns(star: Star) -> Star:
    """The star with monthly revenue in which late return memos are netted into the months
    of their invoices.

    Only lines that have a memo are looked up by transaction id; the changes are summed per
    month and added to the sums of all lines.  As line by line, every copy of a repeated id
    gets the memo, and a line with a NULL return amount none.
    """
    lines = dated_lines(star, ["transaction_id", *CELL_KEYS, "return_amount", "net_amount"])
    memos = lines.where("return_amount is not null").join(late_return_totals(star.late_returns), "transaction_id")
    changes = memos.groupBy("month", *CELL_KEYS).agg(
        money(F.sum("_late")).alias("returns"), money(F.sum(F.when(F.col("net_amount").isNotNull(), F.col("_late")))).alias("net_revenue"))
    return star.with_monthly_revenue(revenue_cells_by_month(star).unionByName(changes, allowMissingColumns=True))


def late_returns_known(returns: DataFrame, then: dt.datetime, now: dt.datetime) -> DataFrame:
    """Late return amounts per transaction id, as known at both times."""
    loaded, amount = F.col("_loaded_at"), F.col("return_amount")
    return (returns.where(amount.isNotNull() & (loaded <= wall_time(now))).groupBy("transaction_id")
            .agg(F.coalesce(F.sum(F.when(loaded <= wall_time(then), amount)), F.lit(0)).alias("_memos_then"),
                 F.sum(amount).alias("_memos_now")))


def restated_months(star: Star, then: dt.datetime, now: dt.datetime) -> DataFrame:
    """Net revenue per division and month that had ended by ``then``, as known then and
    ``now``, for months that changed; net_then and the three effects add up to net_now.

    late_lines are lines loaded since whose transaction id was unknown, resent_lines those
    whose id had a line already (of any kind), late_returns the memos that arrived since for
    lines known then.  Repeated lines count each time, as in the revenue view; a line with a
    NULL part has no net amount and no effect.
    """
    known = F.col("_loaded_at") <= wall_time(then)
    closed = within(star.fact_revenue, last=then.date().replace(day=1) - dt.timedelta(days=1))
    lines = with_month(governed_lines(closed.where(F.col("_loaded_at") <= wall_time(now))).select(
        "date_key", "transaction_id", "division_id", "product_id", "net_amount", known.alias("_known")), star.calendar)
    lines = lines.where("net_amount is not null")

    memos = lines.join(late_returns_known(star.late_returns, then, now), "transaction_id")
    cells = ["division_id", "product_id", "month"]
    zero = F.lit(0).cast("decimal(38,2)")
    old = lines.where("_known").select(*cells, money("net_amount").alias("net_then"), zero.alias("late_returns")).unionByName(
        memos.where("_known").select(*cells, money("_memos_then").alias("net_then"),
                                     money(F.col("_memos_now") - F.col("_memos_then")).alias("late_returns")))

    arrived = lines.where("not _known").select("transaction_id", *cells, money("net_amount").alias("amount")).unionByName(
        memos.where("not _known").select("transaction_id", *cells, money("_memos_now").alias("amount")))
    sent_before = (star.fact_revenue.where(known).select("transaction_id")
                   .join(arrived.select("transaction_id"), "transaction_id", "left_semi").distinct().withColumn("_before", F.lit(True)))
    arrived = arrived.join(sent_before, "transaction_id", "left").select(
        *cells, F.when(F.col("_before"), zero).otherwise(F.col("amount")).alias("late_lines"),
        F.when(F.col("_before"), F.col("amount")).otherwise(zero).alias("resent_lines"))

    sums = (old.unionByName(arrived, allowMissingColumns=True).groupBy(*cells)
            .agg(*[F.sum(c).alias(c) for c in _AMOUNTS]))
    out = (sums.join(star.dim_division.select("division_id", "division"), "division_id")
           .join(star.dim_product.select("product_id"), "product_id")
           .groupBy("division", "month").agg(*[money(F.coalesce(F.sum(c), zero)).alias(c) for c in _AMOUNTS]))
    changed = F.lit(False)
    for effect in EFFECTS:
        changed = changed | (F.col(effect) != 0)
    return out.where(changed).select("division", "month", *_AMOUNTS, money(sum((F.col(c) for c in EFFECTS), F.col("net_then"))).alias("net_now"))
