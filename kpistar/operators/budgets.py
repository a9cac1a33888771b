"""The history of budgets: every version of a budget with the time it was valid.

The loaded budget is version 0, and each revision opens the next version and closes the
one before it, so spending can be compared with the budget as it stood at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.functions.calendar import wall_time
from kpistar.functions.money import money
from kpistar.operators.adjustments import GRAIN
from kpistar.sources import schemas


def loaded_budgets(opex: DataFrame) -> DataFrame:
    """The budget of each cost center, month and category as loaded last, test rows aside.
    Of rows loaded at one time the greatest amount counts."""
    latest = F.max(F.struct("_loaded_at", "budget_amount"))
    return opex.where(~F.col("is_test_data")).groupBy(*GRAIN).agg(latest["budget_amount"].alias("budget_amount"))


def budget_versions(opex: DataFrame, reforecast: DataFrame) -> DataFrame:
    """One row per budget and version with its amount, the time from which and until which
    it was valid, and the change from the version before.

    Version 0 is the loaded budget, valid from the start (NULL); a budget that only revisions
    have begins with version 1.  Revisions of one time are one version with the greatest
    amount.  A revision without an amount goes back to the loaded budget.  Exactly one version
    of each budget is open (valid_to NULL).  Revisions without a time are ignored.
    """
    revisions = reforecast.where("revised_at is not null").groupBy(*GRAIN, "revised_at").agg(F.max("budget_amount").alias("budget_amount"))
    rows = loaded_budgets(opex).withColumn("_loaded", F.lit(True)).unionByName(
        revisions.withColumn("_loaded", F.lit(False)).withColumnRenamed("revised_at", "valid_from"), allowMissingColumns=True)
    every = Window.partitionBy(*GRAIN)
    in_order = every.orderBy(F.col("valid_from").asc_nulls_first())
    first = F.max(F.when(F.col("_loaded"), 1).otherwise(0)).over(every)
    original = F.max(F.when(F.col("_loaded"), F.col("budget_amount"))).over(every)
    rows = rows.select(*GRAIN, (F.row_number().over(in_order) - first).alias("version"),
                       F.coalesce("budget_amount", original).cast(schemas.MONEY).alias("budget_amount"), "valid_from",
                       F.lead("valid_from").over(in_order).alias("valid_to"))
    change = F.col("budget_amount") - F.lag("budget_amount").over(every.orderBy("version"))
    return rows.withColumn("budget_change", money(change))


def budgets_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The version of every budget that was valid at ``time``."""
    at = wall_time(time)
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
