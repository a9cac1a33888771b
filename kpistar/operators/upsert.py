"""The current revenue table: one row per transaction id, latest load wins.

The table is stored by invoice month (``date_key`` div 100, -1 when the key is
NULL).  Re-sent and late lines belong to recent or known months, so a load
touches few of them.  A merge:

1. reduces the load to the latest version of each of its transaction ids;
2. finds the months holding an earlier version of those ids (a scan of the
   transaction-id column only; the month comes free from the folder names),
   which catches a line whose invoice date moved;
3. merges just the touched months with the load (see
   ``adjustments.latest_lines``), writes them to their free slots and puts all
   of them in use at once (see ``sources.slots``).

A merge stopped at any point leaves the table as it was.  The merge is
idempotent, so rerunning a load never loses or doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpistar.operators.adjustments import latest_lines
from kpistar.session import shared_dir
from kpistar.sources import schemas
from kpistar.sources.slots import read_parts, read_pointer, replace_parts

PART = "_invoice_month"
_STORED = T.StructType([*schemas.FACT_REVENUE.fields, T.StructField(PART, T.IntegerType())])


def invoice_month_key():
    return F.coalesce(F.floor(F.col("date_key") / 100).cast("int"), F.lit(-1))


def upsert_revenue_lines(spark: SparkSession, load: DataFrame, table_path: str) -> DataFrame:
    """Merge ``load`` into the current revenue table at ``table_path``."""
    shared_dir(spark)
    pointer = read_pointer(spark, table_path)
    incoming = latest_lines(load).withColumn(PART, invoice_month_key()).checkpoint(eager=True)
    earlier = read_parts(spark, table_path, _STORED, PART, pointer).select("transaction_id", PART).join(
        incoming.select("transaction_id"), "transaction_id", "left_semi").select(PART)
    # The distinct months of one load: a few.
    touched = [row[0] for row in incoming.select(PART).union(earlier).distinct().collect()]
    if not touched:
        return current_revenue(spark, table_path)
    kept = read_parts(spark, table_path, _STORED, PART, pointer, F.col(PART).isin(touched))
    merged = latest_lines(kept.unionByName(incoming)).withColumn(PART, invoice_month_key()).checkpoint(eager=True)
    replace_parts(merged, table_path, PART, pointer, touched)
    return current_revenue(spark, table_path)


def current_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parts(spark, table_path, _STORED, PART, read_pointer(spark, table_path)).drop(PART)
