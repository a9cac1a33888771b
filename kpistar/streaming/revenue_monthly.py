"""Governed monthly net revenue per division, kept current from a stream
of invoice-line loads.

Loads arrive as Parquet files in a folder.  Every batch adds the lines that it brought or
renewed to a log, each with the version it replaces, and changes the monthly totals by the
difference: a late line restates the month it belongs to, however old, and a re-sent line
replaces its earlier version instead of adding to it.  Lines stored before are never
written again, and no table of lines is held in memory.

Exactly once: log and totals note the last batch that they include, and the totals are put
in use in one step (see ``sources.slots``), so a batch replayed after a stop is counted once.  The state and
the checkpoint of a stream belong together: begin both anew or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpistar.functions.calendar import date_key_months
from kpistar.functions.money import line_net, money
from kpistar.operators.adjustments import latest_lines
from kpistar.operators.dims import bounded
from kpistar.session import shared_dir
from kpistar.sources import schemas, slots
from kpistar.sources.slots import read_parts, read_pointer, replace_parts

# The order in which versions of a line are compared: the latest load wins,
# and among different rows loaded at the same instant the larger row wins
# (NULL lowest), as in ``adjustments.latest_lines``.
VERSION_ORDER = [c for c in schemas.FACT_REVENUE.fieldNames() if c != "transaction_id"]
VERSION_ORDER = ["_loaded_at"] + [c for c in VERSION_ORDER if c != "_loaded_at"]

_VERSION = T.StructType([schemas.FACT_REVENUE[c] for c in VERSION_ORDER])
LOG_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("version", _VERSION),
    T.StructField("replaced", _VERSION), T.StructField("batch_id", T.LongType())])
TOTAL_SCHEMA = T.StructType([
    T.StructField("division_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("net", T.DecimalType(38, 2)), T.StructField("net_count", T.LongType()),
    T.StructField("line_count", T.LongType())])
#: Lines up to which a batch's ids are sent to the log, instead of bringing both together in a shuffle.
SMALL_BATCH = 300_000


def contributing(lines: DataFrame) -> DataFrame:
    """Lines with the month they report in, their net amount, and whether
    they count (both exclusion flags false and a real calendar date)."""
    cal = bounded(date_key_months(lines.sparkSession).select(
        "date_key", F.col("month").alias("_month")))
    out = lines.join(cal, "date_key", "left").withColumn("_net", line_net())
    counts = (~F.col("is_intercompany") & ~F.col("is_test_data") & F.col("_month").isNotNull())
    return out.withColumn("_counts", F.coalesce(counts, F.lit(False)))


def current_versions(lines: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """The current version of every transaction id in ``lines``, with the one in ``log``
    that it replaces (NULL if none).  Ids whose version in the log stays are left out."""
    version = F.struct(*VERSION_ORDER)
    versions = lines.select("transaction_id", version.alias("version"), F.lit(None).cast(_VERSION).alias("replaced"))
    if log is not None:
        versions = versions.unionByName(log.select(
            "transaction_id", F.lit(None).cast(_VERSION).alias("version"), F.col("version").alias("replaced")))
    # Brought together first, so that lines are sorted once, in even parts.
    latest = versions.repartition("transaction_id").groupBy("transaction_id").agg(
        F.max("version").alias("version"), F.max("replaced").alias("replaced"))
    return latest.where(F.col("version").isNotNull() & (F.col("replaced").isNull() | (F.col("version") > F.col("replaced"))))


def _changes(renewed: DataFrame) -> DataFrame:
    """What new versions add to the totals per division and month, less what they replace."""
    lines = renewed.select(F.explode(F.array(
        F.struct(F.lit(1).alias("_sign"), F.col("version").alias("line")),
        F.struct(F.lit(-1).alias("_sign"), F.col("replaced").alias("line")))).alias("_e")).where("_e.line is not null")
    lines = contributing(lines.select("_e._sign", "_e.line.*")).where("_counts")
    sign, net = F.col("_sign"), F.col("_net")
    return lines.groupBy("division_id", F.col("_month").alias("month")).agg(
        money(F.sum(F.when(sign > 0, net).otherwise(-net))).alias("net"),
        F.sum(F.when(net.isNotNull(), sign)).alias("net_count"), F.sum(sign).alias("line_count"))


def _monthly_totals(lines: DataFrame) -> DataFrame:
    """Net revenue (NULL if no line has a net amount) and lines per division and month."""
    return lines.groupBy("division_id", "month").agg(
        money(F.sum("net")).alias("net_revenue"), F.count(F.lit(1)).alias("line_count"))


class MonthlyRevenueTotals:
    """The log of lines and the monthly totals, stored below ``state_dir``."""

    def __init__(self, state_dir: str):
        self.log_path, self.totals_path = f"{state_dir}/log", f"{state_dir}/totals"

    def _log(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{self.log_path}/lines")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Log the lines that a batch brought or renewed, and change the totals by them."""
        spark = batch.sparkSession
        shared_dir(spark)
        pointer = read_pointer(spark, self.totals_path)
        if pointer.note is not None and int(pointer.note) >= batch_id:
            return  # counted before a stop
        logged = read_pointer(spark, self.log_path)
        if logged.note is None or int(logged.note) < batch_id:
            log = self._log(spark).where(F.col("batch_id") < batch_id) if batch_id else None
            if log is not None and batch.limit(SMALL_BATCH + 1).count() <= SMALL_BATCH:
                log = log.join(F.broadcast(batch.select("transaction_id").distinct()), "transaction_id", "left_semi")
            current_versions(batch, log).write.mode("overwrite").parquet(f"{self.log_path}/lines/batch_id={batch_id}")
            slots.move_pointer(spark, self.log_path, logged, {}, str(batch_id))

        changes = _changes(self._log(spark).where(F.col("batch_id") == batch_id)).checkpoint()
        touched = [row[0] for row in changes.select("month").distinct().collect()]  # months of the calendar
        if not touched:
            return
        before = read_parts(spark, self.totals_path, TOTAL_SCHEMA, "month", pointer, F.col("month").isin(touched))
        totals = before.unionByName(changes).groupBy("division_id", "month").agg(
            money(F.sum("net")).alias("net"), F.sum(F.coalesce("net_count", F.lit(0))).alias("net_count"), F.sum("line_count").alias("line_count"))
        replace_parts(totals.where("line_count > 0").checkpoint(), self.totals_path, "month", pointer._replace(note=str(batch_id)), touched)

    def monthly(self, spark: SparkSession) -> DataFrame:
        """Current totals: division_id, month, net_revenue (NULL if no line has a net amount), line_count."""
        totals = read_parts(spark, self.totals_path, TOTAL_SCHEMA, "month", read_pointer(spark, self.totals_path))
        return totals.select("division_id", "month", F.when(F.col("net_count") > 0, F.col("net")).alias("net_revenue"), "line_count")


def start_revenue_monthly(spark: SparkSession, source_dir: str, state_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream over the Parquet loads in ``source_dir``, processing
    everything available now (resuming from the checkpoint)."""
    totals = MonthlyRevenueTotals(state_dir)
    stream = (spark.readStream.schema(schemas.FACT_REVENUE)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return (stream.writeStream.foreachBatch(totals.store)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def run_revenue_monthly(spark: SparkSession, source_dir: str, state_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every load available now and return the current monthly totals."""
    query = start_revenue_monthly(spark, source_dir, state_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return MonthlyRevenueTotals(state_dir).monthly(spark)


def batch_revenue_monthly(fact: DataFrame) -> DataFrame:
    """The same totals computed once in batch (the stream's law)."""
    lines = contributing(latest_lines(fact)).where("_counts")
    return _monthly_totals(lines.select("division_id", F.col("_month").alias("month"), F.col("_net").alias("net")))
