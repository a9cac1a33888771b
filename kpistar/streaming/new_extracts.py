"""Loading CSV extracts as they arrive, each file exactly once.

Extracts are dropped into one folder per table.  A file stream remembers in its
checkpoint which files it has taken, so a run loads what has arrived since the last one
and a restart goes on where the run before stopped.  Each batch is stored as its own
partition of the loaded table and of the quarantine; a batch that is repeated after a
stop replaces its partitions instead of adding to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpistar.sources import schemas
from kpistar.sources.extracts import CORRUPT, EXTRACT_SCHEMAS, raw_lines, split_lines
from kpistar.sources.sinks import replace_partition

FILE = "source_file"
BATCH = "_load_id"
#: The amount whose sum is compared with the control total that a source system sends.
CONTROL_AMOUNT = {"fact_revenue": "gross_amount", "fact_opex": "actual_amount", "fact_fx_rates": "rate"}
_QUARANTINE = T.StructType([T.StructField(c, T.StringType()) for c in (FILE, "raw_line", "reason")])


def load_new_extracts(spark: SparkSession, source_dir: str, table: str, out_dir: str, load_time: dt.datetime | None = None) -> None:
    """Load the extracts of ``table`` that arrived below ``source_dir`` since the last run.

    Invoice and expense lines are stamped with ``load_time`` (by default the time of the
    run).  Lines that do not parse go to the quarantine with their file, text and reason.
    A file counts by its name: one that is delivered again has to have a new one.
    """
    time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def store(batch: DataFrame, number: int) -> None:
        batch = batch.persist()  # parsed once, stored as rows and as quarantine
        try:
            rows, quarantine = split_lines(batch, table, time, keep=(FILE,))
            replace_partition(rows, f"{out_dir}/{table}/loaded", BATCH, number)
            replace_partition(quarantine, f"{out_dir}/{table}/quarantine", BATCH, number)
        finally:
            batch.unpersist()

    lines = raw_lines(spark.readStream, source_dir, table).select(
        *EXTRACT_SCHEMAS[table].fieldNames(), CORRUPT, F.col("_metadata.file_path").alias(FILE))
    query = (lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/{table}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def loaded_table(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """All lines loaded so far, with the file each came from."""
    stored = T.StructType([*schemas.STAR_TABLES[table].fields, T.StructField(FILE, T.StringType())])
    return spark.read.schema(stored).parquet(f"{out_dir}/{table}/loaded")


def quarantined_lines(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """All lines that did not parse: source_file, raw_line and reason."""
    return spark.read.schema(_QUARANTINE).parquet(f"{out_dir}/{table}/quarantine")


def control_totals(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """One row per file: its loaded and its quarantined lines, and the sum of its control
    amount over the loaded ones (NULL if none has an amount)."""
    loaded = loaded_table(spark, table, out_dir).select(FILE, F.lit(1).alias("loaded"), F.lit(0).alias("bad"), F.col(CONTROL_AMOUNT[table]).alias("amount"))
    bad = quarantined_lines(spark, table, out_dir).select(FILE, F.lit(0).alias("loaded"), F.lit(1).alias("bad"))
    return loaded.unionByName(bad, allowMissingColumns=True).groupBy(FILE).agg(
        F.sum("loaded").alias("loaded_rows"), F.sum("bad").alias("quarantined_rows"),
        F.sum("amount").cast("decimal(38,6)").alias("control_total"))
