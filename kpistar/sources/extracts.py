"""Loading header CSV extracts into the facts.

Extracts are read with the fact's declared schema (no inference).  Lines
that do not parse -- a wrong field count, a non-numeric amount, an
unknown boolean word, a bad date -- are not dropped silently: they go to a
quarantine table with their raw text and a reason.  Strings are kept
exactly as written (no trimming), and empty fields read as NULL.

Loads are appended as partition ``_load_id`` of the fact table with
dynamic overwrite, so rerunning a load after a stop replaces that load
instead of appending it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from kpistar.functions.calendar import wall_time
from kpistar.sources import schemas
from kpistar.sources.sinks import replace_partition

CORRUPT = "_raw_line"

EXTRACT_SCHEMAS = {
    "fact_revenue": T.StructType([f for f in schemas.FACT_REVENUE.fields if f.name != "_loaded_at"]),
    "fact_opex": T.StructType([f for f in schemas.FACT_OPEX.fields if f.name != "_loaded_at"]),
    "fact_fx_rates": schemas.FACT_FX_RATES,
}
STAMPED = {"fact_revenue", "fact_opex"}


def raw_lines(reader: DataFrameReader | DataStreamReader, path: str, table: str) -> DataFrame:
    """The extract's lines by field, with the text of those that did not parse."""
    schema = EXTRACT_SCHEMAS[table]
    with_raw = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])
    return (reader.schema(with_raw)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("columnPruning", False)  # a line is judged by all of its fields, whichever are selected
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_extract(spark: SparkSession, path: str, table: str,
                 load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse a header CSV extract of ``table``.

    Returns (rows, quarantine): rows have the fact's columns, with
    ``_loaded_at`` stamped to ``load_time`` for the revenue and OPEX facts;
    quarantine has raw_line and reason for every line that did not parse.
    """
    return split_lines(raw_lines(spark.read, path, table), table, load_time)


def split_lines(raw: DataFrame, table: str, load_time: dt.datetime | None = None,
                keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows and quarantine of the lines in ``raw``, both with the columns to ``keep``."""
    fields = EXTRACT_SCHEMAS[table].fieldNames()
    rows = raw.where(F.col(CORRUPT).isNull()).select(*fields, *keep)
    if table in STAMPED:
        rows = rows.withColumn("_loaded_at", wall_time(load_time))
    n = len(fields)
    line = F.col(CORRUPT)
    n_fields = F.size(F.split(line, ",", -1))
    parsed = F.size(F.array_compact(F.array(*[F.col(f).cast("string") for f in fields])))
    reason = F.when(n_fields != n, F.format_string(f"expected {n} fields, found %d", n_fields)) \
        .otherwise(F.format_string(
            f"a value does not parse as its declared type (%d of {n} fields read)", parsed))
    quarantine = raw.where(line.isNotNull()).select(*keep, line.alias("raw_line"), reason.alias("reason"))
    return rows, quarantine


def ingest_extract(spark: SparkSession, path: str, table: str, table_path: str,
                   quarantine_path: str, load_id: str,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Append a parsed extract to the fact table and its bad lines to the
    quarantine, both as partition ``_load_id=load_id``; returns the rows
    appended by this load."""
    rows, quarantine = read_extract(spark, path, table, load_time)
    replace_partition(rows, table_path, "_load_id", load_id)
    replace_partition(quarantine, quarantine_path, "_load_id", load_id)
    stored = spark.read.parquet(table_path).where(F.col("_load_id") == load_id)
    out_schema = schemas.STAR_TABLES[table]
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in out_schema.fields])
