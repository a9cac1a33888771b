"""Writing job outputs.

Stored tables are partitioned by the run or period they belong to and
written with dynamic partition overwrite: Spark stages the files and
swaps in exactly the partitions the job wrote when the job commits.  So a
rerun of the same run id or month replaces its own partition, never
duplicates it, and a job stopped before its commit leaves the previous
copy in place.  A manifest row is written after the data it describes,
so readers can trust any partition the manifest names.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_partition(df: DataFrame, path: str, column: str, value,
                      fmt: str = "parquet") -> None:
    """Write ``df`` as the partition ``column=value`` of the table at
    ``path``, replacing that partition only.

    A dynamic overwrite replaces the partitions that it has rows for, so an
    empty result is written to its partition's own folder.
    """
    df = df.persist()  # asked twice: whether it has rows, and for them
    try:
        if df.isEmpty():
            folder = f"{path}/{column}={quote(str(value), safe=' ,;<>|!@$&()+~`')}"
            df.limit(0).write.mode("overwrite").format(fmt).save(folder)
        else:
            (df.withColumn(column, F.lit(value)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(column).format(fmt).save(path))
    finally:
        df.unpersist()


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Read one partition back (the partition filter prunes the others)."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value)).drop(column)


def write_manifest(spark: SparkSession, path: str, run_column: str, run_value,
                   rows: list[tuple[str, int]], name_column: str) -> DataFrame:
    """Record (name, row_count) of every table a run stored, after storing them."""
    manifest = spark.createDataFrame(rows, f"{name_column} STRING, row_count BIGINT")
    replace_partition(manifest.withColumn("stored_at", F.current_timestamp()), path, run_column, run_value)
    return read_partition(spark, path, run_column, run_value).drop("stored_at")


def latest_partition_value(spark: SparkSession, manifest_path: str, column: str):
    """The run stored last by a manifest (None when there is none)."""
    row = spark.read.parquet(manifest_path).agg(F.max_by(column, "stored_at")).first()
    return row[0] if row else None


def write_csv_snapshot(df: DataFrame, path: str, columns: list[str], order: list[Column]) -> None:
    """Write ``columns`` of a small result as one header CSV file in the
    folder ``path``, sorted by ``order``, replacing an earlier copy.

    Only for bounded report extracts (one month x divisions x product
    lines): the rows are sorted in one task, which writes the file.
    """
    (df.repartition(1).sortWithinPartitions(*order).select(*columns)
     .write.mode("overwrite").option("header", True).csv(path))
