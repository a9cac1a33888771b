"""Stored tables that change from one whole version to the next.

Every part of a table has two slots, and a pointer says which one is in use.  A job writes
new versions of the parts it touches to their free slots and moves the pointer last, in one
step for all parts.  A job stopped at any point so leaves the version in use whole, and
running it again writes the free slots anew.  The version before stays readable until the
next job that touches the part, so queries that are under way can finish.

One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

SLOT = "_slot"
_POINTERS = "version LONG, slots MAP<STRING, STRING>, note STRING"


class Pointer(NamedTuple):
    """The slot in use of every part, by the part's name, and what the job that moved the pointer noted."""

    version: int = 0
    slots: dict[str, str] = {}
    note: str | None = None

    def free(self, part: str) -> str:
        """The slot that the next version of a part is written to."""
        return "b" if self.slots.get(part) == "a" else "a"


def read_pointer(spark: SparkSession, path: str) -> Pointer:
    """The pointer moved last, or one to nothing before the first job."""
    try:
        row = spark.read.schema(_POINTERS).parquet(f"{path}/pointer").agg(
            F.max_by(F.struct("version", "slots", "note"), "version").alias("last")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Pointer()
    return Pointer(*row["last"]) if row["last"] else Pointer()


def move_pointer(spark: SparkSession, path: str, pointer: Pointer, slots: dict[str, str], note: str | None = None) -> Pointer:
    """Put new slots in use.  The pointer is one row in one file, so it is there or not."""
    moved = Pointer(pointer.version + 1, slots, note)
    spark.createDataFrame([tuple(moved)], _POINTERS).coalesce(1).write.mode("append").parquet(f"{path}/pointer")
    return moved


def write_parts(df: DataFrame, path: str, part: str, pointer: Pointer) -> None:
    """Write rows to the free slots of their parts, which are the values of the column ``part``."""
    name = F.col(part).cast("string")
    in_a = [key for key, slot in pointer.slots.items() if slot == "a"]
    slot = F.when(name.isin(in_a), "b").otherwise("a") if in_a else F.lit("a")
    (df.withColumn(SLOT, slot).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SLOT, part).parquet(f"{path}/parts"))


def replace_parts(df: DataFrame, path: str, part: str, pointer: Pointer, touched: Iterable) -> Pointer:
    """Put the rows of ``df`` in place of the ``touched`` parts.  A part that has no rows
    any more has no slot either.  ``df`` is read twice, so store it before."""
    write_parts(df, path, part, pointer)
    filled = [str(row[0]) for row in df.select(part).distinct().collect()]
    kept = {key: slot for key, slot in pointer.slots.items() if key not in {str(key) for key in touched}}
    return move_pointer(df.sparkSession, path, pointer, kept | {key: pointer.free(key) for key in filled}, pointer.note)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, part: str, pointer: Pointer, where: Column | None = None) -> DataFrame:
    """The parts in use; other slots are pruned by their folders' names, as are parts that ``where`` leaves out."""
    if not pointer.slots:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(SLOT, T.StringType())])).parquet(f"{path}/parts")
    in_use = F.concat_ws("=", SLOT, F.col(part).cast("string")).isin([f"{slot}={key}" for key, slot in pointer.slots.items()])
    return stored.where(in_use if where is None else in_use & where).select(*schema.fieldNames())
