"""The monthly revenue table that the revenue views roll up from.

Invoice lines are summed once per month, division, product and currency.  The sums are
stored by month and kept current as loads arrive: an update reads only the lines loaded
since the last one and rewrites only the months that these belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpistar.functions.calendar import wall_time
from kpistar.functions.money import money
from kpistar.operators.revenue import CELL_KEYS, CELL_SUMS, revenue_cells_by_month
from kpistar.session import shared_dir
from kpistar.sources.slots import move_pointer, read_parts, read_pointer, write_parts
from kpistar.sources.star import Star

COLUMNS = ["month", *CELL_KEYS, *CELL_SUMS, "line_count"]
_TYPES = {"month": T.DateType(), "units_sold": T.LongType(), "line_count": T.LongType(), **{k: T.StringType() for k in CELL_KEYS}}
SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.DecimalType(38, 2))) for c in COLUMNS])


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """The stored sums as of the last update."""
    return read_parts(spark, path, SCHEMA, "month", read_pointer(spark, path))


def update_cube(star: Star, path: str, until: dt.datetime | None = None) -> DataFrame:
    """Add the lines loaded since the last update (and by ``until``, if given) and return the table.

    Loads have to arrive in order of their load time, all lines of one time together.  How far
    the table has come is recorded with the pointer to its new parts, so a load counts once,
    also after a stop or a rerun.  Lines without a load time are never counted.  The calendar
    has to stay the same; give a new one a new table.
    """
    spark = star.session
    shared_dir(spark)
    pointer = read_pointer(spark, path)
    loaded = F.col("_loaded_at")
    lines = star.fact_revenue.where(loaded.isNotNull())
    if pointer.note:
        lines = lines.where(loaded > wall_time(dt.datetime.fromisoformat(pointer.note)))
    if until:
        lines = lines.where(loaded <= wall_time(until))
    latest = lines.agg(F.max(loaded)).first()[0]
    if latest is None:
        return read_cube(spark, path)
    # Lines that arrive while this runs belong to the next update.
    lines = lines.where(loaded <= wall_time(latest))
    new = revenue_cells_by_month(star.replace(fact_revenue=lines)).select(*COLUMNS).checkpoint()
    months = [row.month for row in new.select("month").distinct().collect()]  # months of the calendar
    before = read_parts(spark, path, SCHEMA, "month", pointer, F.col("month").isin(months)) if months else new.limit(0)
    total = before.unionByName(new).groupBy("month", *CELL_KEYS).agg(
        *[(F.sum(c) if c == "units_sold" else money(F.sum(c))).alias(c) for c in CELL_SUMS], F.sum("line_count").alias("line_count"))
    if months:
        write_parts(total.repartition("month"), path, "month", pointer)
    move_pointer(spark, path, pointer, pointer.slots | {str(m): pointer.free(str(m)) for m in months}, latest.isoformat())
    return read_cube(spark, path)


def with_cube(star: Star, path: str) -> Star:
    """The star with its revenue views served from the stored sums."""
    return star.with_monthly_revenue(read_cube(star.session, path))
