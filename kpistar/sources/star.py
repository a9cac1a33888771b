"""Reading the finance star with declared schemas.

Each table is one Parquet dataset under a location (a file or a folder of
part files).  Columns are read with their declared names and types, never
inferred: a missing column or a stored type that cannot be read as declared
fails the load instead of producing silent NULLs.  Extra stored columns are
ignored, and the projection reaches the Parquet scan, so a job that needs
two columns reads two columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpistar.config import CALENDAR_END, CALENDAR_START
from kpistar.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in an unreadable type."""


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale == declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DoubleType) and isinstance(stored, (T.FloatType, *integral)):
        return True
    return False


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _check_schema(df: DataFrame, name: str, declared: T.StructType) -> None:
    stored = {f.name: f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _readable(stored[field.name].dataType, field.dataType):
            problems.append(f"column {field.name} is "
                            f"{stored[field.name].dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, failing on a mismatch.

    The stored schema comes from the Parquet footers (no data is read to
    infer it) and is checked on every load; only the declared
    columns are read, cast to their declared types, and Catalyst prunes the
    scan further to the columns a job uses.
    """
    declared = schema if schema is not None else schemas.STAR_TABLES[name]
    df = spark.read.parquet(table_path(location, name))
    _check_schema(df, name, declared)
    return df.select([F.col(f.name) if df.schema[f.name].dataType == f.dataType
                      else F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Star:
    """The finance star and its side inputs as lazy DataFrames.

    Built from a location, a table is read (and its schema checked) the
    first time a job uses it; built from DataFrames, it holds them as given.
    ``calendar`` is the first and last day that the views report.
    ``monthly_revenue`` may hold the invoice lines summed per month (see
    ``operators.revenue``), from which the monthly views are then built.
    """

    TABLES = tuple(schemas.STAR_TABLES)
    OPTIONAL = ("late_returns", "budget_reforecast", "revenue_plan", "gl_revenue")

    def __init__(self, **tables: DataFrame | None):
        unknown = set(tables) - set(self.TABLES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._tables: dict[str, DataFrame | None] = dict(tables)
        self._spark: SparkSession | None = None
        self._location: str | None = None
        self.calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)
        self.monthly_revenue: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Star":
        star = cls()
        star._spark, star._location = spark, location
        return star

    @property
    def session(self) -> SparkSession:
        return self._spark or next(df for df in self._tables.values() if df is not None).sparkSession

    def with_calendar(self, first: dt.date, last: dt.date) -> "Star":
        """The same tables reported over another range of days."""
        star = self.replace()
        star.calendar, star.monthly_revenue = (first, last), None
        return star

    def with_monthly_revenue(self, cells: DataFrame) -> "Star":
        """The same tables with their invoice lines also summed per month."""
        star = self.replace()
        star.monthly_revenue = cells
        return star

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._tables and self._location is not None:
            self._tables[name] = read_table(self._spark, self._location, name)
        return self._tables.get(name)

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in self.TABLES:
            raise AttributeError(name)
        return self._get(name)

    def tables(self) -> dict[str, DataFrame]:
        out = {}
        for name in self.TABLES:
            df = self._get(name)
            if df is not None:
                out[name] = df
        return out

    def replace(self, **changes: DataFrame) -> "Star":
        star = Star(**{**self._tables, **changes})
        star._spark, star._location, star.calendar = self._spark, self._location, self.calendar
        star.monthly_revenue = None if "fact_revenue" in changes else self.monthly_revenue
        return star

    def register_views(self) -> None:
        """Publish every table under its name for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def load_star(spark: SparkSession, location: str,
              calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> Star:
    """The twelve tables of the star at ``location``, read on first use.

    The views report invoices and expenses from the first to the last day of
    ``calendar``; give a longer range once there are later ones.
    """
    return Star.at(spark, location).with_calendar(*calendar)


def table_row_counts(star: Star) -> DataFrame:
    """One row per table: its name and the rows read, repeats and NULL rows included.

    All counts are computed in a single job: each table contributes one
    partial count, and the union is collected as a handful of rows.
    """
    parts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("row_count"))
             for name, df in star.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # A table with no rows still reports 0.
    names = next(iter(star.tables().values())).sparkSession.createDataFrame(
        [(n,) for n in star.tables()], "table_name STRING")
    return (names.join(out, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
