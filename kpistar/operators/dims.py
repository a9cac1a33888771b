"""Dimension joins.

Facts are reduced to their reporting grain before they meet a dimension, so
a join never carries invoice lines.  Stored dimensions are left to the
planner, which broadcasts one only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
(already aggregated) sides.  Only tables whose size is bounded by how they
are built -- the generated calendar, rates reduced to pairs x months or
pairs x days, one-row totals, a top-N list -- are broadcast explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.functions.calendar import date_key_months


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a table whose row count is bounded by construction."""
    return F.broadcast(df)


def within(fact: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows dated from the month of ``first`` to the month of ``last``; the
    range of date keys reaches the Parquet scan, which skips other months."""
    key = F.col("date_key")
    if first is not None:
        fact = fact.where(key >= first.year * 10000 + first.month * 100 + 1)
    if last is not None:
        fact = fact.where(key <= last.year * 10000 + last.month * 100 + 31)
    return fact


def with_month(df: DataFrame, calendar: tuple[dt.date, dt.date]) -> DataFrame:
    """Inner-join a date_key column to the fiscal calendar from its first to
    its last day.

    Adds month, fiscal_year and fiscal_quarter; drops keys that name no real
    date of the calendar.  The calendar is generated from a fixed range, so
    it is broadcast and the join runs inside the scan stage.
    """
    cal = date_key_months(df.sparkSession, *calendar)
    return df.join(bounded(cal), "date_key")
