"""Fiscal calendar: the date dimension and fiscal period expressions.

The fiscal year runs July to June and is named by its ending year, so
1 July 2024 opens FY2025 and its first quarter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpistar.config import CALENDAR_END, CALENDAR_START, FISCAL_YEAR_END_MONTH


def _shifted(d: Column, fy_end_month: int) -> Column:
    return F.add_months(d, 12 - fy_end_month)


def fiscal_year(d: Column, fy_end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    return F.year(_shifted(d, fy_end_month))


def fiscal_quarter(d: Column, fy_end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    return F.quarter(_shifted(d, fy_end_month))


def fiscal_month(d: Column, fy_end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    return F.month(_shifted(d, fy_end_month))


def fiscal_year_start(d: Column, fy_end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    """First day of the fiscal year that contains ``d``."""
    return F.add_months(F.trunc(_shifted(d, fy_end_month), "year"), fy_end_month - 12)


def fiscal_quarter_start(d: Column, fy_end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    return F.add_months(F.trunc(_shifted(d, fy_end_month), "quarter"), fy_end_month - 12)


def wall_time(value: _dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of the
    session and Python time zones (built from its ISO text)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def month_index(d: Column) -> Column:
    """Months since year 0, so calendar month arithmetic is integer arithmetic."""
    return F.year(d) * 12 + F.month(d) - 1


def month_of_index(i: Column) -> Column:
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def date_of_key(date_key: Column) -> Column:
    """The date a YYYYMMDD key names, NULL for impossible keys such as 20230230."""
    return F.try_to_date(F.lpad(date_key.cast("string"), 8, "0"), "yyyyMMdd")


def date_key_of(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def us_federal_holiday(d: Column) -> Column:
    """True on a US federal holiday (observed dates), by the statutory rules.

    Fixed-date holidays falling on a Saturday are observed the Friday
    before, on a Sunday the Monday after.  Juneteenth counts from 2021.
    """
    m, dom, dow = F.month(d), F.dayofmonth(d), F.dayofweek(d)  # dow: 1 = Sunday
    nth = F.floor((dom - 1) / 7) + 1
    last_week = F.dayofmonth(F.last_day(d)) - dom < 7
    monday, thursday = dow == 2, dow == 5

    def fixed(month: int, day: int, since: int | None = None) -> Column:
        on_day = (m == month) & (dom == day) & ~dow.isin(1, 7)
        before = F.date_add(d, 1)
        after = F.date_sub(d, 1)
        sat_obs = (F.month(before) == month) & (F.dayofmonth(before) == day) & (dow == 6)
        sun_obs = (F.month(after) == month) & (F.dayofmonth(after) == day) & (dow == 2)
        cond = on_day | sat_obs | sun_obs
        if since is not None:
            cond = cond & (F.year(d) >= since)
        return cond

    return (fixed(1, 1) | fixed(6, 19, since=2021) | fixed(7, 4) | fixed(11, 11) | fixed(12, 25)
            | ((m == 1) & monday & (nth == 3))      # Martin Luther King Jr. Day
            | ((m == 2) & monday & (nth == 3))      # Washington's Birthday
            | ((m == 5) & monday & last_week)       # Memorial Day
            | ((m == 9) & monday & (nth == 1))      # Labor Day
            | ((m == 10) & monday & (nth == 2))     # Columbus Day
            | ((m == 11) & thursday & (nth == 4)))  # Thanksgiving


def fiscal_calendar(spark: SparkSession, start: _dt.date = CALENDAR_START,
                    end: _dt.date = CALENDAR_END, fy_end_month: int = FISCAL_YEAR_END_MONTH,
                    holidays: DataFrame | None = None) -> DataFrame:
    """The date dimension from ``start`` to ``end`` inclusive.

    A business day is a weekday that is not a holiday; holidays come from the
    ``holidays`` table (one ``calendar_date`` column) or, by default, the US
    federal rules.  The table is generated from a range, so its size is
    bounded by the range and it is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    d = F.col("calendar_date")
    out = days.select(
        date_key_of(d).alias("date_key"),
        d,
        fiscal_year(d, fy_end_month).alias("fiscal_year"),
        fiscal_quarter(d, fy_end_month).alias("fiscal_quarter"),
        fiscal_month(d, fy_end_month).alias("fiscal_month"),
        F.month(d).alias("calendar_month"),
        F.quarter(d).alias("calendar_quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).alias("_dow"),
    )
    weekday = ~F.col("_dow").isin(1, 7)
    if holidays is None:
        out = out.withColumn("is_business_day", weekday & ~us_federal_holiday(d))
    else:
        hol = holidays.select(F.col("calendar_date").alias("_h")).distinct()
        out = (out.join(F.broadcast(hol), d == F.col("_h"), "left")
               .withColumn("is_business_day", weekday & F.col("_h").isNull()).drop("_h"))
    return out.drop("_dow")


def date_key_months(spark: SparkSession, start: _dt.date = CALENDAR_START,
                    end: _dt.date = CALENDAR_END,
                    fy_end_month: int = FISCAL_YEAR_END_MONTH) -> DataFrame:
    """The date dimension reduced to what the monthly views need.

    One row per valid date key with its month and fiscal period: the join
    that drops impossible or out-of-range invoice dates and assigns fiscal
    periods in one broadcast hash join on the scan side.
    """
    d = F.col("d")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    return days.select(date_key_of(d).alias("date_key"), F.trunc(d, "month").alias("month"),
                       fiscal_year(d, fy_end_month).alias("fiscal_year"),
                       fiscal_quarter(d, fy_end_month).alias("fiscal_quarter"))
