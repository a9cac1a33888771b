"""Traffic-light statuses and direction flags for dashboard cards.

Comparisons are strict: a variance of exactly 2% is green and exactly 5%
amber; a YoY of exactly -10% is amber and exactly 0% green.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpistar.config import DEFAULT_THRESHOLDS, Thresholds


def opex_variance_status(pct: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """-1 (red) above 5%, 0 (amber) above 2%, else 1 (green), including NULL."""
    return (F.when(pct > t.opex_red, -1).when(pct > t.opex_amber, 0).otherwise(1)).cast("int")


def revenue_trend_status(yoy: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """0 for a blank YoY, -1 below -10%, 0 below 0, else 1."""
    return (F.when(yoy.isNull(), 0).when(yoy < t.revenue_red, -1)
            .when(yoy < 0, 0).otherwise(1)).cast("int")


def direction(x: Column) -> Column:
    """Sign of x as -1, 0 or 1; NULL stays NULL."""
    return F.signum(x).cast("int")
