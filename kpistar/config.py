"""Defaults shared by the reporting jobs.

The thresholds default to the values the finance team signed off on; every
check takes them as parameters so a caller can tighten or relax them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The default range of the fiscal calendar the reporting views join to:
# fiscal years FY2021 through FY2025 (July to June, named by the ending year).
# Invoice dates outside a star's calendar, or impossible dates such as
# 20230230, drop out of the views; ``load_star`` takes another range.
CALENDAR_START = _dt.date(2020, 7, 1)
CALENDAR_END = _dt.date(2025, 6, 30)

# Last month of the fiscal year (June).
FISCAL_YEAR_END_MONTH = 6


@dataclass(frozen=True)
class Thresholds:
    """Tolerances of the data-quality checks and status measures."""

    row_count_deviation: float = 0.10   # loaded today vs earlier rows
    reconciliation_tolerance: float = 0.001  # view vs raw / ledger (0.1%)
    max_staleness_hours: int = 18       # freshness limit
    max_null_pct: float = 0.5           # percent of NULLs in a required field
    opex_red: float = 0.05              # variance % above this is red
    opex_amber: float = 0.02            # above this (up to red) is amber
    revenue_red: float = -0.10          # YoY below this is red


DEFAULT_THRESHOLDS = Thresholds()
