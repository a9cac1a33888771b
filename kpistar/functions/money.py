"""Money and ratio expressions.

Sums of money stay exact decimals; ratios are taken as doubles of exact
sums, so a ratio never accumulates rounding from averaged parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpistar.sources.schemas import MONEY_SUM


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money value as DECIMAL(38,2), the type of every reported total."""
    return col(c).cast(MONEY_SUM)


def line_net(gross: str = "gross_amount", returns: str = "return_amount",
             adjustment: str = "adjustment_amount") -> Column:
    """Net revenue of one invoice line; NULL if any part is NULL."""
    return F.col(gross) + F.col(returns) + F.col(adjustment)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def change_pct(cur: str | Column, prior: str | Column) -> Column:
    """(coalesce(cur, 0) - prior) / prior, NULL when prior is 0 or NULL."""
    return ratio(F.coalesce(col(cur), F.lit(0)) - col(prior), prior)


def margin_pct(net: str | Column, cogs: str | Column) -> Column:
    """(net - cogs) / net, NULL when net is 0 or NULL (the measure's rule)."""
    return ratio(col(net) - col(cogs), net)


def view_margin_pct(net: str | Column, cogs: str | Column) -> Column:
    """(net - cogs) / net, but 0 when net is 0 (the revenue view's rule)."""
    n = col(net)
    return F.when(n == 0, F.lit(0.0)).otherwise(
        (n - col(cogs)).cast("double") / n.cast("double"))
