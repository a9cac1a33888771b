"""Variance bridges: split a revenue change into rate, volume and mix
effects, and in USD additionally into FX and returns.

Notation: p is average price (net / units, 0 when units is 0), u units,
1 the current period and 0 the prior one.  rate = (p1 - p0) * u0,
volume = (u1 - u0) * p0 and mix is the residual, so the three always add
up to the change in net revenue.

All bridges work on monthly cells (division x product line x month, plus
currency for the USD bridge) aggregated from the fact before any join, so
their windows and shuffles carry monthly rows only.  The prior period is
fetched with a window (previous row) or by unioning a month-shifted copy of
the cells and re-aggregating (previous calendar month): no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpistar.functions.money import money
from kpistar.operators.dims import bounded
from kpistar.operators.fx import BASE_CURRENCY, fx_monthly_rates
from kpistar.operators.revenue import dated_lines
from kpistar.sources.star import Star

COMPARE_MONTHS = {"mom": 1, "yoy": 12}


def revenue_cells(star: Star, grain: list[str], sums: dict[str, str],
                  with_currency: bool = False, series: tuple[str, ...] = ()) -> DataFrame:
    """Governed, dated revenue summed to ``grain`` (dimension attributes and
    month), with product and division attributes joined after a partial
    aggregation on fact keys."""
    keys = ["division_id", "product_id"] + (["currency_id"] if with_currency else [])
    lines = dated_lines(star, [*keys, *sums.values()])
    pre = lines.groupBy(*keys, "month").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    out = (pre.join(star.dim_division.select("division_id", "division", "region"),
                    "division_id")
           .join(star.dim_product.select("product_id", "product_line", "therapeutic_class"),
                 "product_id"))
    if with_currency:
        out = out.join(star.dim_currency.select("currency_id", "currency_code"),
                       "currency_id")
    if series:
        # Hash-partition by the series so the sums and the series window
        # share one shuffle.
        out = out.repartition(*series)
    return out.groupBy(*grain).agg(*[F.sum(n).alias(n) for n in sums])


def _price(net: Column, units: Column) -> Column:
    return F.when(units == 0, F.lit(0.0)).otherwise(net.cast("double") / units.cast("double"))


def unit_economics(cells: DataFrame, net: str = "net_revenue", cogs: str = "cogs",
                   units: str = "units") -> DataFrame:
    """Average price and average cost per unit (0 when no units were sold)."""
    return cells.withColumn("avg_price", _price(F.col(net), F.col(units))).withColumn(
        "avg_cost", _price(F.col(cogs), F.col(units)))


def _series_cells(star: Star) -> DataFrame:
    """Net revenue, cogs, units and returns per division, product line and
    month, partitioned by series (one pass over the fact for every bridge
    that works on previous rows)."""
    return revenue_cells(star, ["division", "product_line", "month"],
                         {"net_revenue": "net_amount", "cogs": "cogs", "units": "quantity",
                          "returns": "return_amount"},
                         series=("division", "product_line"))


def _with_previous_row(cells: DataFrame) -> DataFrame:
    w = Window.partitionBy("division", "product_line").orderBy("month")
    net, cogs, units, r = (F.col(c) for c in ("net_revenue", "cogs", "units", "returns"))
    p1 = _price(net, units)
    staged = cells.select(
        "division", "product_line", "month", money(net).alias("net_revenue"),
        money(cogs).alias("cogs"), "units", p1.alias("_p1"), money(r).alias("returns"),
        F.lag(net, 1).over(w).alias("_net0"), F.lag(cogs, 1).over(w).alias("_cogs0"),
        F.lag(units, 1).over(w).alias("_u0"), F.lag(p1, 1).over(w).alias("_p0"),
        money(F.lag(r, 1).over(w)).alias("returns_pp"))
    p0 = F.coalesce(F.col("_p0"), F.lit(0.0))
    u0 = F.coalesce(F.col("_u0"), F.lit(0))
    net0 = F.coalesce(F.col("_net0"), F.lit(0))
    rate = (F.col("_p1") - p0) * u0
    volume = (F.col("units") - u0) * p0
    return staged.select(
        "*",
        money(F.col("net_revenue") - F.col("cogs")).alias("gross_profit"),
        money("_net0").alias("net_revenue_pp"), money("_cogs0").alias("cogs_pp"),
        money(net0 - F.coalesce(F.col("_cogs0"), F.lit(0))).alias("gross_profit_pp"),
        rate.alias("rate_effect"), volume.alias("volume_effect"),
        ((F.col("net_revenue") - net0).cast("double") - rate - volume).alias("mix_effect"),
        money(F.coalesce(F.col("returns"), F.lit(0)) - F.coalesce(F.col("returns_pp"), F.lit(0)))
        .alias("returns_effect"))


def margin_bridge(star: Star) -> DataFrame:
    """The variance bridge view against the previous row of each division x
    product-line series (the previous row is the prior period even across
    missing months; a first row puts the whole revenue into mix)."""
    return _with_previous_row(_series_cells(star)).select(
        "division", "product_line", "month", "net_revenue", "cogs", "gross_profit",
        "net_revenue_pp", "cogs_pp", "gross_profit_pp", "rate_effect", "volume_effect",
        "mix_effect")


def returns_bridge(star: Star) -> DataFrame:
    """Change in summed returns against the previous row of each series."""
    return _with_previous_row(_series_cells(star)).select(
        "division", "product_line", "month", "returns", "returns_pp", "returns_effect")


def bridge_effects(star: Star) -> DataFrame:
    """Rate, volume, mix and returns effects per series and month, from one
    pass over the fact (the cells behind the effect measures)."""
    return _with_previous_row(_series_cells(star)).select(
        "division", "product_line", "month", "rate_effect", "volume_effect", "mix_effect",
        "returns_effect")


def paired_periods(cells: DataFrame, keys: list[str], values: list[str], months_back: int,
                   ) -> DataFrame:
    """Each cell's values beside the values of the same key ``months_back``
    calendar months earlier (suffixes ``_1`` and ``_0``).

    One row per key and month m where the key has a cell in m or in m minus
    ``months_back``, for m from the first to the last month of ``cells``.
    Every cell is exploded into its own month (as the current side) and the
    month ``months_back`` later (as the prior side), then summed by key and
    month: one pass over the cells and one aggregation shuffle, no join.
    Missing sides are 0.  A shifted row beyond the last month with a
    current side is dropped.
    """
    zero = {v: F.lit(0).cast(cells.schema[v].dataType) for v in values}
    as_current = F.struct(F.col("month").alias("month"), F.lit(True).alias("_has_1"),
                          *[F.col(v).alias(f"{v}_1") for v in values],
                          *[zero[v].alias(f"{v}_0") for v in values])
    as_prior = F.struct(F.add_months("month", months_back).alias("month"),
                        F.lit(False).alias("_has_1"),
                        *[zero[v].alias(f"{v}_1") for v in values],
                        *[F.col(v).alias(f"{v}_0") for v in values])
    both = cells.select(*keys, F.explode(F.array(as_current, as_prior)).alias("_p")).select(
        *keys, "_p.*")
    summed = both.groupBy(*keys, "month").agg(
        F.max("_has_1").alias("_has_1"),
        *[F.coalesce(F.sum(f"{v}_{s}"), zero[v]).alias(f"{v}_{s}")
          for v in values for s in (1, 0)])
    last = F.broadcast(summed.where("_has_1").agg(F.max("month").alias("_last")))
    return (summed.join(last, F.col("month") <= F.col("_last"))
            .drop("_last", "_has_1"))


def period_bridge(star: Star, compare: str = "mom") -> DataFrame:
    """Rate, volume and mix against the previous calendar month ('mom') or
    the same month last year ('yoy'), including new and discontinued lines.

    A discontinued line (u1 = 0) has zero rate effect and loses its whole
    prior revenue as volume.
    """
    k = COMPARE_MONTHS[compare]
    cells = revenue_cells(star, ["division", "product_line", "month"],
                          {"net": "net_amount", "units": "quantity"})
    cells = cells.select("division", "product_line", "month",
                         F.coalesce(money("net"), F.lit(0).cast("decimal(38,2)")).alias("net"),
                         F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))
    pp = paired_periods(cells, ["division", "product_line"], ["net", "units"], k)
    n1, n0, u1, u0 = (F.col(c) for c in ("net_1", "net_0", "units_1", "units_0"))
    p1, p0 = _price(n1, u1), _price(n0, u0)
    rate = F.when(u1 == 0, F.lit(0.0)).otherwise((p1 - p0) * u0)
    volume = F.when(u1 == 0, -(p0 * u0)).otherwise((u1 - u0) * p0)
    return pp.select(
        "division", "product_line", "month", n1.alias("net_revenue"),
        n0.alias("net_revenue_prior"), u1.alias("units"), u0.alias("units_prior"),
        rate.alias("rate_effect"), volume.alias("volume_effect"),
        ((n1 - n0).cast("double") - rate - volume).alias("mix_effect"))


def five_way_cells(star: Star, compare: str = "mom",
                   base_currency: str = BASE_CURRENCY) -> DataFrame:
    """USD bridge cells per division, product line, currency and month.

    g = gross + adjustments, r = returns, u = units (NULL parts skipped);
    x = the monthly mean rate of ``<code>/USD`` (1 for the base currency).
    A missing prior rate falls back to the current one and vice versa;
    cells with neither are left out.  Effects, all in USD at the prior
    rate x0 unless stated:
      rate    = 0 if u1 = 0, else (p1 - p0) * u0 * x0
      volume  = (u1 - u0) * p0 * x0
      mix     = (g1 - g0) * x0 - rate - volume
      returns = (r1 - r0) * x0
      fx      = (g1 + r1) * (x1 - x0)
    and they add up to (g1 + r1) * x1 - (g0 + r0) * x0.
    """
    k = COMPARE_MONTHS[compare]
    cells = revenue_cells(
        star, ["division", "product_line", "currency_code", "month"],
        {"gross": "gross_amount", "adj": "adjustment_amount", "r": "return_amount",
         "u": "quantity"}, with_currency=True)
    zero = F.lit(0).cast("decimal(38,2)")
    cells = cells.select(
        "division", "product_line", "currency_code", "month",
        (F.coalesce(F.col("gross"), zero) + F.coalesce(F.col("adj"), zero)).cast("decimal(38,2)")
        .alias("g"),
        F.coalesce(money("r"), zero).alias("r"),
        F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("u"))
    pp = paired_periods(cells, ["division", "product_line", "currency_code"], ["g", "r", "u"], k)
    rates = bounded(fx_monthly_rates(star.fact_fx_rates).select(
        "currency_pair", F.col("month").alias("_rm"), F.col("avg_rate").alias("_x")))
    pair = F.concat(F.col("currency_code"), F.lit("/USD"))
    r1 = rates.select(F.col("currency_pair").alias("_p1"), F.col("_rm").alias("_m1"),
                      F.col("_x").alias("_x1"))
    r0 = rates.select(F.col("currency_pair").alias("_p0"), F.col("_rm").alias("_m0"),
                      F.col("_x").alias("_x0"))
    j = (pp.join(r1, (pair == F.col("_p1")) & (F.col("month") == F.col("_m1")), "left")
         .join(r0, (pair == F.col("_p0")) & (F.add_months(F.col("month"), -k) == F.col("_m0")),
               "left"))
    is_base = F.col("currency_code") == base_currency
    x1_raw = F.when(is_base, F.lit(1.0)).otherwise(F.col("_x1"))
    x0_raw = F.when(is_base, F.lit(1.0)).otherwise(F.col("_x0"))
    j = (j.withColumn("x1", F.coalesce(x1_raw, x0_raw)).withColumn("x0", F.coalesce(x0_raw, x1_raw))
         .where(F.col("x1").isNotNull()))
    g1, g0, rr1, rr0 = (F.col(c).cast("double") for c in ("g_1", "g_0", "r_1", "r_0"))
    u1, u0 = F.col("u_1"), F.col("u_0")
    x1, x0 = F.col("x1"), F.col("x0")
    p1, p0 = _price(F.col("g_1"), u1), _price(F.col("g_0"), u0)
    rate = F.when(u1 == 0, F.lit(0.0)).otherwise((p1 - p0) * u0 * x0)
    volume = (u1 - u0) * p0 * x0
    return j.select(
        "division", "product_line", "currency_code", "month",
        "g_1", "g_0", "r_1", "r_0", "u_1", "u_0", "x1", "x0",
        rate.alias("rate_effect"), volume.alias("volume_effect"),
        ((g1 - g0) * x0 - rate - volume).alias("mix_effect"),
        ((rr1 - rr0) * x0).alias("returns_effect"),
        ((g1 + rr1) * (x1 - x0)).alias("fx_effect"),
        ((g0 + rr0) * x0).alias("prior_usd"), ((g1 + rr1) * x1).alias("current_usd"))


EFFECTS = ["rate_effect", "volume_effect", "mix_effect", "fx_effect", "returns_effect"]


def five_way_bridge(star: Star, compare: str = "mom",
                    by: tuple[str, ...] = ("division",)) -> DataFrame:
    """USD revenue change per ``by`` and month split into rate, volume, mix,
    FX and returns effects that add up to ``total_change``."""
    cells = five_way_cells(star, compare)
    out = cells.groupBy(*by, "month").agg(*[F.sum(e).alias(e) for e in EFFECTS])
    total = sum((F.col(e) for e in EFFECTS[1:]), F.col(EFFECTS[0]))
    return out.select(*by, "month", *EFFECTS, total.alias("total_change"))
