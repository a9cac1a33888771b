"""Price changes told apart from shifts between the products of a line.

The average price of a product line changes when its products change their prices, but
also when customers buy more of the dearer ones.  Here prices are compared product by
product and summed, so a line whose products keep their prices has no price effect,
however its mix shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.functions.money import money, ratio
from kpistar.operators.bridge import COMPARE_MONTHS, paired_periods, revenue_cells
from kpistar.sources.star import Star

LINE = ["division", "product_line", "currency_code"]


def product_price_mix(star: Star, compare: str = "yoy") -> DataFrame:
    """Price, volume and mix effects per division, product line, currency and month against
    the same month a year earlier (or the month before, with ``compare='mom'``).

    price_effect sums, over products sold in both periods, the change of the average price
    times the earlier units; volume_effect is the change in the line's units at the line's
    earlier average price; mix_effect is the rest of the change, new and discontinued
    products included.  Amounts stay in the invoice currency, as a price is set in it.
    """
    cells = revenue_cells(star, [*LINE, "product_id", "month"], {"net": "net_amount", "units": "quantity"}, with_currency=True)
    zero = F.lit(0)
    cells = cells.select(*LINE, "product_id", "month", money(F.coalesce("net", zero)).alias("net"),
                         F.coalesce("units", zero).cast("bigint").alias("units"))
    products = paired_periods(cells, [*LINE, "product_id"], ["net", "units"], COMPARE_MONTHS[compare])
    price = F.coalesce((ratio("net_1", "units_1") - ratio("net_0", "units_0")) * F.col("units_0"), F.lit(0.0))
    lines = products.groupBy(*LINE, "month").agg(
        *[F.sum(c).alias(c) for c in ("net_1", "net_0", "units_1", "units_0")], F.sum(price).alias("price_effect"))
    volume = F.coalesce((F.col("units_1") - F.col("units_0")) * ratio("net_0", "units_0"), F.lit(0.0))
    return lines.withColumn("volume_effect", volume).select(
        *LINE, "month", money("net_1").alias("net_revenue"), money("net_0").alias("net_revenue_py"), "price_effect", "volume_effect",
        ((F.col("net_1") - F.col("net_0")).cast("double") - F.col("price_effect") - F.col("volume_effect")).alias("mix_effect"))
