"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so a
    lost executor costs a read, not the work that led here."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 300_000) -> DataFrame:
    """Mark a narrow table for broadcasting if it has at most ``max_rows`` rows;
    a larger one is left to be shuffled."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each (a, b) with ``low``, the smallest of a and all that a is joined to.

    Aggregating before joining keeps a node with very many edges from landing
    in one task: the sums combine early and the join can be split.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, integers).

    component is the smallest node that can be reached.  Alternates the
    large-star and small-star steps: each round hangs nodes below the smallest
    neighbour known, until every component is a star, which takes about as many
    rounds as the logarithm of the component's size.  Rows with a null and loops
    say nothing and are ignored; no edges give no rows.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a > b").distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_smallest_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _smallest_neighbour(large)
        pairs = stored(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.*").where("a > b").distinct())
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
