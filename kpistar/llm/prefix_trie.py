"""A trie of conversations: every opening that conversations share, counted once.

A node is a distinct sequence of first turns.  The turns of a conversation are laid out
in blocks of eight columns, and one ROLLUP over those columns aggregates the prefixes of
every length together.  A conversation longer than a block goes on in a further one, whose
rows are grouped by the node that the block before it ended in; that node's key is the
exclusive-or of a hash per position and turn, so all blocks are known at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpistar.llm.components import stored

#: Turns in one block of columns.
WIDTH = 8
_TURNS = [f"turn_{k + 1}" for k in range(WIDTH)]


class Trie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: each conversation (conv_id) with the node it ends in."""

    nodes: DataFrame
    ends: DataFrame


def _mark(position: Column, turn: Column, half: str) -> Column:
    """What a turn at a position adds to one half of the key of all nodes below it."""
    return F.xxhash64(position.cast("long"), turn[half])


def _blocks(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation and block: its turns, the node before it and the conversation's end."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
                                    F.char_length(text).cast("long").alias("size")).alias("content"))
    if ids is not None:
        rows = rows.unionByName(ids.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("content").isNull(), F.col("turn").asc_nulls_first(), "content")
    rows = rows.withColumn("position", F.row_number().over(in_order)).where("content is not null or position = 1")
    found = F.col("content").isNotNull()
    blocks = rows.groupBy("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block")).agg(
        F.array_sort(F.collect_list(F.when(found, F.struct("position", "content")))).alias("list"),
        *[F.coalesce(F.bit_xor(F.when(found, _mark(F.col("position"), F.col("content"), half))), F.lit(0)).alias(half) for half in "ab"],
        F.coalesce(F.sum("content.size"), F.lit(0)).alias("size"), F.count("content").alias("length"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str, total) -> Column:
        return F.coalesce(total(name).over(earlier), F.lit(0)).alias(name)

    above = F.struct(before("a", F.bit_xor), before("b", F.bit_xor), before("size", F.sum), (F.col("block") * WIDTH).alias("depth"))
    return blocks.select(
        "conv_id", above.alias("above"), F.struct(*[F.bit_xor(half).over(whole).alias(half) for half in "ab"]).alias("end"),
        F.sum("length").over(whole).alias("length"), F.sum("size").over(whole).alias("size"),
        *[F.get("list", F.lit(k))["content"].alias(name) for k, name in enumerate(_TURNS)])


def _prefixes(blocks: DataFrame, **totals: str) -> DataFrame:
    """One row per node with ``totals``, SQL aggregates over the blocks of its conversations:
    node and parent (keys), depth, and size_above, the code points of the turns before its last."""
    columns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"""SELECT above, array({columns}) AS turns, {WIDTH} - bit_count(grouping_id()) AS level,
                   {", ".join(f"{sql} AS {name}" for name, sql in totals.items())}
            FROM {{blocks}} GROUP BY above, ROLLUP ({columns})""", blocks=blocks)
    # A conversation that ended earlier has no turn in the level's column; a block's own top is the node before it.
    grouped = grouped.where(F.when(F.col("level") == 0, F.col("above.depth") == 0).otherwise(
        F.get("turns", F.col("level") - 1).isNotNull()))

    def half_key(levels: Column, half: str) -> Column:
        marks = F.transform(F.slice("turns", 1, levels), lambda turn, k: _mark(F.col("above.depth") + k + 1, turn, half))
        return F.aggregate(marks, F.col(f"above.{half}"), lambda x, y: x.bitwiseXOR(y)).alias(half)

    def key(levels: Column) -> Column:
        return F.struct(half_key(levels, "a"), half_key(levels, "b"))

    upper = F.greatest(F.col("level") - 1, F.lit(0))
    size = F.aggregate(F.slice("turns", 1, upper), F.col("above.size"), lambda s, turn: s + turn["size"])
    return grouped.select(key(F.col("level")).alias("node"), F.when(F.col("level") > 0, key(upper)).alias("parent"),
                          (F.col("above.depth") + F.col("level")).alias("depth"), size.alias("size_above"), *totals)


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Nodes have node and parent (keys), conv_id (the smallest that starts with the node's
    turns), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its
    subtree, itself included) and saved_tokens (code points that the conversations below it
    repeat, the node's last turn included).  Turns go by ``turn``, null first; a null role or
    text is empty; turns with one number go by a hash of their content, so repeated rows stay
    repeated turns.  Rows without a conv_id are left out.  ``ids`` may name further
    conversations (conv_id), which have no turns and end in the root.  No conversations give
    no nodes, not even a root.  Other columns are ignored.
    """
    blocks = stored(_blocks(turns, ids))
    # Each node is new with its smallest conversation.  What a conversation has above its first new node repeats others.
    first = _prefixes(blocks, conv_id="min(conv_id)", longest="max(length)")
    own = first.groupBy("conv_id").agg(F.min("size_above").alias("repeated"),
                                       F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    marked = blocks.join(own, "conv_id", "left").withColumns({
        "repeated": F.coalesce("repeated", "size"), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = stored(_prefixes(marked, conv_id="min(conv_id)", n_convs="count(*)", n_leaves="sum(leaf)",
                             repeated="sum(repeated)", repeated_by_first="min_by(repeated, conv_id)"))
    saved = F.col("repeated") - F.col("repeated_by_first") - (F.col("n_convs") - 1) * F.col("size_above")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(above, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", saved.alias("saved_tokens"))
    return Trie(nodes, blocks.where("above.depth = 0").select(F.col("end").alias("node"), "conv_id"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    for batch in batches:
        done = []
        keys = list(zip(*(pc.struct_field(batch.column(0), half).to_pylist() for half in "ab")))
        ids = pc.cast(batch.column(1), pa.string()).to_pylist()
        start = 0
        for end in range(1, len(keys) + 1):
            if end < len(keys) and keys[end] == keys[start]:
                continue
            text = ",".join(ids[start:end]).encode()
            if keys[start] == node:
                state.update(b"," + text)
            else:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = keys[start], hashlib.sha256(text)
            start = end
        yield _digests(done)
    if node is not None:
        yield _digests([(*node, state.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    node = pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return pa.RecordBatch.from_arrays([node, pa.array(digest, pa.string())], ["node", "sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node, sha256) for every node in which conversations end: the SHA-256 of their ids,
    ascending and joined by commas.  The ids are hashed as they are read in order, so a node
    where very many conversations end needs no more memory than others."""
    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest, "node struct<a: long, b: long>, sha256 string"))
