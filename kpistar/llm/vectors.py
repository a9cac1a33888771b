"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the middle of a random
projection, and those near the middle go to both sides.  The upper levels are
fitted on a bounded sample and send every vector to its leaves; a leaf's task goes
on splitting until few enough are left to compare with each other.  Links found in
any tree are united into components.  How many links a vector has is then counted
exactly among the members of its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpistar.llm.components import connected_components, stored
from kpistar.llm.near_documents import _reach

TREES = 8
#: Share of a node's vectors that go to both sides.
OVERLAP = 0.15
#: Vectors compared with each other at once, at most.
LEAF_ROWS = 1000
#: Vectors on which the upper levels are fitted.
SAMPLE_ROWS = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which have one length, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _place(vectors: np.ndarray, ids: np.ndarray, seed: int) -> np.ndarray:
    """Where vectors lie on a random direction.  A trace of the id keeps copies apart, so that they too can be split."""
    direction = np.random.default_rng(seed).standard_normal(vectors.shape[1])
    trace = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    return (vectors * direction).sum(1) + (trace >> np.uint64(40)) * 1e-13


def _fit(vectors: np.ndarray, ids: np.ndarray, seed: int, least: int, levels: dict[int, tuple[float, float]], node: int = 1) -> None:
    """Record the bounds of the overlap of every node with more than ``least`` sampled vectors."""
    if len(ids) <= least:
        return
    at = _place(vectors, ids, seed + node)
    low, high = np.quantile(at, [0.5 - OVERLAP / 2, 0.5 + OVERLAP / 2])
    levels[node] = (low, high)
    for child, side in ((2 * node, at <= high), (2 * node + 1, at >= low)):
        _fit(vectors[side], ids[side], seed, least, levels, child)


def _route(forest: list[tuple[int, dict]]):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(2))
            for tree, (seed, levels) in enumerate(forest):
                open_ = [(1, np.arange(len(ids)))]
                while open_:
                    node, rows = open_.pop()
                    if node in levels and len(rows):
                        low, high = levels[node]
                        at = _place(vectors[rows], ids[rows], seed + node)
                        open_ += [(2 * node, rows[at <= high]), (2 * node + 1, rows[at >= low])]
                    elif len(rows):
                        part = batch.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), tree, np.int32)), pa.array(np.full(len(rows), node, np.int64)), *part.columns],
                            ["tree", "leaf", "vec_id", "label", "embedding"])
    return route


def _linked(vectors: np.ndarray, ids: np.ndarray, seed: int, least: float, found: list) -> None:
    if len(ids) > LEAF_ROWS:
        at = _place(vectors, ids, seed)
        low, high = np.quantile(at, [0.5 - OVERLAP / 2, 0.5 + OVERLAP / 2])
        for k, side in enumerate((at <= high, at >= low)):
            _linked(vectors[side], ids[side], seed * 2 + k + 1, least, found)
        return
    root = _reach(len(ids), lambda i, rest: (vectors[rest] * vectors[i]).sum(1) >= least)
    moved = root != np.arange(len(ids))
    found.append((ids[moved], ids[root[moved]]))


def _links_in_leaf(least: float):
    def links(table: pa.Table) -> pa.Table:
        ids, vectors, found = table.column("vec_id").to_numpy(), _matrix(table.column("embedding").combine_chunks()), []
        known, code = np.unique(ids, return_inverse=True)
        if len(known) < len(ids):  # repeated rows can't be told apart, so no split would end
            rows = np.unique(np.column_stack([code, vectors]), axis=0, return_index=True)[1]
            ids, vectors = ids[rows], vectors[rows]
        _linked(vectors, ids, 1000 + 7919 * table.column("tree")[0].as_py(), least, found)
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a, "b": b})
    return links


def _count_links(least: float):
    """Links between the asking and the answering vectors of a block, for those asked to report."""
    def count(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("embedding").combine_chunks())
        groups, asks, core = (table.column(c).to_numpy() for c in ("component_id", "asks", "core"))
        order = np.argsort(groups, kind="stable")
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(groups[order]) != 0, [True]]))
        out = [(ids[:0], ids[:0])]
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            asking, there = own[asks[own]], own[~asks[own]]
            answers = np.zeros(len(there), np.int64)
            for at in range(0, len(asking), 256):
                part = asking[at:at + 256]
                hit = (np.einsum("ik,jk->ij", vectors[part], vectors[there]) >= least) & (ids[part][:, None] != ids[there])
                out.append((ids[part], hit.sum(1)))
                answers += hit.sum(0)
            out.append((ids[there][core[there]], answers[core[there]]))
        return pa.table({"vec_id": np.concatenate([x for x, _ in out]), "n": np.concatenate([n for _, n in out])})
    return count


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label", trees: int = TREES,
                           sample_rows: int = SAMPLE_ROWS, block_rows: int = 4 * LEAF_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest id that links lead to) and kept (whether it is that one).
    Vectors that are null, empty, zero or hold a null or non-finite number, and rows
    without a label or id, are linked with nothing; vectors of different lengths
    aren't compared; rows that share an id count as one vector each but have one component.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.withColumn("label", F.struct("label", F.size("embedding").alias("length")))
    sizes = usable.groupBy("label.length").count().collect()  # one row per vector length
    pieces = []
    for length, total in sizes:
        part = usable.where(F.size("embedding") == length)
        sample = part.select("vec_id", "embedding").sample(min(1.0, 1.1 * sample_rows / total), 1).limit(sample_rows).distinct().toArrow()
        forest = []
        if len(sample):
            ids, known = sample.column(0).to_numpy(), _matrix(sample.column(1).combine_chunks())
            for tree in range(trees):
                levels: dict = {}
                _fit(known, ids, tree << 32, max(32, math.ceil(4 * LEAF_ROWS * len(ids) / total)), levels)
                forest.append((tree << 32, levels))
        else:
            forest = [(0, {})]
        pieces.append(part.withColumn("label", F.xxhash64("label")).mapInArrow(
            _route(forest), "tree int, leaf long, vec_id long, label long, embedding array<double>")
            .groupBy("tree", "leaf", "label").applyInArrow(_links_in_leaf(similarity), "a long, b long"))
    empty = rows.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).where("false")
    links = empty
    for piece in pieces:
        links = links.unionByName(piece)
    component = stored(connected_components(links).withColumnsRenamed({"node": "vec_id", "component": "component_id"}))
    # Rows that share an id share its component, but only those of one label and length are compared.
    members = usable.join(component, "vec_id").select("vec_id", "embedding", F.xxhash64("component_id", "label").alias("component_id"))
    counts = _exact_counts(members, similarity, block_rows)
    own = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id").join(component, "vec_id", "left").join(counts, "vec_id", "left")
            .select(F.col("vec_id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
                    F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept")))


def _exact_counts(members: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """(vec_id, n_links) within components, without ever listing the pairs.

    In a component too large for one block, the vectors within half the linking
    angle of its centre are all linked with each other, so only the others ask
    around, block by block.
    """
    sizes = members.groupBy("component_id").agg(F.count("*").alias("size"))
    members = stored(members.join(sizes, "component_id"))
    large = members.where(F.col("size") > block_rows)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    centre = (large.select("component_id", F.posexplode(F.transform("embedding", lambda x: x / norm)).alias("k", "x"))
              .groupBy("component_id", "k").agg(F.sum("x").alias("x")).groupBy("component_id")
              .agg(F.array_sort(F.collect_list(F.struct("k", "x"))).alias("centre")))
    half = math.cos(math.acos(similarity) / 2) + 1e-9
    dot = F.aggregate(F.zip_with("embedding", "centre", lambda x, c: x * c["x"]), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, c: s + c["x"] * c["x"]))
    near = large.join(centre, "component_id").withColumn("core", F.coalesce(dot / norm / length >= half, F.lit(False))).drop("centre")
    marked = members.where(F.col("size") <= block_rows).withColumn("core", F.lit(False)).unionByName(near)
    marked = marked.withColumn("blocks", F.ceil(F.col("size") / block_rows).cast("int"))
    marked = stored(marked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["component_id", "vec_id", "embedding", "core"]
    asking = marked.where("not core").select(*columns, F.lit(True).alias("asks"), F.col("block").alias("from"), every.alias("to"))
    present = marked.where("not core").select("component_id", F.col("block").alias("from")).distinct()
    there = marked.join(present, "component_id").select(*columns, F.lit(False).alias("asks"), "from", F.col("block").alias("to"))
    total = max(1, marked.count() // block_rows)
    task = F.when(F.col("from") + F.col("to") > 0, F.xxhash64("component_id", "from", "to")).otherwise(F.pmod("component_id", F.lit(total)))
    asked = (asking.unionByName(there).withColumn("task", task).groupBy("task", F.size("embedding"))
             .applyInArrow(_count_links(similarity), "vec_id long, n long"))
    core = marked.where("core")
    mutual = core.join(core.groupBy("component_id").agg((F.count("*") - 1).alias("n")), "component_id").select("vec_id", "n")
    return asked.unionByName(mutual).groupBy("vec_id").agg(F.sum("n").alias("n_links"))
