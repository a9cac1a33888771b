"""Approximate nearest neighbours by random projections kept in kd-trees.

Every vector is projected on a few random normal directions.  A projected distance,
squared and divided by the squared true distance, then follows the chi-square
distribution, whatever the data.  So a query takes the nearest projected neighbours
first, compares their whole vectors, and stops where a vector nearer than its worst
result would hardly ever be projected so far away.

The kd-tree's upper levels are fitted on a bounded sample and deal the vectors out to
blocks of bounded size.  A query searches its own block first; the distance reached there
rules out other blocks, and the remaining ones are searched in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpistar.llm.components import stored

#: Random directions.  An even number has a closed formula for the chi-square distribution.
DIRECTIONS = 10
#: The chance to find a vector that belongs to the result.
CERTAINTY = 0.95
#: Vectors in a leaf of a block's tree, which are compared at once, and in a block; queries in a task.
LEAF_ROWS, BLOCK_ROWS, QUERY_ROWS = 256, 16_384, 8_192
#: Vectors on which the upper levels are fitted, and cells they have at most.
SAMPLE_ROWS, MAX_CELLS = 20_000, 256
#: Rounding that two ways of computing one product may differ by, relative to the vectors' lengths.
_ROUNDING = 1e-9


def chi_square_bound(certainty: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with this probability."""
    low, high = 0.0, 1000.0 * freedom
    for _ in range(100):
        x = (low + high) / 2
        above = sum(math.exp(-x / 2 + k * math.log(x / 2) - math.lgamma(k + 1)) for k in range(freedom // 2))
        low, high = (x, high) if 1 - above < certainty else (low, x)
    return high


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _project(vectors: np.ndarray, longest: float, seed: int, queries: bool = False) -> np.ndarray:
    """Where vectors lie on the random directions.  One more coordinate gives all vectors but the
    queries the same length, so that the nearest one has the largest inner product."""
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    missing = np.sqrt(np.maximum(longest ** 2 - (vectors * vectors).sum(1), 0)) * (not queries)
    return vectors @ directions[:-1] + missing[:, None] * directions[-1]


def _split(points: np.ndarray, rows: np.ndarray, size: float) -> list:
    """A kd-tree: a list of rows, or [axis, middle, lower part, upper part] while they are more than ``size``."""
    if len(rows) <= size:
        return [rows]
    axis = int(np.ptp(points[rows], 0).argmax())
    order = rows[np.argsort(points[rows, axis], kind="stable")]
    half = len(order) // 2
    return [axis, float(points[order[half], axis]), _split(points, order[:half], size), _split(points, order[half:], size)]


def _leaves(tree: list) -> list[np.ndarray]:
    return tree if len(tree) == 1 else _leaves(tree[2]) + _leaves(tree[3])


def _cells(tree: list, low: np.ndarray, high: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The box that each leaf of the upper levels covers."""
    if len(tree) == 1:
        return [(low, high)]
    axis, middle = tree[:2]
    below, above = high.copy(), low.copy()
    below[axis] = above[axis] = middle
    return _cells(tree[2], low, below) + _cells(tree[3], above, high)


def _cell_of(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first cell whose box holds each point."""
    cell = np.full(len(points), -1)
    for k in range(len(low)):
        rows = np.flatnonzero(cell < 0)
        cell[rows[((points[rows] >= low[k]) & (points[rows] <= high[k])).all(1)]] = k
    return cell


def _box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance of every point to every box."""
    out = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        out += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
    return out


def _reach(vectors: np.ndarray, worst: np.ndarray, longest: float, bound: float) -> np.ndarray:
    """The squared projected distance beyond which a query's search ends, from its worst result's score."""
    distance = (vectors * vectors).sum(1) + longest ** 2 - 2 * worst
    return bound * np.maximum(distance, 0) + _ROUNDING * longest ** 2


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, worst: np.ndarray,
            k: int, longest: float, bound: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to ``k`` best vectors of one block for each query, none below its ``worst`` score so far:
    the row of the query, the row of the vector and their inner product."""
    points, at = _project(vectors, longest, seed), _project(queries, longest, seed, queries=True)
    leaves = _leaves(_split(points, np.arange(len(ids)), LEAF_ROWS))
    low, high = (np.stack([f(points[rows], 0) for rows in leaves]) for f in (np.min, np.max))
    away = _box_distance(at, low, high)
    order = np.argsort(away, 1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    worst = worst.copy()
    slack = _ROUNDING * longest * np.sqrt((queries * queries).sum(1))
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        on = away[active, leaf] <= _reach(queries[active], worst[active], longest, bound)
        active, leaf = active[on], leaf[on]
        by_leaf = np.argsort(leaf, kind="stable")
        for part in np.split(active[by_leaf], np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            if not len(part):
                continue
            rows = leaves[order[part[0], turn]]
            rough = queries[part] @ vectors[rows].T
            q, r = np.nonzero((rough >= (worst[part] - slack[part])[:, None]) & (ids[rows] != query_ids[part][:, None]))
            if not len(q):
                continue
            # Summed row by row, equal vectors have equal products in every block, so that ties are ties.
            exact = np.full(rough.shape, -np.inf)
            for cut in range(0, len(q), 65_536):
                some = slice(cut, cut + 65_536)
                exact[q[some], r[some]] = (queries[part[q[some]]] * vectors[rows[r[some]]]).sum(1)
            touched = np.unique(q)
            own = part[touched]
            all_scores = np.concatenate([scores[own], exact[touched]], 1)
            all_rows = np.concatenate([found[own], np.broadcast_to(rows, (len(own), len(rows)))], 1)
            best = np.lexsort((ids[all_rows], -all_scores), axis=1)[:, :k]
            scores[own] = np.take_along_axis(all_scores, best, 1)
            found[own] = np.take_along_axis(all_rows, best, 1)
            worst[own] = np.maximum(worst[own], scores[own, -1])
    q, place = np.nonzero(scores > -np.inf)
    return q, found[q, place], scores[q, place]


def _search_task(k: int, longest: float, bound: float, seed: int):
    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors, worst = table.column("id").to_numpy(), _matrix(table.column("vector")), table.column("worst").to_numpy()
        there = np.flatnonzero(~asks)
        asking = np.flatnonzero(asks)
        if not len(there) or not len(asking):
            return pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
        q, r, score = _search(ids[there], vectors[there], ids[asking], vectors[asking], worst[asking], k, longest, bound, seed)
        return pa.table({"query_id": ids[asking][q], "id": ids[there][r], "score": score})
    return search


def _with_cells(longest: float, seed: int, low: np.ndarray, high: np.ndarray):
    """Adds to each vector the cell it lies in."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = _cell_of(_project(_matrix(batch.column(1)), longest, seed), low, high)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["id", "vector", "asks", "cell"])
    return cells


def _cells_in_reach(longest: float, seed: int, bound: float, low: np.ndarray, high: np.ndarray):
    """Adds to each query the cells that its search hasn't ruled out."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(1))
                near = _box_distance(_project(vectors, longest, seed, queries=True), low, high) <= _reach(
                    vectors, batch.column(2).to_numpy(), longest, bound)[:, None]
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(near.sum(1))]).astype(np.int32),
                                                 pa.array(np.nonzero(near)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])
    return cells


def _nearest_of_length(rows: DataFrame, length: int, total: int, longest: float, k: int, certainty: float, seed: int,
                       block_rows: int, query_rows: int) -> DataFrame:
    bound = chi_square_bound(certainty, DIRECTIONS)
    rows = rows.where(F.size("vector") == length)
    sample = rows.select("vector").sample(min(1.0, 1.1 * SAMPLE_ROWS / total), seed).limit(SAMPLE_ROWS).toArrow()
    cells = min(MAX_CELLS, math.ceil(total / block_rows))
    known = _project(_matrix(sample.column(0)), longest, seed) if len(sample) else np.zeros((0, DIRECTIONS))
    tree = _split(known, np.arange(len(known)), max(1, len(known) / cells))
    low, high = map(np.stack, zip(*_cells(tree, np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))))

    placed = rows.mapInArrow(_with_cells(longest, seed, low, high), "id long, vector array<double>, asks boolean, cell int")
    placed = stored(placed)
    counts = placed.groupBy("cell").agg(F.count("*").alias("n"), F.count(F.when(F.col("asks"), 1)).alias("asking")).collect()
    # A cell with more vectors than a block takes, for instance copies, has several blocks.
    blocks = {row.cell: math.ceil(row.n / block_rows) for row in counts}
    parts = max(1, math.ceil(sum(row.asking for row in counts) / query_rows))
    n_blocks = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
    task = ["cell", "block", "part"]
    search = _search_task(k, longest, bound, seed)
    result = "query_id long, id long, score double"

    none_yet = F.lit(float("-inf")).alias("worst")
    asked = placed.where("asks")
    home = stored(placed.select("id", "vector", F.lit(False).alias("asks"), none_yet, "cell", "block", F.lit(0).alias("part"))
                  .unionByName(asked.select("id", "vector", "asks", none_yet, "cell", "block", F.lit(0).alias("part")))
                  .groupBy(*task).applyInArrow(search, result))
    reached = home.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("score"))
    waiting = asked.join(reached, "id", "left").select(
        "id", "vector", F.when(F.col("n") >= k, F.col("score")).otherwise(float("-inf")).alias("worst"), F.struct("cell", "block").alias("home"))
    waiting = waiting.mapInArrow(_cells_in_reach(longest, seed, bound, low, high),
                                 "id long, vector array<double>, worst double, home struct<cell: int, block: int>, cells array<int>")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    sent = (waiting.withColumn("cell", F.explode("cells")).where(n_blocks.isNotNull())
            .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .where(F.struct("cell", "block") != F.col("home"))
            .select("id", "vector", F.lit(True).alias("asks"), "worst", "cell", F.col("block").cast("int").alias("block"), part))
    there = placed.select("id", "vector", F.lit(False).alias("asks"), none_yet, "cell", "block",
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return home.unionByName(sent.unionByName(there).groupBy(*task).applyInArrow(search, result))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
                       certainty: float = CERTAINTY, seed: int = 1, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``queries`` holds.

    Returns query_id, rank (from 1), the found row's id under its own name, and score, the inner
    product in double precision.  Ties go to the smaller id.  A query isn't compared with its own
    id, and has fewer results if there are fewer other vectors.  Each true neighbour is found with
    a chance of at least about ``certainty``.  Vectors that are null, empty, zero or hold a null or
    non-finite number take no part, nor do rows without an id; vectors of different lengths aren't
    compared.  Rows that share an id are ranked side by side.  Other columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    found = rows.select(F.lit(0).cast("long").alias("query_id"), "id", F.lit(0.0).alias("score")).where("false")
    for length, total, longest in rows.groupBy(F.size("vector")).agg(F.count("*"), F.max(norm)).collect():  # one row per vector length
        found = found.unionByName(_nearest_of_length(rows, length, total, longest, k, certainty, seed, block_rows, query_rows))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
