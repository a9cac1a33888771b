"""Packing documents into fixed training sequences with little padding.

Every document is cut into full sequences and a rest.  How many rests there are
of each length is all that the plan needs: a linear program over patterns (which
lengths share a sequence) with new patterns priced by a knapsack, the column
generation known from cutting stock.  The patterns say which ranks of each length
go where, so Spark places the pieces with two joins and never gathers them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.llm import words as W
from kpistar.llm.components import stored
from kpistar.llm.tokens import VocabularyFile

END_ID = 1
#: Lengths are planned in steps of this many tokens, so a piece wastes half a step on average.
STEP = 8
#: The linear program ends when it is within this share of its lower bound.
GAP = 1e-3
MAX_ROUNDS = 3000
#: Pieces of one length that are ranked in one task, about.
RANKED_ROWS = 100_000


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """By Gauss-Jordan steps.  The planner runs in the process that drives Spark,
    where a linear-algebra library's own threads are best left alone."""
    n = len(matrix)
    both = np.concatenate([matrix, np.eye(n)], axis=1)
    for i in range(n):
        top = i + int(np.abs(both[i:, i]).argmax())
        both[[i, top]] = both[[top, i]]
        both[i] /= both[i, i]
        factor = both[:, i].copy()
        factor[i] = 0
        both -= factor[:, None] * both[i]
    return both[:, n:]


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrix * vector).sum(1)


def _knapsack(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The most valuable pattern: how many pieces of each size (ascending) fit in ``room``."""
    best, chosen = np.zeros(room + 1), [-1] * (room + 1)
    for space, n in enumerate(np.searchsorted(sizes, np.arange(room + 1), side="right").tolist()):
        if n:
            total = values[:n] + best[space - sizes[:n]]
            top = int(total.argmax())
            best[space] = best[space - 1]
            if total[top] > best[space]:
                best[space], chosen[space] = total[top], top
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if chosen[space] < 0:
            space -= 1
        else:
            pattern[chosen[space]] += 1
            space -= int(sizes[chosen[space]])
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold exactly the pieces
    asked for: demand[i] of size sizes[i] (ascending, at most ``room``)."""
    if not len(sizes):
        return []
    # Slightly uneven demands keep the simplex steps from standing still.
    asked = demand + np.random.default_rng(5).uniform(0.001, 0.01, len(sizes)) * (1 + demand / 100)
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / (room // sizes))
    used, bound, trusted = _times(inverse, asked), 0.0, np.zeros(len(sizes))
    for step in range(1, MAX_ROUNDS):
        price = inverse.sum(0)
        # Prices jump about; the middle between them and the best ones so far settles sooner.
        for tried in ((price + trusted) / 2, price):
            pattern = _knapsack(tried, sizes, room)
            if tried @ asked / (tried @ pattern) > bound:
                bound, trusted = tried @ asked / (tried @ pattern), tried / (tried @ pattern)
            if price @ pattern > 1 + 1e-7:
                break
        if used.sum() <= bound * (1 + GAP) or price @ pattern <= 1 + 1e-7:
            break
        change = _times(inverse, pattern)
        ratio = np.where(change > 1e-7, used / np.where(change > 1e-7, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        if step % 300:
            pivot = inverse[out] / change[out]
            inverse -= change[:, None] * pivot
            inverse[out] = pivot
        else:  # rounding errors add up
            inverse = _inverse(patterns)
        used = np.maximum(_times(inverse, asked), 0)
    left, plan = demand.astype(np.int64).copy(), []

    def use(pattern: np.ndarray, times: int) -> None:
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((pattern, times))
            left[:] -= pattern * times

    for i in np.argsort(-used):
        use(patterns[:, i].round().astype(np.int64), int(used[i] + 1e-6))
    while left.any():  # what rounding down left over: the largest first, as many as fit
        pattern, space = np.zeros(len(sizes), np.int64), room
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        use(pattern, int(left.max()))
    return plan


def _pieces(vocabulary: VocabularyFile, size: int, keep_tokens: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = vocabulary.load()
        for batch in batches:
            done = 0
            for run in W.runs(batch.column(1)):
                ids, bounds = voc.encode(run)
                rows, tokens = [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], END_ID).astype("<u4")
                    for start in range(0, len(own), size):
                        piece = own[start:start + size]
                        rows.append((done + i, start, len(piece), zlib.crc32(piece), len(own)))
                        if keep_tokens:
                            tokens.append(piece.astype(np.int32))
                done += len(bounds) - 1
                of, start, length, crc, total = (pa.array(x, pa.int64()) for x in zip(*rows))
                columns = {"doc_id": batch.column(0).take(of), "start": start, "length": length, "ids_crc32": crc, "doc_tokens": total}
                if keep_tokens:
                    columns["tokens"] = pa.array(tokens, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
    return pieces


def pack(documents: DataFrame, vocabulary: VocabularyFile, id_column: str = "doc_id", text_column: str = "text",
         size: int = 2048, keep_tokens: bool = False) -> DataFrame:
    """One row per piece of a document: its place in the document (start, length),
    the checksum of its ids, the document's tokens with the closing id, and its
    place in the packed sequences (sequence_id, offset).  ``keep_tokens`` adds the
    ids themselves.

    A null or empty text is the closing id alone.  Rows with equal or null ids are
    documents of their own; other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * keep_tokens
    pieces = stored(texts.mapInArrow(_pieces(vocabulary, size, keep_tokens), schema))
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / STEP))

    histogram = sorted(tuple(r) for r in pieces.groupBy("size").count().collect())  # size / STEP rows at most
    plan = plan_patterns(np.array([s for s, _ in histogram], np.int64), np.array([n for _, n in histogram], np.int64), size // STEP)
    places, sequence, given = [], 0, dict.fromkeys([s for s, _ in histogram], 0)
    for pattern, times in plan:
        for (s, _), each in zip(histogram, pattern.tolist()):
            if each:
                places.append((s, given[s], given[s] + each * times, each, sequence))
                given[s] += each * times
        sequence += times
    spark = documents.sparkSession
    places = F.broadcast(spark.createDataFrame(places, "size long, first long, past long, each long, sequence long"))

    # A length may be very common, so its pieces are ranked in parts.
    parts = max(1, sum(n for _, n in histogram) // RANKED_ROWS)
    order = ["doc_id", "start", "ids_crc32", "length", "doc_tokens"]
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
              .select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy("size", "part").orderBy(*order)) - 1
    ranked = pieces.withColumn("rank", rank).join(counts, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = (ranked.join(places, "size").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
              .withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), *["tokens"] * keep_tokens)
