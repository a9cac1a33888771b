"""Removing lines that repeat or nearly repeat an earlier one.

Equal lines are found by their hashes, lines too short for a shingle by that of
their words.  Near matches are an exact set-similarity
join over the lines' word shingles: shingles are ordered by rarity, two similar
lines must then share one among their first few, and length and position rule out
most that do.  The rest are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpistar.llm import words as W
from kpistar.llm.components import broadcast_if_small, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Counters of shingles by hash: all of the order of rarity that is sent to the tasks (a byte each).
COUNTERS = 1 << 18
#: Earlier lines that a line is compared with at first, per shared shingle; only a line that none of them matches is compared with the others.
FIRST_PARTNERS = 4


def _lines(run: W.Run) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines with a word: text, position in it and hash.  Then the indices among
    them of those with a shingle, where their shingles begin among all, and the
    hashes of the shingles."""
    breaks = np.flatnonzero(run.data == 10)
    starts = np.union1d(run.bounds[:-1], breaks + 1)
    starts = starts[starts < len(run.data)]
    ends = np.append(starts[1:], len(run.data))[:len(starts)]
    ends = ends - (run.data[ends - 1] == 10)
    text = np.searchsorted(run.bounds, starts, side="right") - 1
    position = np.searchsorted(breaks, starts) - np.searchsorted(breaks, run.bounds[text])
    words = W.find_words(run)
    of_line = words._replace(texts=np.searchsorted(starts, words.starts, side="right") - 1)
    hashes = W.hash_spans(run, words.starts, words.ends)
    lines, first_word, n_words = np.unique(of_line.texts, return_index=True, return_counts=True)
    line = W.hash_spans(run, starts[lines], ends[lines])
    short = n_words < SHINGLE_WORDS
    line[short] = _word_sequences(hashes, first_word[short], n_words[short])
    first, values = W.windows(of_line, hashes, SHINGLE_WORDS)
    begin = np.unique(of_line.texts[first], return_index=True)[1]
    return text[lines], position[lines], line.view(np.int64), np.flatnonzero(~short), np.append(begin, len(values)), values


def _word_sequences(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each run of fewer than SHINGLE_WORDS words, whatever white space is between them."""
    total = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        more = counts > k
        total[more] = total[more] * W._BASE + hashes[first[more] + k]
    return W.mix(total)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for run in W.runs(batch.column(1)):
            text, position, line, *_ = _lines(run)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + done)), pa.array(position.astype(np.int32)), pa.array(line)],
                                             ["id", "position", "line"])
            done += len(run.bounds) - 1


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for run in W.runs(batch.column(1)):
            counts += np.bincount((_lines(run)[-1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def _rarity(texts: DataFrame) -> bytes:
    """One byte per counter, 8 for a counter of average height and 255 at most."""
    rows = texts.mapInArrow(_count_shingles, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # COUNTERS rows at most
    counts = np.zeros(COUNTERS)
    counts[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return np.minimum(255, 8 * counts / max(1, counts.mean())).astype(np.uint8).tobytes()


def _prefixes(rarity, similarity: float):
    """The rarest shingles of each line, as many as make sure that two similar lines have one in common."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.frombuffer(rarity.value, np.uint8)
        for batch in batches:
            for run in W.runs(batch.column(1)):
                _, _, line, long, begin, values = _lines(run)
                line = line[long]
                owner = np.repeat(np.arange(len(line)), np.diff(begin))
                # A token is the shingle's rarity before 56 bits of its hash, so tokens sort as the lines' shingles should.
                token = common[(values % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | values >> np.uint64(8)
                order = np.lexsort((token, owner))
                owner, token = owner[order], token[order]
                new = np.append(True, (owner[1:] != owner[:-1]) | (token[1:] != token[:-1]))[:len(owner)]
                owner, token = owner[new], token[new]
                size = np.bincount(owner, minlength=len(line))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
                used = place < (size - np.ceil(size * similarity - 1e-9) + 1)[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[used].view(np.int64)), pa.array(line[owner[used]]), pa.array(size[owner[used]].astype(np.int32)),
                     pa.array(place[used].astype(np.int32))], ["token", "line", "size", "place"])
    return prefixes


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in W.runs(batch.column(1)):
            _, _, line, long, begin, values = _lines(run)
            yield pa.RecordBatch.from_arrays([pa.array(line[long]), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))],
                                             ["line", "shingles"])


def _near_matches(documents: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """The distinct lines, by hash, that an earlier one is similar to."""
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(documents))
    tokens = documents.mapInArrow(_prefixes(rarity, similarity), "token long, line long, size int, place int")
    shared = stored(tokens.groupBy("token").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("token"))
    postings = (tokens.join(broadcast_if_small(shared, 2_000_000), "token").groupBy("token", "line")
                .agg(F.first("size").alias("size"), F.first("place").alias("place")))
    postings = postings.join(firsts, "line").withColumn("rank", F.row_number().over(Window.partitionBy("token").orderBy("first")))
    postings = stored(postings.select("token", "line", "size", "place", "rank"))
    earlier = postings.toDF("token", "other", "other_size", "other_place", "other_rank")

    def matches(later: DataFrame, partners: Column) -> DataFrame:
        needed = F.ceil((F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-9)
        within = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= needed
        pairs = stored(later.join(earlier.where(partners), "token").where((F.col("other_rank") < F.col("rank")) & within)
                       .select("line", "other").distinct())
        wanted = pairs.select("line").union(pairs.select("other")).distinct()
        holders = firsts.join(wanted, "line").select("first.id").distinct()
        sets = (documents.join(broadcast_if_small(holders), "id", "left_semi").mapInArrow(_sets, "line long, shingles array<long>")
                .join(broadcast_if_small(wanted), "line", "left_semi").dropDuplicates(["line"]))
        sets = stored(sets.withColumn("shingles", F.array_distinct("shingles")))
        common = F.size(F.array_intersect("shingles", "other_shingles"))
        alike = common >= similarity * (F.size("shingles") + F.size("other_shingles") - common) - 1e-9
        return pairs.join(sets, "line").join(sets.toDF("other", "other_shingles"), "other").where(alike).select("line").distinct()

    found = stored(matches(postings, F.col("other_rank") <= FIRST_PARTNERS))
    left = postings.where(F.col("rank") > FIRST_PARTNERS + 1).join(found, "line", "left_anti")
    return found.unionByName(matches(left, F.col("other_rank") > FIRST_PARTNERS))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """All rows and columns of ``documents`` with the text rid of every line that
    matches an earlier one, and n_removed, the number of lines taken out.

    Earlier means a smaller id, or further up in the same text.  Lines match if they
    are equal or share at least ``similarity`` of their five-word shingles; lines of
    fewer than five words match if their words are the same.  Blank lines stay.  A text of which
    nothing is left becomes empty; null stays null.  Rows without an id stay as they
    are; rows that share an id lose the same lines.  An existing n_removed is replaced.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    places = stored(texts.mapInArrow(_places, "id long, position int, line long"))
    firsts = stored(places.groupBy("line").agg(F.min(F.struct("id", "position")).alias("first"), F.count("*").alias("copies")))
    near = _near_matches(texts, firsts.select("line", "first"), similarity).withColumn("near", F.lit(True))
    doubtful = firsts.join(near, "line", "left").where("copies > 1 or near")
    removed = (places.join(doubtful, "line").where(F.col("near").isNotNull() | (F.struct("id", "position") != F.col("first")))
               .groupBy("id").agg(F.collect_set("position").alias("__removed")).withColumnRenamed("id", "__id"))
    rows = documents.drop("n_removed").join(broadcast_if_small(removed, 50_000), F.col(id_column).cast("long") == F.col("__id"), "left")
    kept = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    return rows.withColumns({text_column: text, "n_removed": F.coalesce(F.size("__removed"), F.lit(0))}).drop("__id", "__removed")
