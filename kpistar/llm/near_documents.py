"""Near-duplicate documents by compressed min-hash sketches.

Each document becomes the set of its word shingles.  A sketch keeps, for each
of 128 buckets of hash values, the smallest one as its count of leading zeros
and ten bits of what follows (a HyperMinHash register, two bytes).  Documents
that agree on a band of registers are candidates; within a band's bucket the
sketches give a Jaccard estimate, corrected for registers that agree by chance,
which drops the hopeless ones.  What is left is compared on the full shingle
sets, so every reported link is exact.

Groups of copies can be very large.  Documents with equal sets are compared
once.  Inside a group a search from one document only looks at those not
reached yet, so a tight group costs about one comparison per document rather
than one per pair, and only a spanning star of links leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpistar.llm import words as W
from kpistar.llm.components import broadcast_if_small, connected_components, stored

BUCKETS = 128
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = BUCKETS // BAND_ROWS

#: Sketches compared together in one task, at most; a larger band bucket is taken as a whole.
BUCKET_LIMIT = 4096
#: Set elements looked at when a group is compared in one task, at most.
WORK_LIMIT = 4_000_000_000
#: Documents of an oversized group that stand in each of its parts and so tie the parts together.
HUBS = 16

_SHIFT = np.uint64(64 - 7)
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << _SHIFT
_PROBES = np.stack([np.random.default_rng(k).permutation(BUCKETS) for k in range(64)])
_BAND_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A-Z count as a-z.  A text of fewer words has its whole word sequence as its
    only shingle; one without words has none.
    """
    for run in W.runs(texts):
        run = W.lower(run)
        words = W.find_words(run)
        hashes = W.hash_spans(run, words.starts, words.ends)
        first, values = W.windows(words, hashes, size)
        n = len(run.bounds) - 1
        cuts = np.searchsorted(words.texts[first], np.arange(n + 1))
        word_cuts = np.searchsorted(words.texts, np.arange(n + 1))
        for i in range(n):
            if cuts[i] < cuts[i + 1]:
                found = np.sort(values[cuts[i]:cuts[i + 1]])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif word_cuts[i] < word_cuts[i + 1]:
                whole = W.mix(hashes[word_cuts[i]:word_cuts[i + 1]])
                yield W.mix(np.array([sum(int(x) * (2 * k + 1) for k, x in enumerate(whole)) & (1 << 64) - 1], np.uint64))
            else:
                yield values[:0]


def registers(values: np.ndarray) -> np.ndarray:
    """The compressed registers of a sorted hash set; 0 stands for an empty bucket."""
    at = np.minimum(np.searchsorted(values, _STARTS), len(values) - 1)
    least = values[at]
    filled = (least >> _SHIFT == np.arange(BUCKETS, dtype=np.uint64)) & (least >= _STARTS)
    tail = (least << np.uint64(7)) >> np.uint64(12)  # 52 bits, exact as a float
    mantissa, exponent = np.frexp(tail.astype(np.float64))
    packed = (52 - exponent) * (1 << MANTISSA_BITS) + (mantissa * (2 << MANTISSA_BITS)).astype(np.int64) % (1 << MANTISSA_BITS)
    return np.where(filled, packed + 1, 0).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key per band of registers.  An empty register borrows the first filled
    one in a fixed random order, the same for every document."""
    dense = sketches.astype(np.uint64)
    for probe in _PROBES:
        if dense.all():
            break
        dense = np.where(dense == 0, sketches[:, probe], dense)
    rows = dense[:, :BANDS * BAND_ROWS].reshape(len(dense), BANDS, BAND_ROWS)
    return W.mix(W.mix((rows * _BAND_FACTORS).sum(2, dtype=np.uint64)) + np.arange(BANDS, dtype=np.uint64))


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against many, less the agreement that two
    unrelated registers reach by chance."""
    used = ((one != 0) | (others != 0)).sum(1)
    agree = ((one == others) & (one != 0)).sum(1) / np.maximum(used, 1)
    # Two unrelated registers agree if their zero counts do (1/3) and then their mantissas.
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return np.maximum(0, (agree - chance) / (1 - chance))


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, sketches = [], [], []
            for values in shingle_sets(batch.column(1), size):
                counts.append(len(values))
                prints.append((values.sum(dtype=np.uint64), W.mix(values ^ W._BASE).sum(dtype=np.uint64)))
                sketches.append(registers(values) if len(values) else np.zeros(BUCKETS, np.uint16))
            if not counts:
                continue
            table, marks = np.stack(sketches), np.array(prints, np.uint64).view(np.int64)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * BANDS),
                                            pa.array(band_keys(table).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.array([row.tobytes() for row in table], pa.binary()), keys],
                ["id", "n_shingles", "print1", "print2", "sketch", "bands"])
    return sketch


def _reach(n: int, links) -> np.ndarray:
    """The lowest member reachable from each of ``n`` members.  links(i, rest)
    tells which of the members ``rest`` are linked with i; each member asks once,
    and only about those not reached yet."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and len(rest):
            hit = links(queue.pop(), rest)
            root[rest[hit]] = start
            queue.extend(rest[hit])
            rest = rest[~hit]
    return root


def _similar_sketches(floor: float):
    """Edges between the documents of each band bucket whose estimate reaches ``floor``."""
    def edges(table: pa.Table) -> pa.Table:
        keys, part, ids = (table.column(c).to_numpy() for c in ("band", "part", "id"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
        order = np.lexsort((ids, part, keys))
        keys, part, ids, sketches = keys[order], part[order], ids[order], sketches[order]
        cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (part[1:] != part[:-1]), [True]]))
        low = ids.copy()
        sizes = np.diff(cuts)
        twos = cuts[:-1][sizes == 2]
        if len(twos):
            close = np.array([estimate(sketches[i], sketches[i + 1:i + 2])[0] >= floor for i in twos])
            low[twos[close] + 1] = ids[twos[close]]
        for a, b in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2]):
            own = sketches[a:b]
            low[a:b] = ids[a:b][_reach(b - a, lambda i, rest: estimate(own[i], own[rest]) >= floor)]
        moved = low != ids
        return pa.table({"a": ids[moved], "b": low[moved]})
    return edges


def _sets_of(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [values.tobytes() for values in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])
    return sets


def _linked_sets(percent: int):
    """Edges between the documents of each group whose full sets are similar enough."""
    def edges(table: pa.Table) -> pa.Table:
        ids, groups = table.column("id").to_numpy(), table.column("part").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        order = np.lexsort((ids, groups))
        cuts = np.flatnonzero(np.concatenate([[True], groups[order][1:] != groups[order][:-1], [True]]))
        a, b = [], []
        for first, last in zip(cuts[:-1], cuts[1:]):
            own = order[first:last]
            root = _exact_components([sets[i] for i in own], percent)
            moved = root != np.arange(len(own))
            a.append(ids[own][moved])
            b.append(ids[own][root[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return edges


def _exact_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner, starts = np.repeat(np.arange(len(sets)), sizes), np.concatenate([[0], np.cumsum(sizes)])
    own_codes, marked = codes, np.zeros(codes.max() + 1, bool)
    left = [codes, owner]

    def links(i: int, rest: np.ndarray) -> np.ndarray:
        waiting = np.zeros(len(sets), bool)
        waiting[rest] = True
        if 2 * sizes[rest].sum() < len(left[0]):
            keep = waiting[left[1]]
            left[:] = left[0][keep], left[1][keep]
        mine = own_codes[starts[i]:starts[i + 1]]
        marked[mine] = True
        shared = np.bincount(left[1][marked[left[0]]], minlength=len(sets))[rest]
        marked[mine] = False
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return _reach(len(sets), links)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, similarity_percent: int = 80,
                    bucket_limit: int = BUCKET_LIMIT, work_limit: int = WORK_LIMIT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``similarity_percent``, directly or through others.

    Returns one row per input row: the id, n_shingles (size of its set),
    component_id (smallest id of its group) and kept (whether it is that one).
    Null, empty and blank texts have no shingles and stand alone; a row without
    an id is kept and has no component; rows that share an id are one document
    linked by the texts of all of them; other columns are ignored; an empty table gives an
    empty result.  ``bucket_limit`` and ``work_limit`` bound what one task
    compares and do not change the result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = stored(texts.mapInArrow(
        _sketch(shingle_words), "id long, n_shingles long, print1 long, print2 long, sketch binary, bands array<long>"))
    full = profiles.where("id is not null and n_shingles > 0")
    same = ["n_shingles", "print1", "print2"]
    firsts = full.groupBy(*same).agg(F.min("id").alias("first"))
    copies = (full.select("id", *same).join(firsts, same).where("id != first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    distinct = full.join(firsts.select(*same, F.col("first").alias("id")), ["id", *same], "left_semi")

    coarse = stored(connected_components(_candidates(distinct, bucket_limit, similarity_percent))
                    .join(distinct.groupBy("id").agg(F.max("n_shingles").alias("n")), F.col("node") == F.col("id"))
                    .select("id", F.col("component").alias("part"), "n"))
    sets = texts.join(broadcast_if_small(coarse.select("id")), "id", "left_semi").mapInArrow(
        _sets_of(shingle_words), "id long, shingles binary")
    links = _confirmed(coarse, sets, similarity_percent, work_limit)
    component = connected_components(links.unionByName(copies))
    own = F.coalesce("component", "id")
    return profiles.select("id", "n_shingles").join(component, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), "n_shingles", own.alias("component_id"),
        F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))


def _candidates(distinct: DataFrame, bucket_limit: int, percent: int) -> DataFrame:
    """Edges that connect all documents which may be similar, few per document."""
    bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    members = bands.join(shared, "band")
    large = members.where(F.col("size") > bucket_limit).select(F.col("id").alias("a"), F.col("first").alias("b"))
    # Six standard deviations below the threshold: a true link is lost here far less often than by sharing no band.
    share = percent / 100
    floor = share - 6 * math.sqrt(share * (1 - share) / BUCKETS)
    # Tasks of about as many rows, however many buckets there are.
    groups = max(1, distinct.count() // 4000)
    small = (members.where(F.col("size") <= bucket_limit).join(distinct.select("id", "sketch"), "id")
             .select("band", F.lit(0).alias("part"), "id", "sketch", F.pmod(F.xxhash64("band"), F.lit(groups)).alias("task")))
    return small.groupBy("task").applyInArrow(_similar_sketches(floor), "a long, b long").unionByName(large)


def _confirmed(coarse: DataFrame, sets: DataFrame, percent: int, work_limit: int) -> DataFrame:
    """Exact links that connect the same documents as all exact links would."""
    weight = coarse.groupBy("part").agg(F.count("*").alias("members"), F.sum("n").alias("total"))
    sized = stored(coarse.join(weight, "part"))
    fits = F.col("members") * F.col("total") <= work_limit
    total = sized.agg(F.sum("n")).first()[0] or 0
    tasks = max(1, total // 1_000_000)
    verify = _linked_sets(percent)

    def compare(groups: DataFrame) -> DataFrame:
        return (groups.join(sets, "id").groupBy("task").applyInArrow(verify, "a long, b long"))

    task = F.pmod(F.xxhash64("part"), F.lit(tasks)).alias("task")
    links = compare(sized.where(fits).select("id", "part", task))
    large = sized.where(~fits)
    if large.isEmpty():
        return links
    return links.unionByName(_confirmed_in_parts(large, compare, work_limit))


def _confirmed_in_parts(large: DataFrame, compare, work_limit: int) -> DataFrame:
    """The same for groups too large for one task.

    First each group is dealt into parts that all hold a few common members,
    which unites a tight group.  Members that are still outside their group's
    largest component are then compared, in blocks, with every part.
    """
    parts = F.ceil(F.sqrt(F.col("members") * F.col("total") / F.lit(work_limit)) * 2).cast("int")
    dealt = stored(large.withColumn("parts", parts).withColumn("slot", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("id", F.lit(1))))
    hubs = (dealt.withColumn("rank", rank).where(F.col("rank") <= HUBS)
            .select("part", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("slot")))
    rows = dealt.select("part", "id", "slot").unionByName(hubs).distinct()
    first = stored(compare(rows.select("id", F.xxhash64("part", "slot").alias("part"), F.xxhash64("part", "slot").alias("task"))))

    label = connected_components(first)
    labelled = stored(dealt.join(label, F.col("id") == F.col("node"), "left")
                      .select("part", "parts", "slot", "id", F.coalesce("component", "id").alias("label")))
    main = (labelled.groupBy("part", "label").count().groupBy("part")
            .agg(F.max_by("label", "count").alias("main")))
    outside = labelled.join(main, "part").where("label != main")
    blocks = outside.select("part", "parts", F.col("slot").alias("block"), "id")
    taken = blocks.select("part", "parts", "block").distinct()
    slots = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("slot")
    rows = (blocks.select("part", "block", "id", slots)
            .unionByName(labelled.join(taken.select("part", "block"), "part").select("part", "block", "id", "slot")).distinct())
    key = F.xxhash64("part", "block", "slot")
    return first.unionByName(compare(rows.select("id", key.alias("part"), key.alias("task"))))
