"""Byte-level byte-pair encoding of whole texts, vectorised.

A text is first cut into pieces by the vocabulary's split pattern (a word with
the space before it, a number, a run of signs, white space).  Only pieces not
seen before are encoded: they are sorted into buckets by length, each bucket is
a padded matrix of tokens, and in every round each row merges its leftmost pair
of lowest rank, found in a hashed table of pairs.  Rows without a pair left
leave the matrix.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kpistar.llm import words as W

#: What the vectorised cut below follows: the split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose tokens a worker remembers, which takes some 60 MB; then it starts afresh.
MAX_REMEMBERED = 800_000
#: Cells of one padded matrix.
MATRIX_CELLS = 1 << 19
#: A longer piece is merged on its own, all equal pairs of a round at once where that gives the same tokens.
LONG_PIECE = 512

_NONE = np.int32(2**31 - 1)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(1)
def _character_classes() -> np.ndarray:
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            first, last = ord(found[0][0]), ord(found[0][-1])
            classes[first:last + 1] = kind
    classes[0xD800:0xE000] = _OTHER
    return classes


def split_pieces(run: W.Run) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts of the pieces of every text, as the split pattern matches them,
    closed by the run's length; and for each text the index of its first piece, likewise."""
    if not len(run.data):
        return np.zeros(1, np.int64), np.zeros(len(run.bounds), np.int64)
    points = np.frombuffer(run.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((run.data & 0xC0) != 0x80)
    kind = _character_classes()[points]
    n = len(points)
    opens = np.zeros(n + 1, bool)  # a text begins here
    opens[np.searchsorted(at, run.bounds)] = True
    before, after = np.concatenate([[_OTHER], kind[:-1]]), np.concatenate([kind[1:], [_OTHER]])
    begins = opens[:n] | (kind != before)

    led = np.concatenate([[False], (points[:-1] == 32)]) & ~opens[:n]  # a space stands right before
    word = begins & (kind != _SPACE)
    cut = word & ~led
    # The last white space before a word is a piece of its own, or opens the word's if it is a space.
    cut |= (kind == _SPACE) & (begins | ((after != _SPACE) & ~opens[1:]))

    mark = np.flatnonzero((points == 39) & word & ~led & (after == _LETTER) & ~opens[1:])
    if len(mark):
        padded = np.concatenate([points, [0, 0, 0]])
        one, two = padded[mark + 1], padded[mark + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        same = ~opens[np.minimum(mark + 2, n)]
        double = same & np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        size = np.where(single, 2, np.where(double, 3, 0))
        mark, size = mark[size > 0], size[size > 0]
        cut[mark + 1] = False
        rest = mark + size
        rest = rest[rest < n]
        cut[rest] |= kind[rest] == _LETTER
    cut |= opens[:n]
    starts = at[np.flatnonzero(cut)]
    return np.append(starts, len(run.data)), np.searchsorted(starts, run.bounds)


class HashTable:
    """Whole numbers by 64-bit keys other than 0, looked up and added many at a time."""

    def __init__(self, size: int):
        """size: the most keys it will hold; twice as many slots keep searches short."""
        bits = max(4, (2 * size).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, _NONE)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table doesn't hold yet."""
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = np.flatnonzero(self._keys[slots] == 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[slots[placed]], self._values[slots[placed]] = keys[left[placed]], values[left[placed]]
            stay = np.ones(len(left), bool)
            stay[placed] = False
            left, slots = left[stay], (slots[stay] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; a very large number for those not held."""
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._values[slots], _NONE)
        left = np.flatnonzero((found != keys) & (found != 0))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & self._mask
            found = self._keys[slots]
            hit = found == keys[left]
            out[left[hit]] = self._values[slots[hit]]
            on = ~hit & (found != 0)
            left, slots = left[on], slots[on]
        return out


class Vocabulary:
    """Tokens as bytes and the pairs that merge, in order of rank."""

    def __init__(self, tokens: dict[int, bytes], merges: np.ndarray):
        """tokens: bytes by id; merges: rows of (left id, right id, merged id), lowest rank first."""
        self.merged = merges[:, 2].astype(np.int32)
        self._pairs = HashTable(len(merges))
        self._pairs.add(self._pair_keys(merges[:, 0], merges[:, 1]), np.arange(len(merges), dtype=np.int32))
        self._of_byte = np.zeros(256, np.int32)
        sizes = np.zeros(max(tokens) + 2, np.int64)
        for i, token in tokens.items():
            sizes[i + 1] = len(token)
            if len(token) == 1:
                self._of_byte[token[0]] = i
        self._bounds = np.cumsum(sizes)
        self._bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known, self._count = HashTable(MAX_REMEMBERED), 0
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.int64) + 1) << 32 | (right.astype(np.int64) + 1)).astype(np.uint64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; a very large number where they don't merge."""
        return self._pairs.get(self._pair_keys(left, right).ravel()).reshape(left.shape)

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """The tokens of each row of a matrix of byte ids; rows are padded with -1."""
        out, row = ids.copy(), np.arange(len(ids))
        ranks = self.ranks(ids[:, :-1], ids[:, 1:])
        while len(row) and ranks.shape[1]:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            live = best < _NONE
            if not live.all():
                out[row[~live], :ids.shape[1]], out[row[~live], ids.shape[1]:] = ids[~live], -1
                row, ids, ranks, at, best = row[live], ids[live], ranks[live], at[live], best[live]
            every = np.arange(len(row))
            ids[every, at] = self.merged[best]
            keep = np.arange(ids.shape[1] - 1) <= at[:, None]
            ids = np.where(keep, ids[:, :-1], ids[:, 1:])
            ranks = np.where(keep[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[ok, side[ok]] = self.ranks(ids[ok, side[ok]], ids[ok, side[ok] + 1])
        out[row, :ids.shape[1]], out[row, ids.shape[1]:] = ids, -1
        return out

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        ranks = self.ranks(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) < _NONE:
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of pairs that overlap, as in aaaa, every other one merges
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            while True:
                merged = ids.copy()
                merged[at] = self.merged[best]
                merged = np.delete(merged, at + 1)
                after = self.ranks(merged[:-1], merged[1:])
                if len(at) == 1 or not (after < best).any():
                    break
                at = at[:1]
            ids, ranks = merged, after
        return ids

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the byte spans of ``data`` and remember their tokens by ``keys``."""
        order = np.argsort(ends - starts, kind="stable")
        keys, starts, sizes = keys[order], starts[order], (ends - starts)[order]
        found, counts, first = [self._ids], [], 0
        while first < len(keys):
            if sizes[first] > LONG_PIECE:
                tokens = self._merge_long(self._of_byte[data[starts[first]:starts[first] + sizes[first]]])
                last, number = first + 1, [len(tokens)]
            else:
                last = int(np.searchsorted(sizes, min(LONG_PIECE, sizes[first] + sizes[first] // 4), side="right"))
                last = min(last, first + max(1, MATRIX_CELLS // int(sizes[last - 1])))
                within = np.arange(sizes[last - 1])
                filled = within < sizes[first:last, None]
                cells = self._of_byte[data[np.minimum(starts[first:last, None] + within, len(data) - 1)]]
                tokens = self._merge_matrix(np.where(filled, cells, np.int32(-1)))
                number = (tokens >= 0).sum(1)
                tokens = tokens[tokens >= 0]
            found.append(tokens)
            counts.append(number)
            first = last
        self._known.add(keys, np.arange(self._count, self._count + len(keys), dtype=np.int32))
        self._count += len(keys)
        self._ids = np.concatenate(found)
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, run: W.Run) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of the run, one after the other, and where each text's begin."""
        starts, texts = split_pieces(run)
        keys = np.maximum(W.hash_spans(run, starts[:-1], starts[1:]), np.uint64(1))
        place = self._known.get(keys)
        new = np.flatnonzero(place == _NONE)
        if len(new):
            fresh, first = np.unique(keys[new], return_index=True)
            if self._count + len(fresh) > MAX_REMEMBERED:
                self._forget()
                new = np.arange(len(keys))
                fresh, first = np.unique(keys, return_index=True)
                self._known = HashTable(max(MAX_REMEMBERED, len(fresh)))
            self._learn(fresh, run.data, starts[:-1][new[first]], starts[1:][new[first]])
            place[new] = self._known.get(keys[new])
        sizes = self._starts[place + 1] - self._starts[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[np.repeat(self._starts[place] - ends[:-1], sizes) + np.arange(ends[-1])], ends[texts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids in one array, and where each id's begin, closed by the length."""
        sizes = self._bounds[ids + 1] - self._bounds[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self._bytes[np.repeat(self._bounds[ids] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _from_ranks(data: bytes) -> Vocabulary:
    """A file of lines "base64 token, rank": two neighbours merge if together they are a token, and its rank is its id."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    merges = [(ids[token[:k]], ids[token[k:]], i) for token, i in sorted(ids.items(), key=lambda x: x[1])
              for k in range(1, len(token)) if token[:k] in ids and token[k:] in ids]
    return Vocabulary({i: token for token, i in ids.items()}, np.array(merges, np.int64).reshape(-1, 3))


def _from_json(data: bytes) -> Vocabulary:
    """A tokenizer file with a vocabulary and an ordered list of merges, in which
    every byte is written as a printable character."""
    model = json.loads(data)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ids = model["vocab"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    tokens = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
              for token, i in ids.items()}
    return Vocabulary(tokens, np.array(merges, np.int64).reshape(-1, 3))


@lru_cache(2)
def load_vocabulary(name: str, data: bytes) -> Vocabulary:
    """The vocabulary in a file's content; the file's name tells its format."""
    return _from_json(data) if name.endswith(".json") else _from_ranks(data)


class VocabularyFile:
    """A vocabulary file, read once where the job starts and sent to the workers,
    which need no path of their own.  Such files have about a megabyte."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self._content = spark.sparkContext.broadcast((os.path.basename(path), file.read()))

    def load(self) -> Vocabulary:
        return load_vocabulary(*self._content.value)


def encode(vocabulary: VocabularyFile, text: Column) -> Column:
    """The token ids of a text column, as an array of integers; strings of special
    tokens are ordinary text.  A null or empty text has no tokens."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        voc, bounds, values = vocabulary.load(), [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for run in W.runs(texts):
            found, starts = voc.encode(run)
            values.append(found)
            bounds.append(bounds[-1][-1] + starts[1:])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(bounds).astype(np.int32)), pa.array(np.concatenate(values)))
    return ids(text)


def decode(vocabulary: VocabularyFile, tokens: Column) -> Column:
    """The bytes that an array of token ids stands for; null for null.  Ids may end
    inside a character, so the result is binary."""
    @F.arrow_udf("binary")
    def data(tokens: pa.Array) -> pa.Array:
        voc, out = vocabulary.load(), []
        for at in range(0, len(tokens), 256):
            part = tokens.slice(at, 256)
            sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found, ends = voc.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = ends[np.concatenate([[0], np.cumsum(sizes)])]
            whole = found.tobytes()
            out += [whole[a:b] if ok else None for a, b, ok in zip(cuts[:-1], cuts[1:], part.is_valid().to_pylist())]
        return pa.array(out, pa.binary())
    return data(tokens)
