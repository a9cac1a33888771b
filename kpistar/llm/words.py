"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Those never occur inside a longer UTF-8 character, so working on bytes gives
the same words as working on characters.  Hashes are 64-bit polynomials over
randomly mapped bytes, taken from running sums, so hashing a span costs the
same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds memory; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Run(NamedTuple):
    """The bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Start and end byte of each word and the index of its text, in order."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def runs(texts: pa.Array) -> Iterator[Run]:
    """Cut an Arrow string array into runs of texts; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Run(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def lower(run: Run) -> Run:
    """The run with A-Z lower-cased."""
    return Run(_LOWER[run.data], run.bounds)


def per_text(run: Run, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[run.bounds[1:]] - total[run.bounds[:-1]]


def find_words(run: Run) -> Words:
    """All words of the run."""
    inside = ~_BLANK[run.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[run.bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(run.bounds, starts, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def hash_spans(run: Run, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    up, down = _powers_to(len(run.data) + 1)
    sums = np.zeros(len(run.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[run.data] * up[:len(run.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words of one text: its first word's index and its hash."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.texts[:n] == words.texts[size - 1:])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return first, mix(total[first])
