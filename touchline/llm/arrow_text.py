"""Whole texts as byte arrays inside Arrow tasks.

An Arrow string column already holds its texts as one run of UTF-8 bytes.  The
functions here look at those bytes with NumPy, a few megabytes at a time, so that a
task's memory does not depend on how many rows Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ended(text: Column) -> Column:
    """The text with a space after it, so that words of neighbouring rows never touch."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit(" "))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text (one row at least).

    Yields the rows, the bytes of their texts and the n + 1 bounds of the texts in them.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row), data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            row = end


def runs_of(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of equal non-zero values."""
    edges = np.flatnonzero(np.diff(kinds, prepend=kinds.dtype.type(0), append=kinds.dtype.type(0)))
    starts, ends = edges[:-1], edges[1:]
    real = kinds[starts] != 0 if len(starts) else np.zeros(0, dtype=bool)
    return starts[real], ends[real]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers_of(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class SpanHashes:
    """64-bit hashes of any spans of some bytes, each found from two prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        global _powers, _inverses
        if len(_powers) <= len(data):
            _powers, _inverses = (_powers_of(base, 2 * len(data) + 2) for base in (_BASE, _INVERSE))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _inverses[starts])


def shingle_hashes(words: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive words of one text, and the texts they belong to.

    ``words`` are word hashes and ``owners`` their texts in ascending order.  A text with
    fewer words gives one shingle made of all of them.
    """
    if not len(words):
        return words, owners
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    counts = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, counts)
    kept = place <= np.repeat(np.maximum(counts - width, 0), counts)
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        reach = max(len(words) - k, 0)
        same = owners[k:] == owners[:reach]
        # Texts at the end count missing words like all others, so a text's hash does not depend on its place.
        total *= np.uint64(_BASE)
        total[:reach] += np.where(same, words[k:], np.uint64(0))
    return mixed(total[kept]), owners[kept]
