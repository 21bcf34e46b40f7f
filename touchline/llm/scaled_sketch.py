"""Document fingerprints that keep a fixed fraction of all shingles.

Every shingle of five words has a 32-bit hash; a fingerprint keeps the hashes below a fixed
part of their range.  Documents of very different length thereby stay comparable: what one
contains of the other shows in the same proportion in their fingerprints, and the
fingerprint of several texts together follows from theirs (:func:`merged`).  A text with
fewer than ``LEAST`` such hashes keeps its ``LEAST`` smallest ones (or all), and comparisons
and unions go no further than both fingerprints are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import SPACES, SpanHashes, runs_of, shingle_hashes, slices

SHINGLE_WORDS = 5
LIMIT = (1 << 32) // 8
LEAST = 32
RANGES_PER_PARTITION = 4


def sketches(texts: list[str]) -> list[np.ndarray]:
    """Ascending retained hashes of each text; none for a text without words."""
    raw = [text.encode("utf-8") + b" " for text in texts]
    bounds = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    starts, ends = runs_of(~SPACES[data])
    owners = np.searchsorted(bounds, starts, side="right") - 1
    hashes, owners = shingle_hashes(SpanHashes(data).of(starts, ends), owners, SHINGLE_WORDS)
    keys = np.unique((owners.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    edges = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    values = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        out.append(_retained(values[a:b]))
    return out


def _retained(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(LEAST, int(np.searchsorted(hashes, LIMIT)))]


def _reach(sketch: np.ndarray) -> int:
    """The greatest hash up to which a fingerprint is complete."""
    return max(LIMIT - 1, int(sketch[-1])) if len(sketch) >= LEAST else 1 << 32


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The fingerprint of all shingles of two texts, from the fingerprints alone.

    It is the one that the shingles together would get, in whatever order texts are merged:
    the shorter reach always holds as many hashes as a fingerprint keeps.
    """
    together = np.union1d(one, other)
    return _retained(together[: np.searchsorted(together, min(_reach(one), _reach(other)), side="right")])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text has too."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    reach = min(_reach(one), _reach(other))
    one, other = (s[: np.searchsorted(s, reach, side="right")] for s in (one, other))
    smaller = min(len(one), len(other))
    return len(np.intersect1d(one, other, assume_unique=True)) / smaller if smaller else 0.0


def written(sketch: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits a hash."""
    return sketch.astype(">u4").tobytes().hex()


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its edited form and the row after it, in runs of rows of one range."""
    columns = ("range", "lookahead", "doc_id", "text")
    waiting: list[tuple] = []
    for rows, _, _ in slices(batches, "text"):
        waiting += zip(*[rows.column(c).to_pylist() for c in columns])
        texts = [row[3] for row in waiting]
        edited = []
        for text, following in zip(texts[:-1], texts[1:]):
            moved = len(text) // 4
            edited.append(text[: len(text) - moved] + following[:moved])
        prints = sketches(texts + edited)
        out = []
        for i, (_, lookahead, doc_id, text) in enumerate(waiting[:-1]):
            if not lookahead:
                own, changed = prints[i], prints[len(texts) + i]
                digest = hashlib.sha256(edited[i].encode("utf-8")).hexdigest()
                out.append((
                    doc_id, len(text), digest, written(own), written(changed),
                    likeness(own, changed), likeness(own, prints[i + 1]),
                ))
        waiting = waiting[-1:]
        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row)) for row in out], schema=_SCHEMA)


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def with_next(documents: DataFrame) -> DataFrame:
    """Documents in ranges of ascending ids, each range followed by the first document after it.

    Adds ``range`` and ``lookahead``; the row after the last range is the very first one.
    Every text is moved once, and one more for each range.  Only the bounds of the ranges
    and their first ids come to the driver.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key)
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    bounds = sorted({int(b) for b in bounds or []})
    within = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    rows = rows.withColumn("range", within)
    firsts = dict(rows.groupBy("range").agg(F.min("key")).orderBy("range").collect())
    used = list(firsts)
    before = dict(zip(used, used[-1:] + used[:-1]))
    place = F.struct(F.col("range").alias("range"), F.lit(False).alias("lookahead"))
    if used:
        numbered = F.lit([before.get(i, 0) for i in range(used[-1] + 1)])
        ahead = F.struct(F.get(numbered, F.col("range")).cast("int").alias("range"), F.lit(True).alias("lookahead"))
        is_first = F.array_contains(F.lit(list(firsts.values())).cast("array<bigint>"), F.col("key"))
        places = F.when(is_first, F.array(place, ahead)).otherwise(F.array(place))
    else:
        places = F.array(place)
    dealt = rows.select("doc_id", "text", "key", F.inline(places))
    return (
        dealt.repartition("range")
        .sortWithinPartitions("range", "lookahead", "key", F.xxhash64("text"))
        .select("range", "lookahead", "doc_id", "text")
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited form has the last quarter of a text (in code points, rounded down) replaced by
    the first as many code points of the next document by ascending id; the first document
    follows the last.  Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null texts are empty.  Rows without an id come before all others; rows that share an id
    are ordered by a hash of their texts.  Two texts without words are alike.
    """
    return with_next(documents).mapInArrow(
        _compare_batches,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
