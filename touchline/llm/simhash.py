"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two fingerprints that differ in at most three bits agree in at
least five of their eight bytes, whatever the bits are.  The index therefore files every
distinct fingerprint under each choice of five byte positions and their values: a pair that
shares fewer positional bytes never meets, a pair that shares enough meets at least once.
The bit distance then decides.

Equal fingerprints are joined by an aggregation before any of this, so a group of copies
enters the index once.  The fingerprints filed under one key agree in 40 bits, which leaves
at most 2^24 of them: one task can always hold them.  It links them with one edge for each
newly reached fingerprint, never with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import slices
from touchline.operators.graph import star_forest
from touchline.workspace import ensure_checkpoint_dir

SEED = 42
BYTES = 8
# From this group size on, looking up every close value is cheaper than comparing with all members.
LOOKUP_FROM = 20_000


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set where more than half of the shingle hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in slices(batches, "text"):
        raw = data.tobytes()
        values = [text_fingerprint(raw[a:b], shingle_words) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"]
        )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of every whole text, null as empty."""
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, fingerprint long"
    )


def shared_bytes(max_bits: int) -> int:
    """Bytes that fingerprints within ``max_bits`` share at least."""
    return BYTES - max_bits


def _close_values(max_bits: int) -> list[np.ndarray]:
    """For each choice of shared bytes, the differences of 1 to ``max_bits`` bits in the other bytes."""
    out = []
    for shared in combinations(range(BYTES), shared_bytes(max_bits)):
        bits = [1 << (8 * byte + k) for byte in range(BYTES) if byte not in shared for k in range(8)]
        out.append(np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], dtype=np.uint64))
    return out


def spanning_links(values: np.ndarray, max_bits: int, differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (as places in ``values``, distinct and ascending) that join all values within ``max_bits``.

    There is one edge less than members in every connected set, however dense it is.
    """
    ours, theirs = [], []
    left = np.ones(len(values), dtype=bool)
    for root in range(len(values)):
        if not left[root]:
            continue
        left[root] = False
        waiting = [root]
        while waiting:
            at = waiting.pop()
            if len(values) < LOOKUP_FROM:
                rest = np.flatnonzero(left)
                near = rest[np.bitwise_count(values[rest] ^ values[at]) <= max_bits]
            else:
                wanted = values[at] ^ differences
                place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
                near = place[(values[place] == wanted) & left[place]]
            left[near] = False
            waiting.extend(near.tolist())
            ours.extend([at] * len(near))
            theirs.extend(near.tolist())
    return np.array(ours, dtype=np.int64), np.array(theirs, dtype=np.int64)


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal (choice, shared); rows arrive sorted by those and the value."""
    differences = _close_values(max_bits)
    kept: list[tuple[np.ndarray, ...]] = []

    def links(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        choice, shared, value, doc = columns
        new = np.flatnonzero(np.concatenate([[True], (np.diff(choice) != 0) | (np.diff(shared) != 0)]))
        ends = np.append(new[1:], len(choice))
        pairs = new[ends - new == 2]
        pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_bits]
        ours, theirs = [pairs], [pairs + 1]
        for a, b in zip(new[ends - new > 2], ends[ends - new > 2]):
            # Spark sorts fingerprints as signed numbers, which puts those with the top bit first.
            order = a + np.argsort(value[a:b])
            u, v = spanning_links(value[order], max_bits, differences[choice[a]])
            ours.append(order[u])
            theirs.append(order[v])
        u, v = np.concatenate(ours), np.concatenate(theirs)
        return pa.RecordBatch.from_arrays([pa.array(doc[u]), pa.array(doc[v])], names=["u", "v"])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = tuple(
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("choice", "shared", "fingerprint", "doc_id")
        )
        columns = (columns[0], columns[1], columns[2].astype(np.int64).view(np.uint64), columns[3])
        starts_new = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0))
        follows = kept and kept[-1][0][-1] == columns[0][0] and kept[-1][1][-1] == columns[1][0]
        if kept and not follows:
            yield links(tuple(map(np.concatenate, zip(*kept))))
            kept = []
        if len(starts_new):
            cut = int(starts_new[-1]) + 1
            yield links(tuple(map(np.concatenate, zip(*kept, tuple(c[:cut] for c in columns)))))
            kept = [tuple(c[cut:] for c in columns)]
        else:
            kept.append(columns)
    if kept:
        yield links(tuple(map(np.concatenate, zip(*kept))))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``u``, ``v`` between the smallest documents of close fingerprints.

    ``prints`` has one row for each distinct ``fingerprint`` with its smallest ``doc_id``.
    """
    keys = []
    for i, shared in enumerate(combinations(range(BYTES), shared_bytes(max_bits))):
        mask = sum(0xFF << (8 * byte) for byte in shared)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared")))
    index = prints.select("doc_id", "fingerprint", F.inline(F.array(*keys)))
    return (
        index.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared", "fingerprint")
        .mapInArrow(partial(_link_batches, max_bits=max_bits), "u long, v long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Texts without words share fingerprint 0 and are linked like any other.
    Rows without an id keep their fingerprint and get the component of the documents that
    have it, if any.  Repeated rows come back repeated.  An empty table gives no rows.
    """
    if not 0 < max_bits < BYTES:
        raise ValueError("max_bits must be from 1 to 7")
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint(eager=True)
    prints = marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    forest = star_forest(fingerprint_links(prints, max_bits))
    classes = prints.join(forest, prints["doc_id"] == forest["u"], "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("v", "doc_id").alias("component_id")
    )
    return marked.join(classes, marked["fingerprint"] == classes["of"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def hexadecimal(fingerprint: str) -> Column:
    """A 64-bit integer column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
