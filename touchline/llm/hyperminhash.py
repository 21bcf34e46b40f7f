"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch deals a document's shingle hashes into 128 buckets and keeps one byte for each: the
number of leading zeros of the bucket's smallest hash and the four bits after them.  Documents
that share most shingles share most registers, and a third of a text's size in hashes becomes 128
bytes.  Different hashes can end in the same byte; how often follows from the sizes of the two
sets, and similarity estimates are corrected for it.

Documents with the same set form one class.  Classes are filed under bands, each a choice of five registers; two
classes with a Jaccard similarity of 0.85 miss each other in all bands less than once in ten
million cases.  Within a band only estimates that lie far below the limit separate classes.  What is
left is compared on the full sets, so estimates never decide a link.

No step emits all pairs of a group: bands and comparisons return one link for each newly reached
class.  Bands with very many classes are divided by a second band, and large groups of candidates
are compared tile by tile, so that no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import SPACES, SpanHashes, ended, mixed, runs_of, shingle_hashes, slices
from touchline.operators.graph import star_forest
from touchline.workspace import stored_once

REGISTERS = 128
BUCKET_BITS = 7
# A register holds the leading zeros, this many at most, and four bits that follow.
MOST_ZEROS = 15
BANDS = 32
BAND_WIDTH = 5
# Six standard deviations of an estimate from 128 registers at a similarity of 0.85.
MARGIN = 0.19
# Classes in a band that one task compares by their registers.
BAND_CLASSES = 8192
# Classes and shingles in a tile that one task compares on full sets.
TILE_CLASSES = 4096
TILE_SHINGLES = 1 << 21

_LINKS = "u long, v long"
_choices = np.random.default_rng(12)
_BANDS = np.array([_choices.permutation(REGISTERS)[:BAND_WIDTH] for _ in range(BANDS)])
_FACTORS = _choices.integers(1, 1 << 63, (BANDS, BAND_WIDTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BORROWED = _choices.integers(0, REGISTERS, (64, REGISTERS))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending within a text, and the texts they belong to."""
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    starts, ends = runs_of(~SPACES[data])
    owners = np.searchsorted(bounds, starts, side="right") - 1
    hashes, owners = shingle_hashes(SpanHashes(data).of(starts, ends), owners, width)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(owners) != 0)
    return hashes[new], owners[new]


def compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros of 64-bit values and the four bits after the first one, in a byte."""
    zeros = np.minimum(64 - np.frexp((values >> np.uint64(11)).astype(np.float64))[1] - 11, MOST_ZEROS)
    # Values with more zeros than a register can say keep the bits at a fixed place.
    skipped = (zeros + (zeros < MOST_ZEROS)).astype(np.uint64)
    return ((zeros << 4) | ((values << skipped) >> np.uint64(60)).astype(np.int64)).astype(np.uint8)


def registers(hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """The sketch of each text as a row; rows of texts without shingles are zero.

    An empty bucket takes the register of another one, tried in the same sequence for all texts,
    so that small sets agree in as many registers as large ones.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    place = owners * REGISTERS + bucket
    # Hashes ascend within a text, so the first of a bucket is its smallest.
    first = np.flatnonzero(np.diff(place, prepend=-1))
    table = np.zeros(texts * REGISTERS, dtype=np.uint8)
    full = np.zeros(texts * REGISTERS, dtype=bool)
    table[place[first]] = compressed(hashes[first] << np.uint64(BUCKET_BITS))
    full[place[first]] = True
    own, was_full = table.reshape(texts, REGISTERS), full.reshape(texts, REGISTERS)
    text, at = np.nonzero(~was_full & was_full.any(axis=1)[:, None])
    for sources in _BORROWED:
        found = was_full[text, sources[at]]
        own[text[found], at[found]] = own[text[found], sources[at[found]]]
        text, at = text[~found], at[~found]
    own[text, at] = own[text, was_full[text].argmax(axis=1)]
    return own


def _cell_bounds() -> tuple[np.ndarray, np.ndarray]:
    """Ends of the range of values that share each register byte, as parts of all values."""
    zeros, bits = np.divmod(np.arange(16 * (MOST_ZEROS + 1)), 16)
    exact = zeros < MOST_ZEROS
    unit = np.where(exact, 2.0 ** -(zeros + 5.0), 2.0 ** -(MOST_ZEROS + 4.0))
    low = (bits + 16 * exact) * unit
    return low, low + unit


_CELLS = _cell_bounds()


def register_odds(sizes: np.ndarray) -> np.ndarray:
    """For sets of some sizes, how likely a register is to hold each byte."""
    load = np.maximum(sizes, 1)[:, None] / REGISTERS
    low, high = _CELLS
    return (np.exp(-load * low) - np.exp(-load * high)) / -np.expm1(-load)


def similarity(agreeing: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, less those that agree by chance."""
    return (agreeing - chance) / (1 - chance)


def _sketch_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in slices(batches, "text"):
        hashes, owners = shingle_sets(data, bounds, width)
        sketch = registers(hashes, owners, rows.num_rows)
        marks = []
        for salt in (1, 2):
            sums = np.zeros(rows.num_rows, dtype=np.uint64)
            np.add.at(sums, owners, mixed(hashes + np.uint64(salt)))
            marks.append(pa.array(sums.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(np.bincount(owners, minlength=rows.num_rows)),
                *marks,
                pa.array([r.tobytes() for r in sketch], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "mark", "second_mark", "registers"],
        )


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """Set size, two hashes of the whole set and the registers of every document."""
    rows = documents.select(F.col("doc_id").cast("long"), ended(F.col("text")).alias("text"))
    return rows.mapInArrow(
        partial(_sketch_batches, width=width),
        "doc_id long, n_shingles long, mark long, second_mark long, registers binary",
    )


def _table(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(r, dtype=np.uint8) for r in column.to_pylist()]).reshape(-1, REGISTERS)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = _table(batch.column("registers"))[:, _BANDS].astype(np.uint64) + np.uint64(1)
        keys = mixed((mixed(chosen * _FACTORS)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield batch.append_column("bands", pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64())))


def _runs(
    batches: Iterator[pa.RecordBatch], key: list[str], read: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of each run of rows with equal ``key``; rows arrive sorted by it."""
    kept: list[tuple[np.ndarray, ...]] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(k).to_numpy() for k in key])
        columns = read(batch)
        cuts = [0, *(np.flatnonzero(np.any(np.diff(keys, axis=0) != 0, axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if kept and not np.array_equal(keys[a], last):
                yield tuple(map(np.concatenate, zip(*kept)))
                kept = []
            kept.append(tuple(c[a:b] for c in columns))
            last = keys[a]
    if kept:
        yield tuple(map(np.concatenate, zip(*kept)))


def _spanning(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join all members reachable from each other; ``near`` tells which of some members are close to one."""
    ours, theirs = [], []
    rest = np.arange(1, size)
    waiting = [0]
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        at = waiting.pop()
        close = near(at, rest)
        found = rest[close].tolist()
        ours += [at] * len(found)
        theirs += found
        waiting += found
        rest = rest[~close]
    return ours, theirs


def _links(ours: list[np.ndarray], theirs: list[np.ndarray]) -> pa.RecordBatch:
    u, v = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (ours, theirs))
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def _band_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between classes of a band whose estimated similarity is ``least`` or more."""

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return batch.column("node").to_numpy(), batch.column("n_shingles").to_numpy(), _table(batch.column("registers"))

    ours, theirs = [], []
    for nodes, sizes, table in _runs(batches, ["band"], read):
        kinds, kind = np.unique(sizes, return_inverse=True)
        odds = register_odds(kinds)

        def near(at: int, rest: np.ndarray) -> np.ndarray:
            agreeing = (table[rest] == table[at]).mean(axis=1)
            return similarity(agreeing, (odds @ odds[kind[at]])[kind[rest]]) >= least

        u, v = _spanning(len(nodes), near)
        ours.append(nodes[u])
        theirs.append(nodes[v])
        if len(ours) >= 10_000:
            yield _links(ours, theirs)
            ours, theirs = [], []
    yield _links(ours, theirs)


def candidate_links(classes: DataFrame, least: float, band_classes: int = BAND_CLASSES) -> DataFrame:
    """Links ``u``, ``v`` that connect all classes with an estimated similarity of ``least`` or more.

    Bands with more than ``band_classes`` members are divided by every other band; where even
    two bands agree that often, the members are linked without an estimate.
    """
    filed = classes.select("node", F.explode("bands").alias("band"))
    counts = filed.groupBy("band").agg(F.count(F.lit(1)).alias("classes"), F.min("node").alias("hub"))
    counts = stored_once(counts.where("classes > 1"), "shared_bands")
    members = filed.join(counts.where(F.col("classes") <= band_classes).select("band"), "band")
    large = counts.where(F.col("classes") > band_classes).select("band")
    direct = None
    if not large.isEmpty():
        again = filed.join(large, "band").join(classes.select("node", F.explode("bands").alias("other")), "node")
        again = again.where("other <> band").select("node", F.xxhash64("band", "other").alias("band"))
        again = stored_once(again, "divided_bands")
        parts = again.groupBy("band").agg(F.count(F.lit(1)).alias("classes"), F.min("node").alias("hub")).where("classes > 1")
        parts = again.join(parts, "band")
        members = members.select("node", "band").unionByName(
            parts.where(F.col("classes") <= band_classes).select("node", "band")
        )
        direct = parts.where((F.col("classes") > band_classes) & (F.col("node") != F.col("hub")))
        direct = direct.select(F.col("node").alias("u"), F.col("hub").alias("v"))
    rows = members.join(classes.select("node", "n_shingles", "registers"), "node")
    links = (
        rows.repartition("band").sortWithinPartitions("band", "node").mapInArrow(partial(_band_links, least=least), _LINKS)
    )
    return (links if direct is None else links.unionByName(direct)).distinct()


def full_set_links(hashes: np.ndarray, owners: np.ndarray, members: int, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect the same sets as all pairs with at least ``percent`` % Jaccard similarity would.

    Each set has its distinct ``hashes``; ``owners`` says whose they are.  Counting one set against all others
    takes one pass over the lists of who has its hashes.  That is done for a few central sets first; after it, only
    sets outside the largest component need it, since no link within a component is missing.
    """
    sizes = np.bincount(owners, minlength=members)
    order = np.argsort(hashes, kind="stable")
    held, who = hashes[order], owners[order]
    first = np.flatnonzero(np.diff(held, prepend=held[:1] ^ np.uint64(1)))
    lengths = np.diff(np.append(first, len(held)))
    spread = np.repeat(lengths, lengths)
    # Hashes that no other set has cannot be shared; a set with too many of them has no partner.
    common = spread > 1
    common_of = np.bincount(who[common], minlength=members)
    able = (100 * common_of >= percent * sizes) & (sizes > 0)
    lists = np.repeat(np.arange(len(first)), lengths)[common]
    by_owner = np.argsort(who[common], kind="stable")
    lists = lists[by_owner]
    ends = np.cumsum(common_of)
    centrality = np.bincount(who[common], weights=spread[common], minlength=members) / np.maximum(sizes, 1)
    label = np.arange(members)
    ours, theirs = [], []

    def compare(at: int) -> None:
        own = lists[ends[at] - common_of[at] : ends[at]]
        counts = lengths[own]
        places = np.repeat(first[own] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        shared = np.bincount(who[places], minlength=members)
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (label != label[at]) & able)
        joined, firsts = np.unique(label[near], return_index=True)
        ours.extend([at] * len(joined))
        theirs.extend(near[firsts].tolist())
        label[np.isin(label, joined)] = label[at]

    candidates = np.flatnonzero(able)
    candidates = candidates[np.argsort(-centrality[candidates], kind="stable")]
    central = candidates[:16]
    for at in central:
        compare(int(at))
    largest = np.bincount(label[candidates]).argmax() if len(candidates) else 0
    for at in candidates[16:][label[candidates[16:]] != largest]:
        compare(int(at))
    return ours, theirs


def _tile_links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the classes of each tile, found on the full sets of their texts."""

    def hashed() -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, "text"):
            hashes, owners = shingle_sets(data, bounds, width)
            ends = np.searchsorted(owners, np.arange(rows.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))
            yield rows.select(["of_group", "low", "high", "node"]).append_column("hashes", sets)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sets = np.empty(batch.num_rows, dtype=object)
        for i, own in enumerate(batch.column("hashes")):
            sets[i] = own.values.to_numpy()
        return batch.column("node").to_numpy(), sets

    for nodes, sets in _runs(hashed(), ["of_group", "low", "high"], read):
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        u, v = full_set_links(np.concatenate(sets), owners, len(sets), percent)
        yield _links([nodes[u]], [nodes[v]])


def confirmed_links(
    documents: DataFrame, classes: DataFrame, candidates: DataFrame, width: int, percent: int,
    tile_classes: int = TILE_CLASSES, tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Links that connect all classes within the groups of ``candidates`` whose full sets are similar enough.

    A group beyond the size of a tile is dealt into parts, and every two parts meet in a tile.
    """
    forest = star_forest(candidates)
    group = forest.select(F.col("u").alias("node"), F.col("v").alias("of_group")).unionByName(
        forest.select(F.col("v").alias("node"), F.col("v").alias("of_group")).distinct()
    )
    group = stored_once(group.join(classes.select("node", "n_shingles"), "node"), "candidate_groups")
    totals = group.groupBy("of_group").agg(F.count(F.lit(1)).alias("classes"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("classes") / tile_classes, F.col("shingles") / tile_shingles))
    part = F.pmod(F.xxhash64("node"), "parts")
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")),
    )
    places = group.join(totals.select("of_group", parts.alias("parts")), "of_group").withColumn("part", part)
    places = places.select("of_group", "node", F.inline(tiles))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), ended(F.col("text")).alias("text"))
    # The places grow with the documents, so they are never broadcast.
    return (
        texts.join(places.hint("merge"), "node")
        .repartition("of_group", "low", "high")
        .sortWithinPartitions("of_group", "low", "high")
        .mapInArrow(partial(_tile_links, width=width, percent=percent), _LINKS)
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` %; ``component_id`` is the smallest id reachable over links.  A text with
    fewer words is one shingle.  Null texts and texts without words have no shingles and are their own
    components.  Rows that share an id count as one document.  Rows without an id get the
    component of documents with the same set, if any, and null otherwise.  Repeated rows
    come back repeated, other columns are ignored, and an empty table gives no rows.
    """
    marked = stored_once(sketches(documents, width), "document_sketches")
    classes = (
        marked.where("doc_id is not null and n_shingles > 0")
        .groupBy("mark", "second_mark")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    )
    classes = stored_once(
        classes.mapInArrow(
            _band_batches,
            "mark long, second_mark long, node long, n_shingles long, registers binary, bands array<long>",
        ),
        "document_classes",
    )
    links = confirmed_links(documents, classes, candidate_links(classes, percent / 100 - MARGIN), width, percent)
    forest = star_forest(links)
    reached = classes.join(forest, classes["node"] == forest["u"], "left").select(
        F.col("mark").alias("of_mark"), F.col("second_mark").alias("of_second"), F.coalesce("v", "node").alias("component")
    )
    same = (F.col("mark") == F.col("of_mark")) & (F.col("second_mark") == F.col("of_second")) & (F.col("n_shingles") > 0)
    return marked.join(reached, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
