"""Removal of passages that occur earlier in the corpus, byte for byte.

A passage is any string of ``LENGTH`` bytes.  Suffix arrays find repeated ones, but sorting
all suffixes of a corpus would move every text a hundred times over.  So the work is
narrowed down first:

1. Each window of ``LENGTH`` bytes is named after its anchor, the ``ANCHOR`` bytes in it
   with the smallest hash.  Neighbouring windows mostly share an anchor and form a run.
   Equal windows have equal anchors, so only runs with an anchor in common can repeat.
2. Runs that are equal as a whole need no closer look: all but the first are repeated.
3. Runs that share an anchor but differ elsewhere may have some windows in common.  Their
   texts, which are short, meet in one task for each anchor.  It sorts their suffixes in two
   stages and reads repeated windows off the common prefixes of neighbours.

Only hashes of runs and the texts of step 3 are moved, and every text twice to meet its own
results.  Tasks reduce equal runs to one before they send them.  An anchor with more than
``LARGEST_GROUP`` different surroundings is taken apart into single windows, of which equal
ones are reduced likewise, so no common line brings all its documents together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.arrow_text import SpanHashes, slices
from touchline.llm.suffix_order import suffix_order
from touchline.workspace import ensure_checkpoint_dir

LENGTH = 100
ANCHOR = 32
LARGEST_GROUP = 10_000
_HELD_RUNS = 2_000_000
_SORTED_BYTES = 1 << 21

_RUNS = pa.schema([
    ("anchor", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
    ("windows", pa.int32()), ("repeated", pa.bool_()),
])
_RUN_TYPES = "anchor long, content long, doc_id long, start int, windows int, repeated boolean"


def window_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, text number, start in the text, number of windows) of every run."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    hashes = SpanHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    grams = hashes.of(places, places + ANCHOR)
    # The leftmost place of the smallest hash: places are in the lower half of each number.
    least = (grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(bounds[:-1], lengths)
    anchors = anchors[starts]
    new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
    counts = np.diff(np.append(new, len(owners)))
    begin, owner = starts[new], owners[new]
    return grams[anchors[new]], hashes.of(begin, begin + counts + LENGTH - 1), owner, begin - bounds[owner], counts


def mark_repeated(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sort runs by anchor, content and place, and mark all but the first of equal ones.

    A run that comes twice with one place belongs to a repeated row and isn't marked.
    """
    anchor, content, doc, start, windows = columns
    by = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start, windows = (c[by] for c in columns)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])[: len(anchor)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return [anchor, content, doc, start, windows, (doc != doc[first]) | (start != start[first])]


def _as_runs(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Marked runs are settled: they go anywhere, so that a frequent passage isn't sent to one place."""
    anchor, content, doc, start, windows, repeated = columns
    anchor = np.where(repeated, (doc + start).astype(np.int64), anchor.view(np.int64))
    arrays = [anchor, content.view(np.int64), doc, start.astype(np.int32), windows.astype(np.int32), repeated]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], schema=_RUNS)


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []
    count = 0
    for rows, data, bounds in slices(batches, "text"):
        anchor, content, owner, start, windows = window_runs(data, bounds)
        docs = rows.column("doc_id").to_numpy(zero_copy_only=False)
        held.append([anchor, content, docs[owner], start, windows])
        count += len(anchor)
        if count >= _HELD_RUNS:
            yield _as_runs(mark_repeated([np.concatenate(c) for c in zip(*held)]))
            held, count = [], 0
    if count:
        yield _as_runs(mark_repeated([np.concatenate(c) for c in zip(*held)]))


def _sift_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs in order: those settled as repeated, and those that share an anchor with another content."""
    last = None  # the first run of the latest content, and whether it is known to share its anchor
    shared = False
    for batch in batches:
        if not batch.num_rows:
            continue
        settled = batch.column("repeated").to_numpy(zero_copy_only=False)
        if settled.any():
            yield batch.filter(pa.array(settled))
            batch = batch.filter(pa.array(~settled))
            if not batch.num_rows:
                continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        anchor, content, doc, start = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "content", "doc_id", "start")
        )
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again = (doc != doc[first]) | (start != start[first])
        if again.any():
            found = batch.filter(pa.array(again))
            yield found.set_column(5, _RUNS.field(5), pa.array(np.ones(found.num_rows, dtype=bool)))
        firsts = np.flatnonzero(new)
        same = anchor[firsts[1:]] == anchor[firsts[:-1]]
        sharing = np.concatenate([[shared], same]) | np.append(same, False)
        yield batch.take(pa.array(firsts[:-1][sharing[:-1]]))
        last, shared = batch.slice(int(firsts[-1]), 1), bool(sharing[-1])
    if last is not None and shared:
        yield last


_PIECES = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("piece", pa.binary())])
_PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of windows, kept together in one number."""
    return places >> 32, places & 0xFFFFFFFF


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the runs listed with each document."""
    for rows, data, bounds in slices(batches, "text"):
        raw = data.tobytes()
        out = []
        for doc, base, runs in zip(rows.column("doc_id").to_pylist(), bounds, rows.column("runs").to_pylist()):
            for run in runs:
                start, windows = _unpacked(run["place"])
                piece = raw[base + start : base + start + windows + LENGTH - 1]
                out.append((run["anchor"], doc, start, piece))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)], schema=_PIECES)


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the runs listed with each document, as a run of its own named after all its bytes."""
    for rows, data, bounds in slices(batches, "text"):
        hashes = SpanHashes(data)
        runs = rows.column("runs")
        owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
        start, windows = _unpacked(runs.flatten().field("place").to_numpy(zero_copy_only=False))
        owner = np.repeat(owner, windows)
        start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        place = bounds[owner] + start
        docs = rows.column("doc_id").to_numpy(zero_copy_only=False)[owner]
        names = hashes.of(place, place + LENGTH), hashes.of(place + LENGTH // 2, place + LENGTH)
        yield _as_runs(mark_repeated([*names, docs, start, np.ones(len(start), dtype=np.int64)]))


def repeated_windows(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, number of windows) of windows in ``pieces`` that occur earlier in them."""
    lengths = np.fromiter(map(len, pieces), dtype=np.int64)
    begin = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(pieces) + bytes(LENGTH + 8), dtype=np.uint8)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + lengths - LENGTH + 1, -1)
    places, equal = suffix_order(data, np.cumsum(change[:-1]) > 0, LENGTH)
    group = np.cumsum(~equal)
    piece = np.searchsorted(begin, places, side="right") - 1
    doc, start = docs[piece], starts[piece] + places - begin[piece]
    by = np.lexsort((start, doc, group))
    group, doc, start = group[by], doc[by], start[by]
    new = np.diff(group, prepend=-1) != 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = (doc != doc[first]) | (start != start[first])
    doc, start = doc[again], start[again]
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    if not len(doc):
        return doc, start, start
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) > 1)]))
    tails = np.append(heads[1:], len(doc)) - 1
    return doc[heads], start[heads], start[tails] - start[heads] + 1


def _suffix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among pieces that arrive by anchor; those of one anchor are sorted together."""
    held: list[pa.RecordBatch] = []
    size = 0

    def found(rows: pa.Table) -> pa.RecordBatch:
        columns = repeated_windows(
            rows.column("piece").to_pylist(), rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        )
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PLACES)], schema=_PLACES)

    for batch in batches:
        while batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch.column("piece")).to_numpy(zero_copy_only=False))
            anchor = batch.column("anchor").to_numpy(zero_copy_only=False)
            before = held[-1].column("anchor")[-1].as_py() if held else None
            cuts = np.flatnonzero(np.diff(anchor, prepend=anchor[0] if before is None else before) != 0)
            cuts = cuts[size + np.concatenate([[0], ends])[cuts] >= _SORTED_BYTES]
            if not len(cuts):
                held.append(batch)
                size += int(ends[-1])
                break
            yield found(pa.Table.from_batches([*held, batch.slice(0, int(cuts[0]))]))
            held, size, batch = [], 0, batch.slice(int(cuts[0]))
    if held:
        yield found(pa.Table.from_batches(held))


def _whole_characters(text: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """The removed bytes and the other bytes of the characters that they belong to."""
    first = np.flatnonzero((text & 0xC0) != 0x80)
    if not len(first) or first[0]:
        first = np.append(0, first)
    return np.repeat(np.logical_or.reduceat(removed, first), np.diff(first, append=len(text)))


def _cut_batches(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` and the repeated places by what is left of the text and how it was cut."""
    for rows, data, bounds in slices(batches, "text"):
        sizes, cuts, kept = [], [], []
        found = zip(rows.column("settled").to_pylist(), rows.column("sorted").to_pylist())
        for a, b, (settled, by_suffix) in zip(bounds[:-1], bounds[1:], found):
            text = data[a:b]
            removed = np.zeros(len(text), dtype=bool)
            if settled or by_suffix:
                start, windows = _unpacked(np.array((settled or []) + (by_suffix or []), dtype=np.int64))
                change = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + windows + LENGTH - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
            sizes.append(len(text))
            cuts.append(int(np.count_nonzero(np.diff(removed, prepend=False) & removed)))
            if whole_characters and cuts[-1]:
                removed = _whole_characters(text, removed)
            kept.append(text[~removed].tobytes())
        others = [(name, rows.column(name)) for name in rows.schema.names if name not in ("text", "settled", "sorted")]
        names = [name for name, _ in others] + ["n_bytes", "n_spans", "kept"]
        arrays = [array for _, array in others]
        arrays += [pa.array(sizes, pa.int64()), pa.array(cuts, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _sifted(runs: DataFrame) -> DataFrame:
    ordered = runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    return ordered.mapInArrow(_sift_batches, _RUN_TYPES)


def _packed_place() -> Column:
    return F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("windows").cast("long"))


def without_repeats(
    documents: DataFrame, others: Sequence[str] = (), largest_group: int = LARGEST_GROUP, whole_characters: bool = False
) -> DataFrame:
    """Every document without the bytes covered by a passage that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one.  All
    passages are judged on the texts as given.  Columns: ``doc_id``, ``n_bytes``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes), after the columns named in
    ``others``.  A passage can start or end inside a character; with ``whole_characters`` the
    rest of that character goes too, so that ``kept`` is a text.

    Null texts are empty.  Ids are 64-bit integers that tell documents apart; repeated rows count as one document
    and come back each.  Rows without an id are neither searched nor cut.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    whole = documents.select("doc_id", *others, F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below take the texts from this one frame, so Spark moves them once.
    texts = whole.where("doc_id IS NOT NULL")
    sifted = _sifted(texts.select("doc_id", "text").mapInArrow(_run_batches, _RUN_TYPES))
    # One row for each document from here on; its lists are no longer than its text.
    listed = sifted.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeated"), _packed_place())).alias("settled"),
        F.collect_list(F.when(~F.col("repeated"), F.struct("anchor", _packed_place().alias("place")))).alias("runs"),
    ).checkpoint(eager=True)
    unsettled = listed.where(F.size("runs") > 0).select("doc_id", "runs")
    sizes = unsettled.select(F.explode("runs.anchor").alias("anchor")).groupBy("anchor").count()
    large = sizes.where(F.col("count") > largest_group).select("anchor").checkpoint(eager=True)
    from_windows = None
    if not large.isEmpty():
        runs = unsettled.select("doc_id", F.inline("runs"))
        one_by_one = runs.join(large, "anchor", "left_semi").groupBy("doc_id").agg(
            F.collect_list(F.struct("anchor", "place")).alias("runs")
        )
        from_windows = _sifted(texts.join(one_by_one, "doc_id").mapInArrow(_window_batches, _RUN_TYPES)).where("repeated")
        unsettled = runs.join(large, "anchor", "left_anti").groupBy("doc_id").agg(
            F.collect_list(F.struct("anchor", "place")).alias("runs")
        )
    pieces = texts.join(unsettled, "doc_id").mapInArrow(
        _piece_batches, "anchor long, doc_id long, start int, piece binary"
    )
    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _suffix_batches, "doc_id long, start int, windows int"
    )
    if from_windows is not None:
        found = found.unionByName(from_windows.select("doc_id", "start", "windows"))
    found = found.groupBy("doc_id").agg(F.collect_list(_packed_place()).alias("sorted"))
    schema = T.StructType([f for f in whole.schema if f.name != "text"])
    schema = schema.add("n_bytes", "long").add("n_spans", "long").add("kept", "binary")
    searched = texts.join(listed.select("doc_id", "settled"), "doc_id", "left").join(found, "doc_id", "left")
    places = "array<bigint>"
    unsearched = whole.where("doc_id IS NULL").withColumns(
        {"settled": F.lit(None).cast(places), "sorted": F.lit(None).cast(places)}
    )
    return searched.unionByName(unsearched).mapInArrow(
        partial(_cut_batches, whole_characters=whole_characters), schema
    )
