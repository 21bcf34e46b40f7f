"""Keyed JSON files of any size: one file is shared among tasks and never held whole.

A JSON object can be cut anywhere only if one knows how deeply nested the cut is.  The file is read
in pieces that end with a closing brace, so Spark can give its blocks to different tasks:

1. Every task sums up its block: how many quotes it has, how it changes the nesting depth, and
   where its braces close, once for a block that starts outside a string and once for one
   that starts inside.
2. Running totals over these sums, one short row for each block, tell where each block stands.
3. With that, every task cuts its block after each closed top-level value.  Parts of a value that
   reaches over several blocks are joined again.

The result is one small JSON object for each piece of the file, which the ordinary parser reads.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Functions travel to the executors with their code, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ESCAPED = re.compile(r"\\.", re.DOTALL)
BLANK = " \t\r\n"

_SUMMARY = "depth: bigint, closings: map<bigint, bigint>"
_BLOCKS = f"file_path string, start long, bytes long, quotes long, outside struct<{_SUMMARY}>, inside struct<{_SUMMARY}>"
_PARTS = "file_path string, from_start long, from_piece long, start long, depth long, text string"


class DamagedFileError(RuntimeError):
    """Raised for a keyed JSON file that is cut short or otherwise not one JSON object."""


def _opened(piece: str, inside: bool) -> tuple[int, int]:
    """Brackets left open by the text of ``piece`` outside strings, and its number of quotes."""
    plain = ESCAPED.sub("", piece) if "\\" in piece else piece
    parts = plain.split('"')
    code = "".join(parts[inside::2])
    return code.count("{") + code.count("[") - code.count("]"), len(parts) - 1


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("file_path", pa.string()), ("start", pa.int64()), ("bytes", pa.int64()), ("quotes", pa.int64()),
        *[(n, pa.struct([("depth", pa.int64()), ("closings", pa.map_(pa.int64(), pa.int64()))])) for n in ("outside", "inside")],
    ])

    def summed_up() -> pa.RecordBatch:
        ways = [{"depth": d, "closings": list(c.items())} for d, c in zip(depths, closings)]
        row = dict(zip(schema.names, (*block, size, quotes, *ways)))
        return pa.RecordBatch.from_pylist([row], schema=schema)

    block = None
    for batch in batches:
        for *place, length, piece in zip(*[batch.column(c).to_pylist() for c in ("file_path", "start", "length", "value")]):
            if place != block:
                if block:
                    yield summed_up()
                block, size, quotes, count, depths, closings = place, 0, 0, 0, [0, 0], [{}, {}]
            size += length + 1
            for way in (0, 1):
                inside = bool((quotes + way) % 2)
                opened, found = _opened(piece, inside)
                depths[way] += opened
                if inside == bool(found % 2):
                    depths[way] -= 1
                    closings[way][depths[way]] = count
            quotes += found
            count += 1
    if block:
        yield summed_up()


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut blocks after each brace that closes a top-level value or the object itself.

    ``depth`` is 1 or 0 for these parts, and null for one that goes on in the next block.
    """
    names = ["file_path", "from_start", "from_piece", "start", "depth", "text"]
    columns = ("file_path", "start", "quotes_before", "depth_before", "from_start", "from_piece", "unfinished", "value")
    schema = pa.schema([(n, pa.string() if n in ("file_path", "text") else pa.int64()) for n in names])

    def rest() -> Iterator[pa.RecordBatch]:
        # The last piece of a file that does not end with a brace has none to give back.
        if unfinished and open_text and not closed_last:
            open_text[-1] = open_text[-1][:-1]
        elif unfinished and out:
            out[-1] = (*out[-1][:-2], None, out[-1][-1][:-1])
        if open_text:
            out.append((block[0], *origin, block[1], None, "".join(open_text)))
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=schema)

    block, out = None, []
    for batch in batches:
        for path, start, quotes_before, depth_before, from_start, from_piece, last, piece in zip(
            *[batch.column(c).to_pylist() for c in columns]
        ):
            if (path, start) != block:
                if block:
                    yield from rest()
                    out = []
                block, inside, depth, count = (path, start), bool(quotes_before % 2), depth_before, 0
                origin, open_text, unfinished, closed_last = (from_start, from_piece), [], last, False
            elif len(out) >= 4096:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out[:-1]], schema=schema)
                out = out[-1:]
            opened, found = _opened(piece, inside)
            inside ^= bool(found % 2)
            depth += opened - (not inside)
            open_text.append(piece + "}")
            closed_last = not inside and depth <= 1
            if closed_last:
                out.append((path, *origin, start, depth, "".join(open_text)))
                origin, open_text = (start, count), []
            count += 1
    if block:
        yield from rest()


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between closing braces, with its file and the start of its block; file order holds in a block."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.octet_length("value").alias("length"),
        "value",
    )


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """The top-level entries of keyed JSON files, as small JSON objects with a few entries each.

    Columns: ``file_path``, ``place`` (ascending in file order), ``body`` (a JSON object), ``sound``
    (false where the text around a part is no object's) and ``last`` (true for the part that closes the
    file's object).  A file is whole when all parts are sound, all bodies parse and one part is the
    last; see :func:`require_whole`.  Empty files have no rows.
    """
    pieces = _pieces(spark, path)
    blocks = pieces.select("file_path", "start", "length", "value").mapInArrow(_block_sums, _BLOCKS)
    in_file = Window.partitionBy("file_path").orderBy("start")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("quotes_before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    blocks = blocks.withColumn("way", F.when(F.col("quotes_before") % 2 == 0, F.col("outside")).otherwise(F.col("inside")))
    blocks = blocks.withColumn("depth_before", F.coalesce(F.sum("way.depth").over(before), F.lit(0)))
    closing = F.array_max(
        F.map_values(F.map_filter("way.closings", lambda depth, _: depth + F.col("depth_before") <= 1))
    )
    blocks = blocks.withColumn("cut", F.when(closing.isNotNull(), F.struct(F.col("start"), closing.alias("piece"))))
    origin = F.last("cut", ignorenulls=True).over(before)
    whole = Window.partitionBy("file_path")
    blocks = blocks.select(
        F.col("file_path").alias("of_file"),
        F.col("start").alias("of_start"),
        "quotes_before",
        "depth_before",
        F.coalesce(origin["start"], F.lit(-1)).alias("from_start"),
        F.coalesce(origin["piece"], F.lit(-1)).alias("from_piece"),
        F.sum("bytes").over(whole).alias("bytes"),
        (F.col("start") == F.max("start").over(whole)).alias("is_last"),
    )
    # One row for each block of a file: far smaller than the file, whatever its size.
    placed = pieces.join(F.broadcast(blocks), (F.col("file_path") == F.col("of_file")) & (F.col("start") == F.col("of_start")))
    # Every piece counts one byte for its brace; Spark drops the three bytes of a byte-order mark.
    missing = (F.col("file_size") - F.col("bytes")).isin(-1, 2)
    placed = placed.withColumn("unfinished", F.col("is_last") & missing)
    parts = placed.select(
        "file_path", "start", "quotes_before", "depth_before", "from_start", "from_piece", "unfinished", "value"
    ).mapInArrow(_cut_blocks, _PARTS)
    joined = parts.groupBy("file_path", "from_start", "from_piece").agg(
        F.sort_array(F.collect_list(F.struct("start", "text"))).alias("texts"), F.max("depth").alias("depth")
    )
    text = F.array_join(F.transform("texts", lambda t: t["text"]), "")
    place = F.struct(F.col("from_start").alias("start"), F.col("from_piece").alias("piece"))
    parts = joined.select("file_path", place.alias("place"), "depth", F.trim(text, F.lit(BLANK)).alias("text"))
    parts = parts.where("text <> ''")
    first = F.col("place.start") == -1
    last = F.coalesce(F.col("depth") == 0, F.lit(False))
    lead = F.substring("text", 1, 1)
    inner = F.ltrim(F.expr("substr(text, 2)"), F.lit(BLANK))
    # After the first part, an object goes on with a comma and another entry, or it ends.
    goes_on = (lead == ",") & (inner != "}")
    ends = last & (F.col("text") == "}")
    return parts.select(
        "file_path",
        "place",
        F.when(first & last, F.col("text"))
        .when(last, F.when(ends, F.lit("{}")).otherwise(F.concat(F.lit("{"), inner)))
        .otherwise(F.concat(F.lit("{"), inner, F.lit("}")))
        .alias("body"),
        (F.col("depth").isNotNull() & (F.col("depth") >= 0) & F.when(first, lead == "{").otherwise(goes_on | ends)).alias("sound"),
        last.alias("last"),
    )


def require_whole(parts: DataFrame) -> None:
    """Raise :class:`DamagedFileError` unless every file's parts make up one JSON object.

    ``parts`` has ``file_path``, ``sound``, ``last`` and ``valid``, which says that the body parsed.
    """
    files = parts.groupBy("file_path").agg(
        F.bool_and(F.col("sound") & F.col("valid")).alias("whole"), F.count_if("last").alias("ends")
    )
    damaged = files.where(~F.col("whole") | (F.col("ends") != 1)).orderBy("file_path").limit(5).collect()
    if damaged:
        raise DamagedFileError(f"cut short or not a JSON object: {', '.join(r.file_path for r in damaged)}")


def raw_entries(text: str) -> dict[str, str]:
    """The top-level keys of a JSON object and the exact text of their values; the last one of a repeated key."""
    found, at, decoder = {}, text.index("{") + 1, json.JSONDecoder(strict=False)

    def code(at: int) -> int:
        while text[at] in BLANK:
            at += 1
        return at

    at = code(at)
    while text[at] != "}":
        key, at = decoder.raw_decode(text, code(at + (text[at] == ",")))
        start = code(code(at) + 1)
        _, at = decoder.raw_decode(text, start)
        found[key] = text[start:at]
        at = code(at)
    return found
