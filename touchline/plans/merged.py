"""One merged JSON file of all current matches, and a load that reads it at any size.

Deliveries repeat and correct each other; consumers that want a single file get one object with
every match once, each value exactly as it was delivered.  The file is registered as table
``merged_match_file`` (its lines as text), which always shows the newest one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.operators.latest import pick_per_key
from touchline.plans.careers import DETAIL_COLUMNS, details_of
from touchline.plans.matches import parse_files
from touchline.sinks import tables
from touchline.sources import keyed_json, landing, large_json
from touchline.sources.large_json import raw_entries
from touchline.workspace import Workspace, stored_once

# Functions travel to the executors with their code, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGED_FILE = "merged_match_file"
_VALUES = "file_path string, modified_at timestamp, match_id string, value string"


def _value_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Filtered here: a condition on the whole frame would have every text parsed again where it is read.
        batch = batch.filter(batch.column("valid"))
        for row in range(batch.num_rows):
            entries = raw_entries(batch.column("body")[row].as_py())
            facts = [batch.column(c).take(pa.array([row] * len(entries), pa.int64())) for c in ("file_path", "modified_at")]
            values = [pa.array(list(part), pa.string()) for part in (entries, entries.values())]
            yield pa.RecordBatch.from_arrays([*facts, *values], names=["file_path", "modified_at", "match_id", "value"])


def match_texts(files: DataFrame) -> DataFrame:
    """The exact JSON text of every match's current version: ``match_id``, ``value``."""
    parsed = parse_files(files).select("file_path", "modified_at", "valid", F.col("_text").alias("body"))
    return lineups.current_versions(parsed.mapInArrow(_value_batches, _VALUES)).select("match_id", "value")


def _object_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of one JSON object whose entries arrive in any order; null entries are left out."""
    lead = "{"
    for batch in batches:
        lines = batch.column("value").drop_null()
        if len(lines):
            marks = pa.array([lead, *[","] * (len(lines) - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(marks, lines, "")], names=["value"])
            lead = ","
    yield pa.RecordBatch.from_arrays([pa.array(["}" if lead == "," else "{}"])], names=["value"])


def write_merged_file(ws: Workspace, texts: DataFrame, path: str) -> str:
    """Write all matches into one file holding one JSON object, and return its folder.

    A single file has a single writer, which streams the entries as they come and holds none of them.
    Earlier files stay; ``merged_match_file`` is pointed at the new one.
    """
    listed = F.to_json(F.array("match_id"))
    quoted = F.substr(listed, F.lit(2), F.length(listed) - 2)
    entries = texts.select(F.concat(quoted, F.lit(": "), "value").alias("value"))
    # The null entry gives the writer something to start with when there are no matches.
    start = ws.spark.range(1).select(F.lit(None).cast("string").alias("value"))
    lines = entries.unionByName(start).repartition(1).mapInArrow(_object_lines, "value string")
    tables.save_at_location(lines, ws.table(MERGED_FILE), path, "text")
    return tables.location(ws, MERGED_FILE)


def field_count(match: Column) -> Column:
    """Distinct field names of a match object; 0 for any other value."""
    is_object = keyed_json.json_type(match) == "object"
    fields = F.size(F.map_keys(F.try_variant_get(match, "$", "map<string,variant>")))
    return F.when(is_object, fields).otherwise(0).cast("bigint")


def load_merged_file(spark: SparkSession, path: str) -> DataFrame:
    """Lineups, details and number of fields of every match in one merged file, however large it is.

    A file that is cut short or damaged raises
    :class:`~touchline.sources.large_json.DamagedFileError`.  A repeated key keeps its last value.
    """
    parts = keyed_json.parse_documents(large_json.read_objects(spark, path))

    def details(match: Column) -> dict[str, Column]:
        return details_of(match) | {"field_count": field_count(match)}

    columns = parts.select("file_path", "place", "sound", "last", F.col("valid").alias("parsed"), "valid", "_text", "_variant")
    documents = stored_once(
        keyed_json.with_entries(columns, "match_id", lineups.LINEUP_FIELDS, details), "merged_documents"
    )
    large_json.require_whole(documents.withColumn("valid", F.col("parsed")))
    rows = keyed_json.entry_rows(documents)
    return pick_per_key(rows, "match_id", ["place"], take="max").select(
        "match_id", *lineups.LINEUP_FIELDS, *DETAIL_COLUMNS, "field_count"
    )


def merged_match_file(spark: SparkSession, root: str) -> DataFrame:
    """Merge all deliveries under ``root`` into one file and return the matches read back from it."""
    ws = Workspace.open(spark, source=root)
    folder = write_merged_file(ws, match_texts(landing.match_files(spark, root)), ws.path("exports", MERGED_FILE))
    return load_merged_file(spark, folder)
