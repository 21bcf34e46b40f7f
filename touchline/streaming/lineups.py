"""Keeping matches, starters and appearance counts current as match files stream in.

Per micro-batch the newest version of each match is merged into ``matches`` and invalid files
are recorded in ``match_files_quarantine``.  The starters and the counts are then derived from
``matches`` as a whole.  Nothing depends on what earlier batches did or on their numbers, so
the tables come out the same when batch jobs write them too, when the stream starts over with
a new checkpoint, and when a batch runs again after a stop between any two writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import lineups
from touchline.plans.matches import current_matches, load_matches, match_records
from touchline.sinks import tables
from touchline.sources.files import stream_keyed_json_files
from touchline.streaming.sources import landing_stream, saved_table
from touchline.workspace import Workspace

STARTERS = "all_starting_players"
COUNTS = "all_starting_players_agg_2"


def process_batch(ws: Workspace, files: DataFrame, batch_id: int, spread: bool = True) -> None:
    """Merge one batch of files; ``batch_id`` has no influence on the result."""
    matches = load_matches(ws, files, quarantine="append", spread=spread)
    starters = lineups.flatten_starters(matches)
    tables.publish(ws, starters, STARTERS)
    tables.publish(ws, lineups.appearance_counts(starters), COUNTS)


def start_lineup_stream(ws: Workspace, root: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over landing table ``match_files``; returns the StreamingQuery."""
    return _start(ws, landing_stream(ws.spark, root, "match_files", max_files_per_trigger), "lineups", available_now)


def start_lineup_file_stream(
    ws: Workspace, folder: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the stream over a folder of JSON match files; returns the StreamingQuery."""
    stream = stream_keyed_json_files(ws.spark, folder, max_files_per_trigger)
    return _start(ws, stream, "lineup_files", available_now, spread=False)


def _start(ws: Workspace, stream: DataFrame, name: str, available_now: bool, spread: bool = True):
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(ws, df, bid, spread)).option(
        "checkpointLocation", ws.stream_checkpoint(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _starters(files: DataFrame) -> DataFrame:
    return lineups.flatten_starters(current_matches(match_records(files)))


def _run(spark: SparkSession, root: str, scope: str) -> Workspace:
    ws = Workspace.open(spark, scope=scope, source=root)
    start_lineup_stream(ws, root).awaitTermination()
    return ws


def stream_starters(spark: SparkSession, root: str) -> DataFrame:
    """Run the match file stream over ``root`` and return ``all_starting_players``."""
    ws = _run(spark, root, "lineup_stream_starters")
    return saved_table(ws, STARTERS, "match_files", _starters)


def stream_appearance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the match file stream over ``root`` and return ``all_starting_players_agg_2``."""
    ws = _run(spark, root, "lineup_stream_counts")
    return saved_table(ws, COUNTS, "match_files", lambda files: lineups.appearance_counts(_starters(files)))
