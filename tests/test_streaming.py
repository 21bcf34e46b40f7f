"""Streaming jobs over a landing folder split into several files, in several batches."""

import datetime as dt
import os
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duckdb_over, rows_of_duckdb, rows_of_spark
from touchline.plans import appearances, matches, roster
from touchline.sources import landing
from touchline.streaming import lineups as lineup_stream
from touchline.streaming import roster as roster_stream
from touchline.workspace import Workspace


def split_table(src, dst_dir, name, parts, reverse=False):
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for j, i in enumerate(order):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dst_dir}/{name}_{j:03d}.parquet")


def test_roster_stream_equals_batch_and_restarts(spark, data_dir, scratch):
    src = data_dir / "sf0.01"
    folder = scratch / "roster_stream_in"
    folder.mkdir()
    split_table(src / "player_info.parquet", folder, "player_info", 4, reverse=True)
    ws = Workspace.open(spark, scope="roster_stream_test")
    roster_stream.start_roster_upsert(ws, str(folder), max_files_per_trigger=1).awaitTermination()
    first = rows_of_spark(spark.table(ws.table("players_only")))
    roster_stream.start_roster_upsert(ws, str(folder), max_files_per_trigger=1).awaitTermination()
    assert rows_of_spark(spark.table(ws.table("players_only"))) == first
    assert first == rows_of_spark(roster.current_roster(landing.player_info(spark, str(src))))


def test_lineup_stream_equals_batch_and_replay_is_harmless(spark, data_dir, scratch):
    src = data_dir / "sf0.01"
    folder = scratch / "lineup_stream_in"
    folder.mkdir()
    split_table(src / "match_files.parquet", folder, "match_files", 5, reverse=True)
    ws = Workspace.open(spark, scope="lineup_stream_test")
    lineup_stream.start_lineup_stream(ws, str(folder), max_files_per_trigger=2).awaitTermination()
    batch_starters = appearances.starters_from_files(landing.match_files(spark, str(src)))
    assert rows_of_spark(spark.table(ws.table("all_starting_players"))) == rows_of_spark(batch_starters)
    counts = batch_starters.groupBy("player_name").count().withColumnRenamed("count", "played_games")
    assert rows_of_spark(spark.table(ws.table("all_starting_players_agg_2"))) == rows_of_spark(counts)
    # A batch delivered again (as after a failure) changes nothing.
    last = spark.read.parquet(str(folder / "match_files_004.parquet"))
    lineup_stream.process_batch(ws, last, 10_000)
    assert rows_of_spark(spark.table(ws.table("all_starting_players_agg_2"))) == rows_of_spark(counts)

    # Batch jobs have filled the tables before, and a stream with a new checkpoint counts from 0.
    shared = Workspace.open(spark, scope="lineup_shared_test")
    matches.load_matches(shared, landing.match_files(spark, str(src)))
    for batch_id in (0, 0):
        lineup_stream.process_batch(shared, last, batch_id)
        assert rows_of_spark(spark.table(shared.table("all_starting_players_agg_2"))) == rows_of_spark(counts)


def expected_hours(records):
    """Events and late rows per hour, row by row in order of processing time."""
    hours, seen = {}, None
    for _, together in groupby(sorted(records, key=lambda r: r[1]), key=lambda r: r[1]):
        together = [event for event, _ in together]
        for event in together:
            late = seen is not None and event < seen - dt.timedelta(hours=2)
            counts = hours.setdefault(event.replace(minute=0, second=0, microsecond=0), [0, 0])
            counts[late] += 1
        seen = max([*together, *([seen] if seen else [])])
    return {hour: tuple(counts) for hour, counts in hours.items()}


def hours_of(df):
    return {r.window_start: (r.events, r.late_dropped) for r in df.collect()}


def test_hourly_stream_counts_alike_however_it_is_cut(spark, data_dir, scratch):
    records = pq.read_table(data_dir / "sf0.001" / "player_info.parquet").sort_by("event_processed_utc_time")
    folder = scratch / "hourly_stream_in"
    folder.mkdir()
    bounds = [0, 1, records.num_rows // 3, records.num_rows // 2, records.num_rows]
    for i, (lo, hi) in enumerate(pairwise(bounds)):
        path = f"{folder}/player_info_{i:03d}.parquet"
        pq.write_table(records.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    ws = Workspace.open(spark, scope="hourly_stream_test")
    roster_stream.start_hourly_event_counts(ws, str(folder), max_files_per_trigger=1).awaitTermination()
    rows = spark.read.parquet(str(folder)).select(roster_stream.EVENT, roster_stream.ARRIVAL).collect()
    want = expected_hours([tuple(r) for r in rows])
    assert hours_of(roster_stream.hourly_counts(spark.table(ws.table(roster_stream.PROGRESS)))) == want

    watermark = max(r[0] for r in rows) - dt.timedelta(hours=2)
    closed = {hour: counts for hour, counts in want.items() if hour + dt.timedelta(hours=1) <= watermark}
    assert hours_of(spark.table(ws.table("roster_hourly_events"))) == closed != want


def test_hourly_batches_may_split_equal_times_and_run_twice(spark):
    start = dt.datetime(2024, 1, 1, 12)
    # Hours of the event and minutes of the arrival; made up for the test.
    times = [(0, 0), (5, 1), (2, 1), (4, 1), (2, 2), (3, 2), (9, 2), (6, 3), (7, 3)]
    rows = [(start + dt.timedelta(hours=h), start + dt.timedelta(minutes=m)) for h, m in times]
    schema = f"{roster_stream.EVENT} TIMESTAMP, {roster_stream.ARRIVAL} TIMESTAMP"
    for cuts in ([0, 9], [0, 2, 3, 6, 9]):
        ws = Workspace.open(spark, scope=f"hourly_cuts_{len(cuts)}")
        for batch_id, (lo, hi) in enumerate(pairwise(cuts)):
            for _ in range(2):
                roster_stream.count_hourly_batch(ws, spark.createDataFrame(rows[lo:hi], schema), batch_id)
        got = hours_of(roster_stream.hourly_counts(spark.table(ws.table(roster_stream.PROGRESS))))
        assert got == expected_hours(rows)


def test_streams_resume_with_new_files(spark, data_dir, scratch):
    import shutil

    src = data_dir / "sf0.01"
    staged = scratch / "resume_staged"
    staged.mkdir()
    split_table(src / "player_info.parquet", staged, "player_info", 4)
    split_table(src / "match_files.parquet", staged, "match_files", 4)
    folder = scratch / "resume_in"
    folder.mkdir()
    ws = Workspace.open(spark, scope="resume_test")
    for batch in (range(0, 2), range(2, 4)):
        for i in batch:
            for name in ("player_info", "match_files"):
                shutil.copy(staged / f"{name}_{i:03d}.parquet", folder / f"{name}_{i:03d}.parquet")
        roster_stream.start_roster_upsert(ws, str(folder)).awaitTermination()
        lineup_stream.start_lineup_stream(ws, str(folder)).awaitTermination()
    assert rows_of_spark(spark.table(ws.table("players_only"))) == rows_of_spark(
        roster.current_roster(landing.player_info(spark, str(src)))
    )
    batch_starters = appearances.starters_from_files(landing.match_files(spark, str(src)))
    assert rows_of_spark(spark.table(ws.table("all_starting_players"))) == rows_of_spark(batch_starters)


STREAMS = [
    roster_stream.stream_roster_upsert, roster_stream.stream_partition_high_water, roster_stream.stream_roster_hourly_events,
    lineup_stream.stream_starters, lineup_stream.stream_appearance_counts,
]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda s: s.__name__)
def test_tables_stored_as_folders_give_the_same_rows(spark, data_dir, scratch, stream):
    src = data_dir / "sf0.001"
    folder, empty = scratch / f"folders_{stream.__name__}", scratch / f"empty_{stream.__name__}"
    for name in ("player_info", "match_files"):
        (folder / f"{name}.parquet").mkdir(parents=True)
        (empty / f"{name}.parquet").mkdir(parents=True)
        split_table(src / f"{name}.parquet", folder / f"{name}.parquet", "part", 3)
    want = stream(spark, str(src))
    assert rows_of_spark(stream(spark, str(folder))) == rows_of_spark(want)
    nothing = stream(spark, str(empty))
    assert nothing.collect() == [] and nothing.columns == want.columns


def test_records_delivered_again_later_are_logged_once(spark, data_dir, scratch):
    """Also when the stream is stopped in between, and when a batch runs twice."""
    src, folder = data_dir / "sf0.001", scratch / "record_log_in"
    folder.mkdir()
    rows = pq.read_table(src / "player_info.parquet").sort_by("event_processed_utc_time")
    pq.write_table(rows, scratch / "by_arrival.parquet")
    split_table(scratch / "by_arrival.parquet", folder, "player_info", 3)
    ws = Workspace.open(spark, scope="record_log_test")
    roster_stream.start_record_log(ws, str(folder), max_files_per_trigger=1).awaitTermination()
    # Everything is delivered once more, processed later.
    moved = spark.read.parquet(str(folder)).withColumn("event_processed_utc_time", F.col("event_processed_utc_time") + F.expr("INTERVAL 9 DAYS"))
    pq.write_table(moved.toArrow(), folder / "player_info_900.parquet")
    roster_stream.start_record_log(ws, str(folder)).awaitTermination()
    roster_stream.log_new_records(ws, landing.player_info(spark, str(src)))
    want = rows_of_duckdb(duckdb_over(str(src)), roster_stream.RECORDS_ONCE_SQL)
    assert rows_of_spark(spark.table(ws.table(roster_stream.RECORD_LOG))) == want
