"""Keeping the roster current from the roster record stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.latest import pick_per_key
from touchline.operators.watermark import windowed_counts_with_late
from touchline.plans.roster import RECORD_COLUMNS, current_roster, record_order, stream_positions, typed_roster
from touchline.sinks import tables
from touchline.sources import landing
from touchline.streaming.sources import landing_stream, saved_table, start_with_state_partitions
from touchline.workspace import Workspace, default_parallelism, stored_once

EVENT, ARRIVAL = "event_enqueued_utc_time", "event_processed_utc_time"
WATERMARK_SECONDS = 2 * 3600
PROGRESS = "roster_hourly_progress"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("late_dropped", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("seen_before", T.TimestampType()),
    T.StructField("seen_at_last", T.TimestampType()),
])


def apply_latest_records(ws: Workspace, latest: DataFrame, batch_id: int) -> None:
    """Replace the roster rows of the player record ids in ``latest``.

    ``latest`` holds, per ``_c0`` touched by the micro-batch, the latest record
    seen so far (kept in the stream's state store), so late or repeated records
    never undo newer ones and a replayed batch writes the same rows again.  It is
    stored first: both uses then see the same rows, and the state is updated once.
    """
    latest = stored_once(latest, "latest_records")
    rows = typed_roster(latest)
    tables.replace_keys(ws, rows, "players_only", "_c0", latest.select("_c0"), tag=f"b{batch_id}")


def start_roster_upsert(
    ws: Workspace,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the streaming roster upsert; returns the StreamingQuery.

    A streaming aggregation keeps the latest record per ``_c0`` in the state
    store (partial aggregation per task, then a merge into the state); in update
    mode each micro-batch emits only the player record ids it changed.
    """
    stream = landing_stream(ws.spark, root, "player_info", max_files_per_trigger)
    latest = pick_per_key(stream.select(*RECORD_COLUMNS), "_c0", record_order(), take="min")
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: apply_latest_records(ws, df, bid))
        .option("checkpointLocation", ws.stream_checkpoint("roster_upsert"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, ws.spark, state_partitions or default_parallelism(ws.spark))


def start_partition_high_water(
    ws: Workspace, root: str, max_files_per_trigger: int | None = None, state_partitions: int | None = None
):
    """Per stream partition rows read and latest times, kept in ``stream_partition_positions``.

    A streaming aggregation: counts and maxima are partial-aggregated per task and
    merged into the state store, so restarts resume from the checkpointed state.
    """
    stream = landing_stream(ws.spark, root, "player_info", max_files_per_trigger)
    positions = stream_positions(stream)
    writer = (
        positions.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: tables.publish(ws, df, "stream_partition_positions", tag=f"b{bid}"))
        .option("checkpointLocation", ws.stream_checkpoint("partition_high_water"))
        .trigger(availableNow=True)
    )
    return start_with_state_partitions(writer, ws.spark, state_partitions or default_parallelism(ws.spark))


def stream_roster_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the roster stream over everything under ``root`` and return ``players_only``."""
    ws = Workspace.open(spark, scope="roster_stream", source=root)
    start_roster_upsert(ws, root).awaitTermination()
    return saved_table(ws, "players_only", "player_info", current_roster)


def stream_partition_high_water(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace.open(spark, scope="partition_stream", source=root)
    start_partition_high_water(ws, root).awaitTermination()
    return saved_table(ws, "stream_partition_positions", "player_info", stream_positions)


def count_hourly_batch(ws: Workspace, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the hourly counts and publish the windows that are closed.

    A row is late when it lies more than two hours behind the latest enqueue time of all rows
    processed before it.  For that, ``roster_hourly_progress`` keeps, besides the counts, a row
    without a window: the last processing time and the latest enqueue times before and at it.
    Batches may thus be cut anywhere, even between rows of equal processing time.  What this and
    later batches left there is set aside first, so a batch that runs again counts once.
    """
    if ws.exists(PROGRESS):
        stored = ws.spark.table(ws.table(PROGRESS)).where(F.col("batch_id") < batch_id)
    else:
        stored = ws.spark.createDataFrame([], PROGRESS_SCHEMA)
    marks = stored.where(F.col("window_start").isNull()).orderBy(F.col("batch_id").desc()).limit(1)
    just_before = F.col("last_arrival") - F.expr("INTERVAL 0.000001 SECOND")
    earlier = marks.select(
        F.inline(
            F.array(
                F.struct(just_before.alias(ARRIVAL), F.col("seen_before").alias(EVENT)),
                F.struct(F.col("last_arrival").alias(ARRIVAL), F.col("seen_at_last").alias(EVENT)),
            )
        )
    )
    counted = windowed_counts_with_late(batch, EVENT, ARRIVAL, WATERMARK_SECONDS, "1 hour", earlier)
    arrived = batch.select(ARRIVAL, EVENT).unionByName(earlier)
    last = arrived.agg(F.max(F.unix_micros(ARRIVAL))).first()[0]
    if last is None:
        return
    at_last = F.unix_micros(ARRIVAL) == last
    new_marks = arrived.agg(
        F.max(ARRIVAL).alias("last_arrival"),
        F.max(F.when(~at_last, F.col(EVENT))).alias("seen_before"),
        F.max(F.when(at_last, F.col(EVENT))).alias("seen_at_last"),
    )
    parts = [
        _window_totals(stored).withColumn("batch_id", F.lit(batch_id - 1).cast("long")),
        counted.drop("window_end").withColumn("batch_id", F.lit(batch_id).cast("long")),
        marks,
        new_marks.withColumn("batch_id", F.lit(batch_id).cast("long")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*PROGRESS_SCHEMA.names)
    progress = tables.publish(ws, rows, PROGRESS)
    seen = progress.agg(F.max(F.unix_micros(F.greatest("seen_before", "seen_at_last")))).first()[0]
    closed = F.unix_micros("window_end") <= seen - WATERMARK_SECONDS * 1_000_000
    tables.publish(ws, hourly_counts(progress).where(closed), "roster_hourly_events")


def _window_totals(progress: DataFrame) -> DataFrame:
    windows = progress.where(F.col("window_start").isNotNull())
    return windows.groupBy("window_start").agg(
        F.sum("events").alias("events"), F.sum("late_dropped").alias("late_dropped")
    )


def hourly_counts(progress: DataFrame) -> DataFrame:
    """Events and late rows of every window in ``roster_hourly_progress``, open ones included."""
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return _window_totals(progress).select("window_start", end.alias("window_end"), "events", "late_dropped")


def start_hourly_event_counts(ws: Workspace, root: str, max_files_per_trigger: int | None = None):
    """Count roster events per hour of enqueue time as they arrive, in order of processing time.

    Once the two-hour watermark passes a window's end, the window appears in ``roster_hourly_events``;
    its ``late_dropped`` may still grow.
    """
    stream = landing_stream(ws.spark, root, "player_info", max_files_per_trigger).select(ARRIVAL, EVENT)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: count_hourly_batch(ws, df, bid))
        .option("checkpointLocation", ws.stream_checkpoint("hourly_events"))
        .trigger(availableNow=True)
        .start()
    )


def stream_roster_hourly_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly event stream over everything under ``root`` and return all its windows."""
    ws = Workspace.open(spark, scope="hourly_stream", source=root)
    start_hourly_event_counts(ws, root).awaitTermination()
    if not ws.exists(PROGRESS):
        return hourly_counts(spark.createDataFrame([], PROGRESS_SCHEMA))
    return hourly_counts(spark.table(ws.table(PROGRESS)))


RECORD_LOG = "roster_record_log"


def log_new_records(ws: Workspace, batch: DataFrame) -> None:
    """Append the records of a micro-batch that ``roster_record_log`` does not hold yet.

    A record is known by all its columns but the processing time, of which the earliest in the batch is kept.
    The table itself is the memory: a repeat is found however late it comes, and a batch that runs
    again after a stop adds nothing.  Only log rows from the batch's span of enqueue times are read.
    """
    same = [c for c in RECORD_COLUMNS if c != ARRIVAL]
    records = stored_once(batch.groupBy(*same).agg(F.min(ARRIVAL).alias(ARRIVAL)).select(*RECORD_COLUMNS), "new_records")
    if ws.exists(RECORD_LOG):
        span = records.agg(F.min(EVENT).alias("first"), F.max(EVENT).alias("last")).first()
        logged = ws.spark.table(ws.table(RECORD_LOG))
        if span["first"] is not None:
            logged = logged.where(F.col(EVENT).isNull() | F.col(EVENT).between(F.lit(span["first"]), F.lit(span["last"])))
        logged = logged.select(*[F.col(c).alias(f"logged_{c}") for c in same])
        known = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"logged_{c}")) for c in same])
        records = records.join(logged, known, "left_anti")
    tables.append(ws, records, RECORD_LOG)


def start_record_log(ws: Workspace, root: str, max_files_per_trigger: int | None = None):
    """Start the stream that logs every roster record once; returns the StreamingQuery."""
    stream = landing_stream(ws.spark, root, "player_info", max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, _: log_new_records(ws, df))
        .option("checkpointLocation", ws.stream_checkpoint("record_log"))
        .trigger(availableNow=True)
        .start()
    )


def stream_roster_records_once(spark: SparkSession, root: str) -> DataFrame:
    """Run the record log over everything under ``root`` and return ``roster_record_log``."""
    ws = Workspace.open(spark, scope="record_log", source=root)
    start_record_log(ws, root).awaitTermination()
    return saved_table(ws, RECORD_LOG, "player_info", lambda records: records)


# --- expected result as SQL (DuckDB dialect) over the landing tables; the tests compare -------

RECORDS_ONCE_SQL = """
SELECT _c0, player_name, team, birthday, position, event_enqueued_utc_time,
       min(event_processed_utc_time) AS event_processed_utc_time, partition_id
FROM player_info
GROUP BY _c0, player_name, team, birthday, position, event_enqueued_utc_time, partition_id
"""
