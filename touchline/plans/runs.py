"""Scheduled runs: the full lineup run, restarts after a stop, and the run log.

``execution_logs`` records every run of the two loading jobs (``roster_ingest``
and ``lineup_run``): start and end instants, status, and for succeeded runs the
high-water mark ``max_eh3_timestamp`` (the latest roster event time consumed).
A restart resumes from the last succeeded run; failed and stopped runs are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.plans import matches as match_plans
from touchline.plans import reports
from touchline.plans.matches import CURRENT_MATCHES_SQL
from touchline.plans.roster import CURRENT_ROSTER_SQL, current_roster, read_record_csv
from touchline.sinks import buckets, tables
from touchline.sources import files, landing
from touchline.sources.keyed_json import entry_rows
from touchline.workspace import Workspace

LOG_COLUMNS = [f.name for f in landing.EXECUTION_LOGS_SCHEMA.fields]
LINEUP_JOB = "lineup_run"
ROSTER_JOB = "roster_ingest"


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def log_row(
    logs: DataFrame,
    job_name: str,
    started_at: datetime,
    finished_at: datetime,
    status: str,
    high_water: DataFrame | None,
) -> DataFrame:
    """The one execution_logs row for a run.

    ``run_id`` is 1 + the largest run id so far; ``high_water`` is a one-column
    frame whose maximum becomes ``max_eh3_timestamp`` (for succeeded runs).  Both
    maxima come out of one aggregation over a union, with no join.
    """
    ids = logs.select(F.col("run_id"), F.lit(None).cast("timestamp").alias("hw"))
    if high_water is not None and status == "succeeded":
        marks = high_water.select(F.lit(None).cast("bigint").alias("run_id"), F.col(high_water.columns[0]).alias("hw"))
        ids = ids.unionByName(marks)
    agg = ids.agg(F.max("run_id").alias("last_id"), F.max("hw").alias("hw"))
    return agg.select(
        (F.coalesce(F.col("last_id"), F.lit(0)) + 1).cast("bigint").alias("run_id"),
        F.lit(job_name).alias("job_name"),
        F.lit(started_at).cast("timestamp").alias("exec_started_timestamp"),
        F.lit(finished_at).cast("timestamp").alias("exec_finished_timestamp"),
        (F.col("hw") if status == "succeeded" else F.lit(None).cast("timestamp")).alias("max_eh3_timestamp"),
        F.lit(status).alias("status"),
    )


def record_run(
    ws: Workspace,
    job_name: str,
    started_at: datetime,
    status: str,
    high_water: DataFrame | None = None,
) -> DataFrame:
    """Append one row to table ``execution_logs`` and return that row."""
    logs = ws.spark.table(ws.table("execution_logs"))
    row = log_row(logs, job_name, started_at, now_utc(), status, high_water)
    collected = row.collect()
    fixed = ws.spark.createDataFrame(collected, row.schema)
    tables.append(ws, fixed, "execution_logs")
    return fixed


def watched(records: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``records``, and a function that gives their latest enqueue time once something was written from them.

    The time is noted while the rows pass by, so the log needs no second scan.
    """
    seen = Observation()
    latest = F.max(F.unix_micros("event_enqueued_utc_time"))

    def high_water() -> DataFrame:
        micros = F.lit(seen.get["latest"]).cast("bigint")
        return records.sparkSession.range(1).select(F.timestamp_micros(micros).alias("event_enqueued_utc_time"))

    return records.observe(seen, latest.alias("latest")), high_water


def seed_log(ws: Workspace, history: DataFrame) -> None:
    """Create ``execution_logs`` from the delivered history when the workspace has none."""
    if not ws.exists("execution_logs"):
        tables.publish(ws, history.select(*LOG_COLUMNS), "execution_logs")


def resume_mark(logs: DataFrame, job_name: str, column: str) -> DataFrame:
    """One row, one column ``mark``: greatest ``column`` over the job's succeeded runs (NULL if none)."""
    return logs.where((F.col("job_name") == job_name) & (F.col("status") == "succeeded")).agg(
        F.max(column).alias("mark")
    )


def history_summary(logs: DataFrame) -> DataFrame:
    """Per job: runs by status, last success start, resume mark and the last run's status."""
    ok = F.col("status") == "succeeded"
    return logs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "stopped", 1)).alias("stopped"),
        F.max(F.when(ok, F.col("exec_started_timestamp"))).alias("last_success_started"),
        F.max(F.when(ok, F.col("max_eh3_timestamp"))).alias("resume_from"),
        F.max(F.struct("exec_started_timestamp", "run_id", "status"))["status"].alias("last_run_status"),
    )


def run_lineup(
    ws: Workspace, player_info: DataFrame, match_files: DataFrame, started_at: datetime, spread: bool = True
) -> DataFrame:
    """The scheduled lineup run; returns the saved top 10.

    Writes players_only, the match file quarantine, matches (upsert),
    all_starting_players, all_starting_players_agg_2, the view
    players_only_join_removed_nulls and top10_most_played, then appends a
    succeeded run to execution_logs.  Every step replaces its table with rows
    computed from the inputs, so a run started again after a stop ends with the
    same tables.  A failing run logs status 'failed' and re-raises.  ``spread`` is that of
    :func:`~touchline.plans.matches.load_matches`.
    """
    try:
        tables.require_nonempty({"player_info": player_info, "match_files": match_files})
        records, high_water = watched(player_info)
        roster = tables.publish(ws, current_roster(records), "players_only")
        current = match_plans.load_matches(ws, match_files, spread=spread)
        starters = lineups.flatten_starters(current)
        tables.publish(ws, starters, "all_starting_players")
        counts = tables.publish(ws, lineups.appearance_counts(starters), "all_starting_players_agg_2")
        with_games = reports.roster_with_games(roster, counts)
        with_games.createOrReplaceTempView("players_only_join_removed_nulls")
        top = tables.publish(ws, reports.most_played(roster, counts, 10), "top10_most_played")
        for name in ("top10_most_played", "all_starting_players_agg_2", "all_starting_players"):
            tables.describe_columns(ws.spark, ws.table(name))
    except Exception:
        if ws.exists("execution_logs"):
            record_run(ws, LINEUP_JOB, started_at, "failed")
        raise
    record_run(ws, LINEUP_JOB, started_at, "succeeded", high_water())
    return top


def run_lineup_from_files(ws: Workspace, roster_csv: str, match_folder: str, multi_line: bool = False) -> DataFrame:
    """The lineup run over plain files: roster records as CSV and a folder of JSON match files.

    Writes the tables of :func:`run_lineup` and returns the roster rows of players who started,
    with their games.  ``multi_line`` is needed when roster values hold line breaks.
    """
    started = now_utc()
    seed_log(ws, ws.spark.createDataFrame([], landing.EXECUTION_LOGS_SCHEMA))
    records = read_record_csv(ws.spark, roster_csv, multi_line)
    run_lineup(ws, records, files.read_keyed_json_files(ws.spark, match_folder), started, spread=False)
    saved = [ws.spark.table(ws.table(name)) for name in ("players_only", "all_starting_players_agg_2")]
    return reports.roster_with_games(*saved)


# --- jobs over the landing tables -------------------------------------------------


def lineup_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole lineup job over the landing tables under ``root``."""
    started = now_utc()
    ws = Workspace.open(spark, source=root)
    seed_log(ws, landing.execution_logs(spark, root))
    top = run_lineup(ws, landing.player_info(spark, root), landing.match_files(spark, root), started)
    return top.orderBy(F.col("play_rank"))


def execution_log_append(spark: SparkSession, root: str, started_at: datetime | None = None) -> DataFrame:
    """Append a succeeded lineup run to ``execution_logs`` and return the appended row."""
    started = started_at or now_utc()
    ws = Workspace.open(spark, scope="log_append", source=root)
    seed_log(ws, landing.execution_logs(spark, root))
    marks = landing.player_info(spark, root).select("event_enqueued_utc_time")
    return record_run(ws, LINEUP_JOB, started, "succeeded", marks)


def run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return history_summary(landing.execution_logs(spark, root))


def nonempty_guard(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the two inputs; raises before anything is written if one is empty."""
    return tables.require_rows(
        {"player_info": landing.player_info(spark, root), "match_files": landing.match_files(spark, root)}
    )


def roster_since_last_run(spark: SparkSession, root: str) -> DataFrame:
    """Load only roster records enqueued after the last succeeded roster run's high-water mark.

    The workspace's ``players_only`` starts as the roster the last succeeded run
    left (records enqueued up to the mark); the new records are merged into it by
    ``_c0``, a stored row being replaced only by a later ``enqueued_at``.  A
    roster_ingest run is logged with the latest enqueue time read.
    """
    started = now_utc()
    ws = Workspace.open(spark, scope="roster_restart", source=root)
    seed_log(ws, landing.execution_logs(spark, root))
    logs = spark.table(ws.table("execution_logs"))
    mark = resume_mark(logs, ROSTER_JOB, "max_eh3_timestamp").first()["mark"]
    records = landing.player_info(spark, root)
    if not ws.exists("players_only"):
        before = records if mark is None else records.where(F.col("event_enqueued_utc_time") <= F.lit(mark))
        tables.publish(ws, current_roster(before.where(F.lit(mark is not None))), "players_only")
    new = records if mark is None else records.where(F.col("event_enqueued_utc_time") > F.lit(mark))
    records, high_water = watched(new)
    increment = tables.publish(ws, current_roster(records), "players_increment")
    tables.upsert(ws, increment, "players_only", "_c0", ["enqueued_at"])
    record_run(ws, ROSTER_JOB, started, "succeeded", high_water())
    return increment


def match_files_since_last_run(spark: SparkSession, root: str) -> DataFrame:
    """Load only match files modified after the last succeeded lineup run started.

    ``matches`` starts as the matches of the files the last succeeded run could
    see; the new files are validated (invalid ones quarantined) and their current
    matches upserted, never replacing a version from a later file.
    """
    started = now_utc()
    ws = Workspace.open(spark, scope="lineup_restart", source=root)
    seed_log(ws, landing.execution_logs(spark, root))
    logs = spark.table(ws.table("execution_logs"))
    mark = resume_mark(logs, LINEUP_JOB, "exec_started_timestamp").first()["mark"]
    delivered = landing.match_files(spark, root)
    if not ws.exists("matches") and mark is not None:
        old = delivered.where(F.col("modified_at") <= F.lit(mark))
        old = match_plans.match_records(old).select(*match_plans.MATCH_COLUMNS)
        buckets.upsert(ws, old, "matches", "match_id", match_plans.VERSION_ORDER)
    new = delivered if mark is None else delivered.where(F.col("modified_at") > F.lit(mark))
    documents = match_plans.stored_documents(new)
    tables.upsert(ws, match_plans.invalid_files(documents), "match_files_quarantine", "file_path", ["modified_at"])
    increment = tables.publish(ws, match_plans.current_matches(entry_rows(documents)), "matches_increment")
    buckets.upsert(ws, increment, "matches", "match_id", match_plans.VERSION_ORDER)
    record_run(ws, LINEUP_JOB, started, "succeeded", landing.player_info(spark, root).select("event_enqueued_utc_time"))
    return increment


# --- expected results as SQL (DuckDB dialect) over the landing tables; the tests compare -----

HISTORY_SUMMARY_SQL = """
SELECT job_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'stopped') AS stopped,
       max(exec_started_timestamp) FILTER (WHERE status = 'succeeded') AS last_success_started,
       max(max_eh3_timestamp) FILTER (WHERE status = 'succeeded') AS resume_from,
       arg_max(status, (exec_started_timestamp, run_id)) AS last_run_status
FROM execution_logs GROUP BY job_name
"""

NONEMPTY_SQL = """
SELECT 'player_info' AS table_name, count(*) AS row_count, count(*) > 0 AS ok FROM player_info
UNION ALL
SELECT 'match_files', count(*), count(*) > 0 FROM match_files
"""

ROSTER_SINCE_LAST_RUN_SQL = CURRENT_ROSTER_SQL.replace(
    "FROM player_info)",
    """FROM player_info
       WHERE event_enqueued_utc_time > COALESCE(
         (SELECT max(max_eh3_timestamp) FROM execution_logs
          WHERE job_name = 'roster_ingest' AND status = 'succeeded'), TIMESTAMPTZ '0001-01-01 00:00:00+00'))""",
)

MATCHES_SINCE_LAST_RUN_SQL = CURRENT_MATCHES_SQL.replace(
    "FROM match_files",
    """FROM match_files
WHERE modified_at > COALESCE((SELECT max(exec_started_timestamp) FROM execution_logs
                              WHERE job_name = 'lineup_run' AND status = 'succeeded'),
                             TIMESTAMPTZ '0001-01-01 00:00:00+00')""",
)
