"""Roster jobs: from the roster record stream to the current roster table.

``player_info`` holds every delivered roster record.  A record restates a
player's whole row, later records of the same ``_c0`` are updates, and some
records are delivered twice or processed late.  The current roster keeps, per
``_c0``, the record that comes last in *record order*: greatest enqueue time,
then greatest processing time, then the smallest (player_name, team, birthday,
position, partition_id), NULL first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import BIRTHDAY_FORMATS, parse_birthday, strip_blanks, unreadable_birthday
from touchline.functions.names import fold_name
from touchline.operators.latest import newest_first, pick_per_key
from touchline.operators.sequence import previous_within_key
from touchline.sinks import tables
from touchline.sources import files, landing
from touchline.workspace import Workspace, stored_once

ROSTER_COLUMNS = ["_c0", "player_name", "team", "birthday", "position", "enqueued_at"]
RECORD_COLUMNS = [f.name for f in landing.PLAYER_INFO_SCHEMA.fields]
TIE_BREAK = ["player_name", "team", "birthday", "position", "partition_id"]

# Instants used when a roster comparison job is run without explicit arguments.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_CHANGES_FROM = datetime(2024, 7, 1, tzinfo=timezone.utc)
DEFAULT_CHANGES_TO = datetime(2025, 7, 1, tzinfo=timezone.utc)


def record_order() -> list[Column | str]:
    """Sort key under ``min`` that puts the latest record of a player first."""
    return [
        newest_first("event_enqueued_utc_time"),
        newest_first("event_processed_utc_time"),
        *TIE_BREAK,
    ]


def typed_roster(latest: DataFrame) -> DataFrame:
    """Roster columns from chosen records: birthday parsed, enqueue time kept."""
    return latest.select(
        "_c0",
        "player_name",
        "team",
        parse_birthday(F.col("birthday")).alias("birthday"),
        "position",
        F.col("event_enqueued_utc_time").alias("enqueued_at"),
    )


def current_roster(records: DataFrame) -> DataFrame:
    """One row per ``_c0`` from its latest record; names and teams copied unchanged."""
    return typed_roster(pick_per_key(records.select(*RECORD_COLUMNS), "_c0", record_order(), take="min"))


def roster_as_of(records: DataFrame, at: datetime | Column) -> DataFrame:
    """The current roster over the records enqueued at or before ``at``."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return current_roster(records.where(F.col("event_enqueued_utc_time") <= at_col))


def roster_changes(records: DataFrame, t1: datetime, t2: datetime) -> DataFrame:
    """Players added or changed between the rosters as of ``t1`` and ``t2``.

    Both rosters come out of one aggregation over ``_c0`` with two conditional
    picks, so the records are shuffled once and no join is needed.
    """
    enq = F.col("event_enqueued_utc_time")
    order = record_order()
    named = {o for o in order if isinstance(o, str)}
    rest = [c for c in RECORD_COLUMNS if c not in named]
    record = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in rest],
    )
    both = records.select(*RECORD_COLUMNS).groupBy("_c0").agg(
        F.min(F.when(enq <= F.lit(t1).cast("timestamp"), record)).alias("a"),
        F.min(F.when(enq <= F.lit(t2).cast("timestamp"), record)).alias("b"),
    ).where(F.col("b").isNotNull())
    a = F.col("a")
    b = F.col("b")
    a_birthday = parse_birthday(a["birthday"])
    b_birthday = parse_birthday(b["birthday"])
    same = (
        a["player_name"].eqNullSafe(b["player_name"])
        & a["team"].eqNullSafe(b["team"])
        & a_birthday.eqNullSafe(b_birthday)
        & a["position"].eqNullSafe(b["position"])
    )
    change = F.when(a.isNull(), "added").when(~same, "updated")
    return both.select(
        "_c0",
        change.alias("change"),
        b["player_name"].alias("player_name"),
        b["team"].alias("team"),
        b_birthday.alias("birthday"),
        b["position"].alias("position"),
        b["event_enqueued_utc_time"].alias("enqueued_at"),
    ).where(F.col("change").isNotNull())


def team_changes(records: DataFrame) -> DataFrame:
    """Every change of team in each player's record history (transfers).

    Exact repeats are removed with a grouping on all columns; each record's
    predecessor in record order comes from a global sort
    (:func:`~touchline.operators.sequence.previous_within_key`), so a player
    record id with a very long history is spread over many tasks.
    """
    distinct = records.select(*RECORD_COLUMNS).distinct()
    order = [
        F.col("event_enqueued_utc_time").asc(),
        F.col("event_processed_utc_time").asc(),
        *[F.col(c).asc_nulls_first() for c in TIE_BREAK],
    ]
    seq = previous_within_key(distinct, "_c0", order, ["team"])
    changed = F.col("has_prev") & ~F.col("prev_team").eqNullSafe(F.col("team"))
    return seq.where(changed).select(
        "_c0",
        "seq",
        "player_name",
        F.col("prev_team").alias("old_team"),
        F.col("team").alias("new_team"),
        F.col("event_enqueued_utc_time").alias("changed_at"),
    )


HELD_COLUMNS = ["player_name", "team", "birthday", "position"]


def roster_history(records: DataFrame) -> DataFrame:
    """Each player's name, team, birthday and position with the period ``[valid_from, valid_to)`` they held.

    Records take their place by enqueue time, however late they were processed.  A record that
    restates the values in force opens no new period; the last period has no ``valid_to``.
    """
    instants = pick_per_key(
        records.select(*RECORD_COLUMNS), ["_c0", "event_enqueued_utc_time"], record_order(), take="min"
    )
    rows = typed_roster(instants).withColumnRenamed("enqueued_at", "valid_from")
    seen = previous_within_key(rows, "_c0", [F.col("valid_from").asc()], HELD_COLUMNS)
    same = F.col("has_prev")
    for c in HELD_COLUMNS:
        same = same & F.col(f"prev_{c}").eqNullSafe(F.col(c))
    starts = seen.where(~same).select("_c0", "valid_from", *HELD_COLUMNS)
    # Read from the newest period back, the preceding row is the one that follows in time.
    ends = previous_within_key(starts, "_c0", [F.col("valid_from").desc()], ["valid_from"])
    return ends.select("_c0", "valid_from", F.col("prev_valid_from").alias("valid_to"), *HELD_COLUMNS)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Distinct records with no name or an unreadable birthday, one row per reason."""
    distinct = records.select(*RECORD_COLUMNS).distinct()
    reasons = F.array_compact(
        F.array(
            F.when(F.col("player_name").isNull(), F.lit("null_name")),
            F.when(unreadable_birthday(F.col("birthday")), F.lit("bad_birthday")),
        )
    )
    return distinct.select(*RECORD_COLUMNS, F.explode(reasons).alias("reason"))


def birthday_layouts(records: DataFrame) -> DataFrame:
    """Distinct records per birthday text layout, with the number of player record ids.

    Layouts: 'iso' (yyyy-MM-dd), 'day_month_year' (dd/MM/yyyy), 'iso_with_time'
    (yyyy-MM-dd HH:mm:ss), 'blank', 'missing' (NULL) and 'unreadable'.
    """
    text = strip_blanks(F.col("birthday"))
    layout = (
        F.when(F.col("birthday").isNull(), "missing")
        .when(F.length(text) == 0, "blank")
        .when(F.try_to_date(text, BIRTHDAY_FORMATS[0]).isNotNull(), "iso")
        .when(F.try_to_date(text, BIRTHDAY_FORMATS[1]).isNotNull(), "day_month_year")
        .when(F.try_to_date(text, BIRTHDAY_FORMATS[2]).isNotNull(), "iso_with_time")
        .otherwise("unreadable")
    )
    distinct = records.select(*RECORD_COLUMNS).distinct()
    return distinct.groupBy(layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_c0").alias("players")
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records delivered more than once, identical in every column, with their copies."""
    return (
        records.select(*RECORD_COLUMNS)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_events(records: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per stream partition: records processed more than the threshold after enqueue."""
    delay_us = F.unix_micros("event_processed_utc_time") - F.unix_micros("event_enqueued_utc_time")
    return (
        records.where(delay_us > threshold_seconds * 1_000_000)
        .groupBy("partition_id")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def stream_positions(records: DataFrame) -> DataFrame:
    """Per stream partition: rows read and the latest enqueue and processing times."""
    return records.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("event_enqueued_utc_time").alias("max_enqueued"),
        F.max("event_processed_utc_time").alias("max_processed"),
    )


def latest_times(records: DataFrame) -> DataFrame:
    """Latest enqueue and processing time over all records (NULL when there are none)."""
    return records.agg(
        F.max("event_enqueued_utc_time").alias("max_enqueued"),
        F.max("event_processed_utc_time").alias("max_processed"),
    )


def name_variants(records: DataFrame) -> DataFrame:
    """Folded spellings with at least two exact spellings among all records."""
    names = records.where(F.col("player_name").isNotNull()).select("player_name").distinct()
    folded = names.withColumn("folded_name", fold_name(F.col("player_name")))
    return (
        folded.groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list("player_name")).alias("spelling_list"),
        )
        .where(F.col("spellings") >= 2)
    )


# --- jobs over the landing tables -------------------------------------------------


def ingest(ws: Workspace, records: DataFrame) -> DataFrame:
    """Write the current roster as table ``players_only`` (replacing earlier rows)."""
    return tables.publish(ws, current_roster(records), "players_only")


ROSTER_CSV_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("position", T.StringType()),
])


def ingest_roster_csv(ws: Workspace, path: str, view: str = "players_only_csv") -> DataFrame:
    """Load a roster export delivered as CSV (header row, UTF-8) into ``players_only``.

    The columns are declared, so no inference pass runs; birthdays are read with
    the same layouts as the record stream.  The rows are bound to a session
    view and published as the table.  An export has no enqueue time, so
    ``enqueued_at`` is NULL.
    """
    raw = files.read_csv(ws.spark, path, ROSTER_CSV_SCHEMA)
    typed = raw.select(
        "_c0",
        "player_name",
        "team",
        parse_birthday(F.col("birthday")).alias("birthday"),
        "position",
        F.lit(None).cast("timestamp").alias("enqueued_at"),
    )
    typed.createOrReplaceTempView(view)
    return tables.publish(ws, typed, "players_only")


def read_record_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Roster records delivered as CSV, typed like those of the stream.

    Columns are found by their header names, in any order; instants are ISO text with an offset.
    """
    raw = files.read_csv_text(spark, path, multi_line)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in landing.PLAYER_INFO_SCHEMA.fields])


def ingest_record_csv(ws: Workspace, path: str, multi_line: bool = False) -> DataFrame:
    """Load roster records delivered as CSV into ``players_only``."""
    saved = ingest(ws, read_record_csv(ws.spark, path, multi_line))
    tables.describe_columns(ws.spark, ws.table("players_only"))
    return saved


def ingest_damaged_csv(ws: Workspace, path: str, multi_line: bool = False) -> DataFrame:
    """Load roster records delivered as CSV into ``players_only``, setting damaged records aside.

    A record with a missing or extra field, or with a number or instant that cannot be read, goes to table
    ``roster_csv_quarantine`` with its text and the reason; all others are loaded.  The files are
    parsed once, so every record ends up in one of the two tables.
    """
    schema = landing.PLAYER_INFO_SCHEMA
    header = files.read_csv_text(ws.spark, path, multi_line).columns
    records = stored_once(files.read_csv_records(ws.spark, path, schema, multi_line), "roster_csv_records")
    good = F.col(files.RECORD_TEXT).isNull()
    reason = files.damage(schema, header)
    bad = records.where(~good).select(F.col(files.RECORD_TEXT).alias("record"), reason.alias("reason"))
    tables.publish(ws, bad, "roster_csv_quarantine")
    return ingest(ws, records.where(good).drop(files.RECORD_TEXT))


def roster_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the roster records under ``root`` into ``players_only`` and return the saved table."""
    ws = Workspace.open(spark, source=root)
    saved = ingest(ws, landing.player_info(spark, root))
    tables.describe_columns(spark, ws.table("players_only"))
    return saved


def describe_players_table(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of the saved ``players_only`` table."""
    ws = Workspace.open(spark, source=root)
    ingest(ws, landing.player_info(spark, root))
    return tables.describe_columns(spark, ws.table("PLAYERS_ONLY"))


def create_players_table_once(spark: SparkSession, root: str) -> DataFrame:
    """Create ``players_only`` only when absent; raise and keep the stored rows otherwise.

    Runs in a workspace of its own unless a shared database is configured.
    """
    ws = Workspace.open(spark, scope="create_once", source=root)
    return tables.create_once(ws, current_roster(landing.player_info(spark, root)), "players_only")


def roster_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be used as delivered, written to ``roster_quarantine``."""
    ws = Workspace.open(spark, source=root)
    return tables.publish(ws, quarantine_records(landing.player_info(spark, root)), "roster_quarantine")


def roster_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_deliveries(landing.player_info(spark, root))


def roster_birthday_layouts(spark: SparkSession, root: str) -> DataFrame:
    return birthday_layouts(landing.player_info(spark, root))


def late_roster_events(spark: SparkSession, root: str) -> DataFrame:
    return late_events(landing.player_info(spark, root))


def latest_enqueued_time(spark: SparkSession, root: str) -> DataFrame:
    return latest_times(landing.player_info(spark, root))


def roster_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return name_variants(landing.player_info(spark, root))


def roster_as_of_default(spark: SparkSession, root: str) -> DataFrame:
    """The roster as it stood at 2025-01-01 00:00 UTC."""
    return roster_as_of(landing.player_info(spark, root), DEFAULT_AS_OF)


def roster_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Players added or changed between 2024-07-01 and 2025-07-01 (UTC)."""
    return roster_changes(landing.player_info(spark, root), DEFAULT_CHANGES_FROM, DEFAULT_CHANGES_TO)


def roster_team_changes(spark: SparkSession, root: str) -> DataFrame:
    return team_changes(landing.player_info(spark, root))


def roster_history_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_history(landing.player_info(spark, root))


def stream_partition_positions(spark: SparkSession, root: str) -> DataFrame:
    return stream_positions(landing.player_info(spark, root))


# --- expected results as SQL (DuckDB dialect) over the landing tables; the tests compare -----

CURRENT_ROSTER_SQL = """
SELECT _c0, player_name, team,
       CAST(COALESCE(TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d'),
                     TRY_STRPTIME(TRIM(birthday), '%d/%m/%Y'),
                     TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d %H:%M:%S')) AS DATE) AS birthday,
       position, event_enqueued_utc_time AS enqueued_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY _c0
           ORDER BY event_enqueued_utc_time DESC, event_processed_utc_time DESC,
                    player_name ASC NULLS FIRST, team ASC NULLS FIRST, birthday ASC NULLS FIRST,
                    position ASC NULLS FIRST, partition_id ASC NULLS FIRST) AS rn
  FROM player_info)
WHERE rn = 1
"""

ROSTER_AS_OF_SQL = CURRENT_ROSTER_SQL.replace(
    "FROM player_info)", "FROM player_info WHERE event_enqueued_utc_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)

ROSTER_CHANGES_SQL = f"""
WITH a AS ({CURRENT_ROSTER_SQL.replace("FROM player_info)", "FROM player_info WHERE event_enqueued_utc_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00')")}),
     b AS ({CURRENT_ROSTER_SQL.replace("FROM player_info)", "FROM player_info WHERE event_enqueued_utc_time <= TIMESTAMPTZ '2025-07-01 00:00:00+00')")})
SELECT b._c0, CASE WHEN a._c0 IS NULL THEN 'added' ELSE 'updated' END AS change,
       b.player_name, b.team, b.birthday, b.position, b.enqueued_at
FROM b LEFT JOIN a ON a._c0 = b._c0
WHERE a._c0 IS NULL
   OR a.player_name IS DISTINCT FROM b.player_name OR a.team IS DISTINCT FROM b.team
   OR a.birthday IS DISTINCT FROM b.birthday OR a.position IS DISTINCT FROM b.position
"""

TEAM_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_info),
s AS (
  SELECT *, row_number() OVER w AS seq, lag(team) OVER w AS old_team
  FROM d
  WINDOW w AS (PARTITION BY _c0 ORDER BY event_enqueued_utc_time, event_processed_utc_time,
               player_name NULLS FIRST, team NULLS FIRST, birthday NULLS FIRST, position NULLS FIRST,
               partition_id NULLS FIRST))
SELECT _c0, CAST(seq AS INT) AS seq, player_name, old_team, team AS new_team, event_enqueued_utc_time AS changed_at
FROM s WHERE seq > 1 AND old_team IS DISTINCT FROM team
"""

ROSTER_HISTORY_SQL = """
WITH typed AS (
  SELECT _c0, event_enqueued_utc_time AS valid_from, player_name, team,
         CAST(COALESCE(TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d'),
                       TRY_STRPTIME(TRIM(birthday), '%d/%m/%Y'),
                       TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d %H:%M:%S')) AS DATE) AS birthday,
         position
  FROM player_info
  QUALIFY row_number() OVER (
            PARTITION BY _c0, event_enqueued_utc_time
            ORDER BY event_processed_utc_time DESC, player_name NULLS FIRST, team NULLS FIRST,
                     birthday NULLS FIRST, position NULLS FIRST, partition_id NULLS FIRST) = 1),
starts AS (
  SELECT * FROM typed
  WINDOW w AS (PARTITION BY _c0 ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1
       OR lag(player_name) OVER w IS DISTINCT FROM player_name OR lag(team) OVER w IS DISTINCT FROM team
       OR lag(birthday) OVER w IS DISTINCT FROM birthday OR lag(position) OVER w IS DISTINCT FROM position)
SELECT _c0, valid_from, lead(valid_from) OVER (PARTITION BY _c0 ORDER BY valid_from) AS valid_to,
       player_name, team, birthday, position
FROM starts
"""

QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_info)
SELECT *, 'null_name' AS reason FROM d WHERE player_name IS NULL
UNION ALL
SELECT *, 'bad_birthday' AS reason FROM d
WHERE LENGTH(TRIM(birthday)) > 0
  AND COALESCE(TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d'), TRY_STRPTIME(TRIM(birthday), '%d/%m/%Y'),
               TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d %H:%M:%S')) IS NULL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT *, count(*) AS copies FROM player_info GROUP BY ALL HAVING count(*) >= 2
"""

LATE_EVENTS_SQL = """
SELECT partition_id, count(*) AS late_rows,
       max(CAST(floor((epoch_us(event_processed_utc_time) - epoch_us(event_enqueued_utc_time)) / 1000000) AS BIGINT))
         AS max_delay_seconds
FROM player_info
WHERE epoch_us(event_processed_utc_time) - epoch_us(event_enqueued_utc_time) > 3600000000
GROUP BY partition_id
"""

LATEST_TIMES_SQL = """
SELECT max(event_enqueued_utc_time) AS max_enqueued, max(event_processed_utc_time) AS max_processed FROM player_info
"""

STREAM_POSITIONS_SQL = """
SELECT partition_id, count(*) AS rows, max(event_enqueued_utc_time) AS max_enqueued,
       max(event_processed_utc_time) AS max_processed
FROM player_info GROUP BY partition_id
"""

BIRTHDAY_LAYOUTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_info)
SELECT CASE WHEN birthday IS NULL THEN 'missing'
            WHEN LENGTH(TRIM(birthday)) = 0 THEN 'blank'
            WHEN TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN TRY_STRPTIME(TRIM(birthday), '%d/%m/%Y') IS NOT NULL THEN 'day_month_year'
            WHEN TRY_STRPTIME(TRIM(birthday), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_with_time'
            ELSE 'unreadable' END AS layout,
       count(*) AS records, count(DISTINCT _c0) AS players
FROM d GROUP BY 1
"""
