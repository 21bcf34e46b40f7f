"""The top 10 as every earlier lineup run should have saved it.

A run reads what had arrived when it started.  Ranking all names again for every run would
take runs times names rows.  Here a name's count is kept as periods in which it did not
change, numbered by runs, so the work grows with the changes in the data.

The runs are divided into blocks of 1, 2, 4 and so on.  A period is filed under the few
blocks that make it up, a block keeps only its best names, and a run finds its top among
those of the blocks that it lies in, one of each size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.operators.latest import pick_per_key
from touchline.plans.matches import MATCH_RECORDS_SQL, match_records
from touchline.plans.reports import top_order
from touchline.plans.roster import record_order
from touchline.plans.runs import LINEUP_JOB
from touchline.sources import landing

SECONDS_A_DAY = 86_400


def successful_runs(logs: DataFrame, job_name: str = LINEUP_JOB) -> DataFrame:
    return logs.where((F.col("job_name") == job_name) & (F.col("status") == "succeeded")).select(
        "run_id", "exec_started_timestamp"
    )


def numbered_instants(runs: DataFrame) -> DataFrame:
    """The distinct start instants ``at``, numbered from 0 as ``run``, with the one before as ``since``.

    The windows see one row for each run of the job.
    """
    in_order = Window.orderBy("at")
    return runs.select(F.col("exec_started_timestamp").alias("at")).distinct().select(
        "at", (F.row_number().over(in_order) - 1).alias("run"), F.lag("at").over(in_order).alias("since")
    )


def _day(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / SECONDS_A_DAY)


def with_first_run(rows: DataFrame, arrived: str, instants: DataFrame, first_at) -> DataFrame:
    """``rows`` with ``run``, the first run that could read them; those that came after the last run are left out.

    ``first_at`` is the start of the first run.  Rows and runs meet by day.
    """
    opening = F.coalesce("since", "at")
    periods = instants.select("run", "since", "at", F.explode(F.sequence(_day(opening), _day(F.col("at")))).alias("day"))
    day = F.greatest(_day(F.col(arrived)), _day(F.lit(first_at).cast("timestamp")))
    in_time = (F.col(arrived) <= F.col("at")) & (F.col("since").isNull() | (F.col(arrived) > F.col("since")))
    return rows.join(periods, (day == F.col("day")) & in_time).select(*rows.columns, "run")


def _changes(periods: DataFrame, starts: int, held: int) -> DataFrame:
    """What a name gains at the start of each period (``run``) and loses at its end (``until``, NULL if open)."""
    ends = F.array(*[
        F.struct(F.col(at).alias("run"), F.lit(sign * starts).alias("starts"), F.lit(sign * held).alias("held"))
        for at, sign in (("run", 1), ("until", -1))
    ])
    return periods.where("player_name IS NOT NULL").select("player_name", F.inline(ends)).where("run IS NOT NULL")


def lineup_periods(records: DataFrame) -> DataFrame:
    """Every lineup entry with the runs ``[run, until)`` for which its version of the match was current."""
    versions = pick_per_key(records, ["match_id", "run"], ["modified_at", "file_path"], take="max")
    following = F.lead("run").over(Window.partitionBy("match_id").orderBy("run"))
    dated = versions.select("run", following.alias("until"), *lineups.LINEUP_FIELDS)
    return lineups.sides(dated).select("run", "until", F.explode("names").alias("player_name"))


def roster_periods(records: DataFrame) -> DataFrame:
    """The name of every player record id with the runs ``[run, until)`` that found it on the roster.

    A record that arrives late does not replace one that was enqueued after it.
    """
    latest = pick_per_key(records, ["_c0", "run"], record_order(), take="min")
    by_run = Window.partitionBy("_c0").orderBy("run")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.select(
        "run",
        F.lead("run").over(by_run).alias("until"),
        F.min(F.struct(*record_order())).over(so_far)["player_name"].alias("player_name"),
    )


def blocks_of(first: Column, end: Column, levels: int) -> Column:
    """The fewest blocks that make up the runs ``[first, end)``; block b of a level has runs b * 2^level onward."""
    parts = []
    for level in range(levels):
        low, high = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level)
        for edge, block in ((low, low), (high, high - 1)):
            block = F.struct(F.lit(level).alias("level"), block.alias("block"))
            parts.append(F.when((low < high) & (edge % 2 == 1), block))
    return F.filter(F.array(*parts), lambda part: part.isNotNull())


def top_of_every_run(runs: DataFrame, records: DataFrame, files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rostered names with most appearances, as each of ``runs`` found them.

    A run reads the match files modified and the roster ``records`` processed by its start.
    Runs with equal starts get equal rows; a run that found no name gets none.
    """
    instants = numbered_instants(runs)
    first_at, count = instants.agg(F.min("at"), F.count("at")).first()
    levels = max(1, count.bit_length())
    matches = with_first_run(match_records(files), "modified_at", instants, first_at)
    players = with_first_run(records, "event_processed_utc_time", instants, first_at)
    changes = _changes(lineup_periods(matches), 1, 0).unionByName(_changes(roster_periods(players), 0, 1))

    by_run = Window.partitionBy("player_name").orderBy("run")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = changes.groupBy("player_name", "run").agg(F.sum("starts").alias("starts"), F.sum("held").alias("held")).select(
        "player_name",
        "run",
        F.coalesce(F.lead("run").over(by_run), F.lit(count)).cast("int").alias("until"),
        F.sum("starts").over(so_far).alias("played_games"),
        F.sum("held").over(so_far).alias("held"),
    ).where("played_games > 0 AND held > 0")

    filed = periods.select("player_name", "played_games", F.inline(blocks_of(F.col("run"), F.col("until"), levels)))
    place = F.row_number().over(Window.partitionBy("level", "block").orderBy(*top_order()))
    best = filed.withColumn("place", place).where(F.col("place") <= k).drop("place")

    around = [F.struct(F.lit(i).alias("level"), F.shiftright("run", i).alias("block")) for i in range(levels)]
    asked = instants.select("at", F.inline(F.array(*around)))
    rank = F.row_number().over(Window.partitionBy("at").orderBy(*top_order()))
    tops = asked.join(best, ["level", "block"]).withColumn("play_rank", rank).where(F.col("play_rank") <= k)
    return runs.join(tops, F.col("exec_started_timestamp") == F.col("at")).select(
        "run_id", "exec_started_timestamp", "play_rank", "player_name", "played_games"
    )


def top10_history(spark: SparkSession, root: str) -> DataFrame:
    """The top 10 of every successful lineup run in the log, from what had arrived when it started."""
    runs = successful_runs(landing.execution_logs(spark, root))
    return top_of_every_run(runs, landing.player_info(spark, root), landing.match_files(spark, root))


# --- expected result as SQL (DuckDB dialect) over the landing tables; the tests compare ------

TOP10_HISTORY_SQL = f"""
WITH runs AS (
  SELECT run_id, exec_started_timestamp AS s FROM execution_logs WHERE job_name = 'lineup_run' AND status = 'succeeded'),
records AS ({MATCH_RECORDS_SQL}),
cur AS (
  SELECT run_id, team1_startings, team2_startings FROM runs JOIN records ON modified_at <= s
  QUALIFY row_number() OVER (PARTITION BY run_id, match_id ORDER BY modified_at DESC, file_path DESC) = 1),
counts AS (
  SELECT run_id, player_name, count(*) AS played_games
  FROM (SELECT run_id, unnest(team1_startings) AS player_name FROM cur UNION ALL
        SELECT run_id, unnest(team2_startings) FROM cur)
  GROUP BY ALL),
roster AS (
  SELECT run_id, player_name FROM runs JOIN player_info ON event_processed_utc_time <= s
  QUALIFY row_number() OVER (
    PARTITION BY run_id, _c0
    ORDER BY event_enqueued_utc_time DESC, event_processed_utc_time DESC,
             player_name ASC NULLS FIRST, team ASC NULLS FIRST, birthday ASC NULLS FIRST,
             position ASC NULLS FIRST, partition_id ASC NULLS FIRST) = 1)
SELECT run_id, s AS exec_started_timestamp,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY played_games DESC, player_name) AS INT) AS play_rank,
       player_name, played_games
FROM counts SEMI JOIN roster USING (run_id, player_name) JOIN runs USING (run_id)
QUALIFY play_rank <= 10
"""
