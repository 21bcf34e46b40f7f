"""Reports that join the current roster with appearance counts.

Identity is the exact name: a roster row matches a starting name byte for byte,
NULL names never match, and namesakes on several roster rows each get the full
count.  Counting happens before any join, so a hot name is reduced to one row
before it meets the roster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators import lineups, ranking
from touchline.operators.sketches import approx_quantiles
from touchline.plans.appearances import starters_from_files
from touchline.plans.matches import APPEARANCE_COUNTS_SQL, STARTERS_SQL
from touchline.plans.roster import CURRENT_ROSTER_SQL, ROSTER_COLUMNS, current_roster
from touchline.sinks import tables
from touchline.sources import landing
from touchline.workspace import Workspace

WITH_GAMES_COLUMNS = [*ROSTER_COLUMNS, "played_games"]


def top_order() -> list:
    """Most appearances first, then names in UTF-8 byte order."""
    return [F.col("played_games").desc(), F.col("player_name").asc()]


def roster_with_games(roster: DataFrame, counts: DataFrame) -> DataFrame:
    """Roster rows of players who started, with their ``played_games``."""
    return roster.join(counts, "player_name", "inner").select(*WITH_GAMES_COLUMNS)


def roster_left_join_games(roster: DataFrame, counts: DataFrame) -> DataFrame:
    """Every roster row with its count, NULL when the name never started or is NULL."""
    return roster.join(counts.where(F.col("player_name").isNotNull()), "player_name", "left").select(
        *WITH_GAMES_COLUMNS
    )


def players_never_started(roster: DataFrame, counts: DataFrame) -> DataFrame:
    """Roster rows whose name is NULL or never appears in a lineup; ``counts`` has one row a name."""
    started = counts.where(F.col("player_name").isNotNull()).select("player_name")
    return roster.join(started, "player_name", "left_anti").select(*ROSTER_COLUMNS)


def unrostered_starters(counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Starting names with no exactly equal roster name, with their counts."""
    return counts.where(F.col("player_name").isNotNull()).join(
        roster.select("player_name"), "player_name", "left_anti"
    )


def most_played(roster: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """The k rostered names with most appearances, ranked 1..k without shared places.

    Counts already hold one row per name, so a semi join to the roster gives the
    distinct (name, count) pairs without a distinct over the joined rows.
    """
    rostered = counts.join(roster.select("player_name"), "player_name", "left_semi")
    top = ranking.top_k(rostered, top_order(), k, "play_rank")
    return top.select("player_name", "played_games", F.col("play_rank").cast("int"))


def most_played_with_ties(roster: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """Rostered names whose competition rank is at most k (ties at the cut kept)."""
    rostered = counts.join(roster.select("player_name"), "player_name", "left_semi")
    ranked = ranking.competition_rank(rostered, "played_games", "play_rank").where(F.col("play_rank") <= k)
    return ranked.select("player_name", "played_games", F.col("play_rank").cast("int"))


def team_starts(left_joined: DataFrame) -> DataFrame:
    """Per team (NULL one team): rows, rows that started, and the sum of their counts."""
    return left_joined.groupBy("team").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("played_games").alias("starters"),
        F.coalesce(F.sum("played_games"), F.lit(0)).cast("bigint").alias("starts"),
    )


def top_per_team(with_games: DataFrame, k: int = 3) -> DataFrame:
    """The k most-started roster rows of each team, places 1..k."""
    w = Window.partitionBy("team").orderBy(
        F.col("played_games").desc(), F.col("player_name").asc(), F.col("_c0").asc()
    )
    ranked = with_games.where(F.col("team").isNotNull()).withColumn("team_rank", F.row_number().over(w))
    return ranked.where(F.col("team_rank") <= k).select(
        "team", F.col("team_rank").cast("int"), "_c0", "player_name", "played_games"
    )


def by_group(left_joined: DataFrame, group_col, name: str) -> DataFrame:
    """Rows and summed appearances per group value (NULL one group)."""
    return left_joined.groupBy(group_col.alias(name)).agg(
        F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum("played_games"), F.lit(0)).cast("bigint").alias("starts"),
    )


def birth_years(roster: DataFrame) -> DataFrame:
    """Roster rows per calendar year of birth (NULL birthdays one group)."""
    return roster.groupBy(F.year("birthday").alias("born_year")).agg(F.count(F.lit(1)).alias("players"))


def team_sizes(roster: DataFrame) -> DataFrame:
    return roster.groupBy("team").agg(F.count(F.lit(1)).alias("player_count"))


def team_ranking(roster: DataFrame) -> DataFrame:
    """Teams by roster size with competition rank (NULL team is one team)."""
    ranked = ranking.competition_rank(team_sizes(roster), "player_count", "team_rank")
    return ranked.select("team", "player_count", F.col("team_rank").cast("int"))


def team_size_on_rows(roster: DataFrame) -> DataFrame:
    """Each roster row with its team's size; NULL team gets NULL (NULL matches nothing).

    The sizes are aggregated first and joined back, so the hot team is counted
    with map-side partial aggregation instead of one window partition.
    """
    sizes = team_sizes(roster).where(F.col("team").isNotNull()).withColumnRenamed("player_count", "team_size")
    return roster.join(sizes, "team", "left").select(*ROSTER_COLUMNS, "team_size")


def multi_team_names(roster: DataFrame) -> DataFrame:
    """Names on the roster with two or more distinct teams, and those teams."""
    pairs = roster.where(F.col("player_name").isNotNull() & F.col("team").isNotNull()).select(
        "player_name", "team"
    ).distinct()
    return (
        pairs.groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("teams"), F.sort_array(F.collect_list("team")).alias("team_list"))
        .where(F.col("teams") >= 2)
    )


# --- jobs over the landing tables -------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    roster = current_roster(landing.player_info(spark, root))
    starters = starters_from_files(landing.match_files(spark, root))
    counts = lineups.appearance_counts(starters)
    return roster, starters, counts


def roster_with_games_job(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with games, bound to the session view ``players_only_join_removed_nulls``."""
    roster, _, counts = _inputs(spark, root)
    result = roster_with_games(roster, counts)
    result.createOrReplaceTempView("players_only_join_removed_nulls")
    return result


def top10_most_played(spark: SparkSession, root: str) -> DataFrame:
    """Save the ten rostered players with most appearances as ``top10_most_played``.

    The starters and counts it is computed from are saved as
    ``all_starting_players`` and ``all_starting_players_agg_2``, and all three
    tables are described.
    """
    ws = Workspace.open(spark, source=root)
    roster = current_roster(landing.player_info(spark, root))
    starters = tables.publish(ws, starters_from_files(landing.match_files(spark, root)), "all_starting_players")
    counts = tables.publish(ws, lineups.appearance_counts(starters), "all_starting_players_agg_2")
    saved = tables.publish(ws, most_played(roster, counts, 10), "top10_most_played")
    for name in ("top10_most_played", "all_starting_players_agg_2", "all_starting_players"):
        tables.describe_columns(spark, ws.table(name))
    return saved


def lineup_tables_in_format(spark: SparkSession, root: str, fmt: str = "orc") -> DataFrame:
    """Save the roster, starters, counts and top 10 tables in format ``fmt``; report format and rows of each.

    A table that an earlier run saved in another format is replaced.
    """
    ws = Workspace.open(spark, scope="tables_in_format", source=root)
    roster = tables.publish(ws, current_roster(landing.player_info(spark, root)), "players_only", fmt)
    starters = tables.publish(ws, starters_from_files(landing.match_files(spark, root)), "all_starting_players", fmt)
    counts = tables.publish(ws, lineups.appearance_counts(starters), "all_starting_players_agg_2", fmt)
    top = tables.publish(ws, most_played(roster, counts, 10), "top10_most_played", fmt)
    saved = {
        "players_only": roster,
        "all_starting_players": starters,
        "all_starting_players_agg_2": counts,
        "top10_most_played": top,
    }
    reports = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(tables.table_format(spark, ws.table(name))).alias("table_format"),
            "row_count",
        )
        for name, rows in saved.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def top10_with_ties(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return most_played_with_ties(roster, counts, 10)


def roster_left_join_games_job(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return roster_left_join_games(roster, counts)


def players_never_started_job(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return players_never_started(roster, counts)


def unrostered_starters_job(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return unrostered_starters(counts, roster)


def team_starts_job(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return team_starts(roster_left_join_games(roster, counts))


def top_starters_per_team(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return top_per_team(roster_with_games(roster, counts), 3)


def appearances_by_birth_year(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return by_group(roster_left_join_games(roster, counts), F.year("birthday"), "born_year")


def appearances_by_position(spark: SparkSession, root: str) -> DataFrame:
    roster, _, counts = _inputs(spark, root)
    return by_group(roster_left_join_games(roster, counts), F.col("position"), "position")


def players_with_games_table(spark: SparkSession, root: str) -> DataFrame:
    """Create ``players_only_with_games_played`` with declared types; refuse to overwrite it."""
    ws = Workspace.open(spark, scope="with_games_once", source=root)
    roster, _, counts = _inputs(spark, root)
    declared = "_c0 BIGINT, player_name STRING, team STRING, birthday DATE, position STRING, enqueued_at TIMESTAMP, played_games BIGINT"
    return tables.create_once(ws, conform(roster_with_games(roster, counts), declared), "players_only_with_games_played")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns, cast to the declared types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def birth_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    return birth_years(current_roster(landing.player_info(spark, root)))


def team_roster_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Save the team ranking as ``teams_with_starting_lineups_2`` at an explicit location."""
    ws = Workspace.open(spark, source=root)
    ranked = team_ranking(current_roster(landing.player_info(spark, root)))
    return tables.save_at_location(
        ranked, ws.table("teams_with_starting_lineups_2"), ws.path("external", "teams_with_starting_lineups_2")
    )


def team_starter_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by how many of their roster rows started at least once."""
    roster, _, counts = _inputs(spark, root)
    started = counts.where(F.col("player_name").isNotNull()).select("player_name")
    return team_ranking(roster.join(started, "player_name", "left_semi"))


def team_size_on_roster_rows(spark: SparkSession, root: str) -> DataFrame:
    return team_size_on_rows(current_roster(landing.player_info(spark, root)))


def players_on_multiple_teams(spark: SparkSession, root: str) -> DataFrame:
    return multi_team_names(current_roster(landing.player_info(spark, root)))


def roster_rows_with_team(spark: SparkSession, root: str) -> DataFrame:
    roster = current_roster(landing.player_info(spark, root))
    return roster.where(F.col("team").isNotNull())


def roster_first_rows(spark: SparkSession, root: str) -> DataFrame:
    roster = current_roster(landing.player_info(spark, root))
    return roster.orderBy(F.col("_c0").asc()).limit(10)


def roster_lowest_index(spark: SparkSession, root: str) -> DataFrame:
    roster = current_roster(landing.player_info(spark, root))
    return roster.orderBy(F.col("_c0").asc()).limit(1)


def approx_birthday_quantiles(spark: SparkSession, root: str) -> DataFrame:
    roster = current_roster(landing.player_info(spark, root))
    return approx_quantiles(roster, "birthday", [0.25, 0.5, 0.75])


# --- expected results as SQL (DuckDB dialect) over the landing tables; the tests compare -----

_WITH_INPUTS = f"""
WITH roster AS ({CURRENT_ROSTER_SQL}),
starters AS ({STARTERS_SQL}),
counts AS ({APPEARANCE_COUNTS_SQL})
"""

ROSTER_WITH_GAMES_SQL = _WITH_INPUTS + """
SELECT r.*, c.played_games FROM roster r JOIN counts c ON r.player_name = c.player_name
"""

ROSTER_LEFT_JOIN_GAMES_SQL = _WITH_INPUTS + """
SELECT r.*, c.played_games FROM roster r LEFT JOIN counts c ON r.player_name = c.player_name
"""

TOP10_SQL = _WITH_INPUTS + """
SELECT player_name, played_games,
       CAST(row_number() OVER (ORDER BY played_games DESC, player_name) AS INT) AS play_rank
FROM counts WHERE player_name IN (SELECT player_name FROM roster)
ORDER BY played_games DESC, player_name LIMIT 10
"""

TOP10_WITH_TIES_SQL = _WITH_INPUTS + """
SELECT * FROM (
  SELECT player_name, played_games, CAST(rank() OVER (ORDER BY played_games DESC) AS INT) AS play_rank
  FROM counts WHERE player_name IN (SELECT player_name FROM roster))
WHERE play_rank <= 10
"""

NEVER_STARTED_SQL = _WITH_INPUTS + """
SELECT r.* FROM roster r
WHERE r.player_name IS NULL
   OR r.player_name NOT IN (SELECT player_name FROM starters WHERE player_name IS NOT NULL)
"""

UNROSTERED_SQL = _WITH_INPUTS + """
SELECT c.player_name, c.played_games FROM counts c
WHERE c.player_name IS NOT NULL
  AND c.player_name NOT IN (SELECT player_name FROM roster WHERE player_name IS NOT NULL)
"""

TEAM_STARTS_SQL = _WITH_INPUTS + """
SELECT r.team, count(*) AS players, count(c.played_games) AS starters,
       CAST(COALESCE(sum(c.played_games), 0) AS BIGINT) AS starts
FROM roster r LEFT JOIN counts c ON r.player_name = c.player_name GROUP BY r.team
"""

TOP_PER_TEAM_SQL = _WITH_INPUTS + """
SELECT team, team_rank, _c0, player_name, played_games FROM (
  SELECT r.team, CAST(row_number() OVER (PARTITION BY r.team ORDER BY c.played_games DESC, r.player_name, r._c0) AS INT)
           AS team_rank, r._c0, r.player_name, c.played_games
  FROM roster r JOIN counts c ON r.player_name = c.player_name WHERE r.team IS NOT NULL)
WHERE team_rank <= 3
"""

BY_BIRTH_YEAR_SQL = _WITH_INPUTS + """
SELECT CAST(year(r.birthday) AS INT) AS born_year, count(*) AS players,
       CAST(COALESCE(sum(c.played_games), 0) AS BIGINT) AS starts
FROM roster r LEFT JOIN counts c ON r.player_name = c.player_name GROUP BY 1
"""

BY_POSITION_SQL = _WITH_INPUTS + """
SELECT r.position, count(*) AS players, CAST(COALESCE(sum(c.played_games), 0) AS BIGINT) AS starts
FROM roster r LEFT JOIN counts c ON r.player_name = c.player_name GROUP BY 1
"""

BIRTH_YEARS_SQL = f"""
SELECT CAST(year(birthday) AS INT) AS born_year, count(*) AS players FROM ({CURRENT_ROSTER_SQL}) GROUP BY 1
"""

TEAM_RANKING_SQL = f"""
SELECT team, count(*) AS player_count, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS team_rank
FROM ({CURRENT_ROSTER_SQL}) GROUP BY team
"""

TEAM_STARTER_RANKING_SQL = _WITH_INPUTS + """
SELECT team, count(*) AS player_count, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS team_rank
FROM roster WHERE player_name IN (SELECT player_name FROM starters WHERE player_name IS NOT NULL)
GROUP BY team
"""

TEAM_SIZE_ON_ROWS_SQL = f"""
WITH roster AS ({CURRENT_ROSTER_SQL}),
sizes AS (SELECT team, count(*) AS team_size FROM roster GROUP BY team)
SELECT r.*, s.team_size FROM roster r LEFT JOIN sizes s ON r.team = s.team
"""

MULTI_TEAM_SQL = f"""
SELECT player_name, count(DISTINCT team) AS teams, list_sort(list_distinct(list(team))) AS team_list
FROM ({CURRENT_ROSTER_SQL}) WHERE player_name IS NOT NULL AND team IS NOT NULL
GROUP BY player_name HAVING count(DISTINCT team) >= 2
"""

ROWS_WITH_TEAM_SQL = f"""
SELECT * FROM ({CURRENT_ROSTER_SQL}) WHERE team IS NOT NULL
"""

FIRST_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_ROSTER_SQL}) ORDER BY _c0 LIMIT 10
"""

LOWEST_INDEX_SQL = f"""
SELECT * FROM ({CURRENT_ROSTER_SQL}) ORDER BY _c0 LIMIT 1
"""
