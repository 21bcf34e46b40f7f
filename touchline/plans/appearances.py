"""Starting appearances: the starters table, counts per name and analyses over them.

A name's ``played_games`` counts lineup entries, not distinct matches: a name
listed twice in one lineup counts twice.  Names compare by exact bytes; the
placeholder ``Unknown`` counts like any other name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups, ranking
from touchline.operators.graph import connected_components, lineup_star_edges
from touchline.operators.pairs import frequent_pairs
from touchline.operators.sketches import approx_distinct, approx_quantiles, approx_top_items
from touchline.plans.matches import (
    APPEARANCE_COUNTS_SQL,
    CURRENT_MATCHES_SQL,
    STARTERS_SQL,
    PLACEHOLDER,
    current_matches,
    match_records,
)
from touchline.sinks import tables
from touchline.sources import landing
from touchline.workspace import Workspace, stored_once


def starters_from_files(files: DataFrame, stored_as: str | None = None) -> DataFrame:
    """One row per lineup entry of every current match.

    With ``stored_as`` the matches are stored under that name, one row each, so that several uses of
    the starters parse the files once and read no more rows than there are matches.
    """
    matches = current_matches(match_records(files))
    return lineups.flatten_starters(stored_once(matches, stored_as) if stored_as else matches)


def distinct_per_side(starters: DataFrame) -> DataFrame:
    """Distinct names per match side with how often each is listed there."""
    return starters.groupBy("match_id", "side", "player_name").agg(F.count(F.lit(1)).alias("listed"))


def repeated_in_lineup(starters: DataFrame) -> DataFrame:
    """(match, side, name) listed at least twice, with the number of occurrences."""
    return (
        starters.where(F.col("player_name").isNotNull())
        .groupBy("match_id", "side", "player_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def entries_and_matches(starters: DataFrame) -> DataFrame:
    """Per name: lineup entries and distinct matches.

    Deduplicating (name, match) first keeps the distinct count a plain two-step
    aggregation, each step pre-aggregated before its shuffle.
    """
    named = starters.where(F.col("player_name").isNotNull())
    per_match = named.groupBy("player_name", "match_id").agg(F.count(F.lit(1)).alias("n"))
    return per_match.groupBy("player_name").agg(
        F.sum("n").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("matches")
    )


def unusable_entries_by_folder(current: DataFrame) -> DataFrame:
    """Per delivery folder (season) of the current match versions: matches, lineup
    entries, placeholder and NULL entries, and the share of entries that name no player."""
    folder = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)

    def count_of(cond) -> F.Column:
        return sum(
            (F.coalesce(F.array_size(F.filter(f, cond)), F.lit(0)) for f in lineups.LINEUP_FIELDS), F.lit(0)
        )

    entries = sum((F.coalesce(F.array_size(f), F.lit(0)) for f in lineups.LINEUP_FIELDS), F.lit(0))
    per_folder = current.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(entries).cast("bigint").alias("entries"),
        F.sum(count_of(lambda x: x == PLACEHOLDER)).cast("bigint").alias("placeholder_entries"),
        F.sum(count_of(lambda x: x.isNull())).cast("bigint").alias("null_entries"),
    )
    share = (F.col("placeholder_entries") + F.col("null_entries")) / F.col("entries")
    return per_folder.withColumn("unusable_share", F.when(F.col("entries") > 0, share))


def named_counts(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("player_name").isNotNull())


# --- jobs over the landing tables -------------------------------------------------


def _starters(spark: SparkSession, root: str) -> DataFrame:
    return starters_from_files(landing.match_files(spark, root))


def starters_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write table ``all_starting_players`` and return it."""
    ws = Workspace.open(spark, source=root)
    return tables.publish(ws, _starters(spark, root), "all_starting_players")


def appearance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write table ``all_starting_players_agg_2`` and return it."""
    ws = Workspace.open(spark, source=root)
    return tables.publish(ws, lineups.appearance_counts(_starters(spark, root)), "all_starting_players_agg_2")


def lineup_sizes(spark: SparkSession, root: str) -> DataFrame:
    return lineups.lineup_sizes(current_matches(match_records(landing.match_files(spark, root))))


def starters_distinct_per_side(spark: SparkSession, root: str) -> DataFrame:
    return distinct_per_side(_starters(spark, root))


def duplicate_names_in_lineup(spark: SparkSession, root: str) -> DataFrame:
    return repeated_in_lineup(_starters(spark, root))


def distinct_matches_per_player(spark: SparkSession, root: str) -> DataFrame:
    return entries_and_matches(_starters(spark, root))


def unique_starter_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct starting names saved as external table ``unique_player_names``."""
    ws = Workspace.open(spark, source=root)
    names = _starters(spark, root).select("player_name").distinct()
    return tables.save_at_location(names, ws.table("unique_player_names"), ws.path("external", "unique_player_names"))


def appearance_full_ranking(spark: SparkSession, root: str) -> DataFrame:
    counts = named_counts(lineups.appearance_counts(_starters(spark, root)))
    return ranking.full_row_number(
        counts, [F.col("played_games").desc(), F.col("player_name").asc()], "play_rank"
    )


def appearance_rank_with_ties(spark: SparkSession, root: str) -> DataFrame:
    counts = named_counts(lineups.appearance_counts(_starters(spark, root)))
    return ranking.competition_rank(counts, "played_games", "play_rank").select(
        "player_name", "played_games", F.col("play_rank").cast("bigint")
    )


def approx_games_quantiles(spark: SparkSession, root: str) -> DataFrame:
    counts = named_counts(lineups.appearance_counts(_starters(spark, root)))
    return approx_quantiles(counts, "played_games", [0.25, 0.5, 0.75, 0.99])


def approx_distinct_starters(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct(_starters(spark, root), "player_name", "distinct_starters")


def approx_top_starters(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_items(_starters(spark, root), "player_name", 20, "est_games")


def frequent_teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return frequent_pairs(_starters(spark, root), 100)


def unusable_entries_by_season(spark: SparkSession, root: str) -> DataFrame:
    return unusable_entries_by_folder(current_matches(match_records(landing.match_files(spark, root))))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    starters = _starters(spark, root)
    nodes, edges = lineup_star_edges(starters)
    return connected_components(nodes, edges)


# --- expected results as SQL (DuckDB dialect) over the landing tables; the tests compare -----

LINEUP_SIZES_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL}),
s AS (SELECT match_id, 1 AS side, team1_startings AS names FROM cur
      UNION ALL SELECT match_id, 2 AS side, team2_startings AS names FROM cur)
SELECT match_id, side,
       CASE WHEN names IS NULL THEN 'missing' WHEN len(names) = 0 THEN 'empty' ELSE 'listed' END AS lineup_state,
       CAST(COALESCE(len(names), 0) AS INT) AS starters,
       CAST(COALESCE(len(list_filter(names, lambda x: x IS NULL)), 0) AS INT) AS null_entries
FROM s
"""

DISTINCT_PER_SIDE_SQL = f"""
SELECT match_id, side, player_name, count(*) AS listed FROM ({STARTERS_SQL}) GROUP BY ALL
"""

REPEATED_IN_LINEUP_SQL = f"""
SELECT match_id, side, player_name, count(*) AS occurrences FROM ({STARTERS_SQL})
WHERE player_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

ENTRIES_AND_MATCHES_SQL = f"""
SELECT player_name, count(*) AS entries, count(DISTINCT match_id) AS matches FROM ({STARTERS_SQL})
WHERE player_name IS NOT NULL GROUP BY player_name
"""

UNIQUE_STARTERS_SQL = f"""
SELECT DISTINCT player_name FROM ({STARTERS_SQL})
"""

FULL_RANKING_SQL = f"""
SELECT player_name, played_games,
       row_number() OVER (ORDER BY played_games DESC, player_name ASC) AS play_rank
FROM ({APPEARANCE_COUNTS_SQL}) WHERE player_name IS NOT NULL
"""

RANK_WITH_TIES_SQL = f"""
SELECT player_name, played_games, rank() OVER (ORDER BY played_games DESC) AS play_rank
FROM ({APPEARANCE_COUNTS_SQL}) WHERE player_name IS NOT NULL
"""

FREQUENT_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT match_id, side, player_name FROM ({STARTERS_SQL}) WHERE player_name IS NOT NULL),
p AS (SELECT a.player_name AS player_a, b.player_name AS player_b, count(*) AS together
      FROM s a JOIN s b ON a.match_id = b.match_id AND a.side = b.side AND a.player_name < b.player_name
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY together DESC, player_a, player_b) AS INT) AS pair_rank,
       player_a, player_b, together
FROM p ORDER BY together DESC, player_a, player_b LIMIT 100
"""

UNUSABLE_BY_FOLDER_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL}),
per AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         COALESCE(len(team1_startings), 0) + COALESCE(len(team2_startings), 0) AS entries,
         COALESCE(len(list_filter(team1_startings, lambda x: x = 'Unknown')), 0)
           + COALESCE(len(list_filter(team2_startings, lambda x: x = 'Unknown')), 0) AS placeholder_entries,
         COALESCE(len(list_filter(team1_startings, lambda x: x IS NULL)), 0)
           + COALESCE(len(list_filter(team2_startings, lambda x: x IS NULL)), 0) AS null_entries
  FROM cur)
SELECT folder, count(*) AS matches, CAST(sum(entries) AS BIGINT) AS entries,
       CAST(sum(placeholder_entries) AS BIGINT) AS placeholder_entries,
       CAST(sum(null_entries) AS BIGINT) AS null_entries,
       CASE WHEN sum(entries) > 0
            THEN CAST(sum(placeholder_entries) + sum(null_entries) AS DOUBLE) / sum(entries) END AS unusable_share
FROM per GROUP BY folder
"""
