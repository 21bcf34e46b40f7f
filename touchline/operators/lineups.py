"""Operators over match lineups: one row per match, two arrays of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.latest import pick_per_key

LINEUP_FIELDS = ("team1_startings", "team2_startings")


def current_versions(records: DataFrame, key: str = "match_id") -> DataFrame:
    """One row per match id: the version from the file with the greatest
    ``modified_at``, then the greatest ``file_path``; all its columns are kept."""
    return pick_per_key(records, key, ["modified_at", "file_path"], take="max")


def sides(matches: DataFrame, fields: tuple[str, str] = LINEUP_FIELDS) -> DataFrame:
    """Two rows per match, ``side`` 1 and 2, with that side's array as ``names``.

    A generator over a two-element array: one scan, no union of per-side plans.
    """
    keep = [c for c in matches.columns if c not in fields]
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("side"), F.col(f).alias("names")) for i, f in enumerate(fields)])
    return matches.select(*keep, F.inline(pairs))


def flatten_starters(matches: DataFrame, key: str = "match_id") -> DataFrame:
    """One row per lineup element: match id, side, 1-based position and the name.

    NULL or empty lineups give no rows; NULL elements give a row with a NULL name;
    names are copied unchanged.
    """
    per_side = sides(matches.select(key, *LINEUP_FIELDS))
    return per_side.select(
        key,
        "side",
        F.posexplode("names").alias("pos", "player_name"),
    ).select(key, "side", (F.col("pos") + 1).cast("int").alias("pos"), "player_name")


def lineup_sizes(matches: DataFrame, key: str = "match_id") -> DataFrame:
    """Per match and side: 'missing' / 'empty' / 'listed', element count and NULL elements."""
    per_side = sides(matches.select(key, *LINEUP_FIELDS))
    n = F.coalesce(F.array_size("names"), F.lit(0))
    nulls = F.coalesce(F.array_size(F.filter("names", lambda x: x.isNull())), F.lit(0))
    state = F.when(F.col("names").isNull(), "missing").when(n == 0, "empty").otherwise("listed")
    return per_side.select(
        key,
        "side",
        state.alias("lineup_state"),
        n.cast("int").alias("starters"),
        nulls.cast("int").alias("null_entries"),
    )


def appearance_counts(starters: DataFrame) -> DataFrame:
    """Lineup entries per exact name (NULL is one group): ``played_games``."""
    return starters.groupBy("player_name").agg(F.count(F.lit(1)).alias("played_games"))
