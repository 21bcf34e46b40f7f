"""Roster names that were probably meant by lineup names with a typing error.

Comparing every lineup name with every roster name grows with the product of both.  Instead, each
name is filed under itself and under itself with any one character left out.  Two names that are
one error apart (a character added, missing or replaced, or two neighbours swapped) always share
such a form, and a form of n characters is shared by few names: those that add one character to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import fold_name
from touchline.workspace import stored_once


def shortened(name: str) -> Column:
    """The name itself and all forms of it that lack one character."""
    places = F.sequence(F.lit(1), F.length(name))
    without = F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.when(F.length(name) > 0, F.array_distinct(F.concat(F.array(name), without))).otherwise(F.array(name))


def one_error_apart(one: str, other: str) -> Column:
    """True when one character is added, missing or replaced, or two neighbours are swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(one) - 1, F.lit(1)))
    swapped = F.transform(
        places,
        lambda i: F.concat(
            F.substr(one, F.lit(1), i - 1), F.substr(one, i + 1, F.lit(1)), F.substr(one, i, F.lit(1)), F.substr(one, i + 2)
        ),
    )
    return (F.levenshtein(one, other) == 1) | ((F.col(one) != F.col(other)) & F.array_contains(swapped, F.col(other)))


def sort_merged(names: DataFrame) -> DataFrame:
    """``names`` for a join that sorts both sides.

    A name has a form for each of its characters, which size estimates leave out, so a table that looks
    small enough to be sent whole to every executor may not fit the driver.
    """
    return names.hint("merge")


def name_suggestions(starters: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster names one typing error away from lineup names that the roster does not know.

    ``starters`` has ``player_name`` and the ``club`` of each lineup entry, ``roster`` has
    ``player_name`` and ``team``.  Names are compared without regard to case, blanks and
    Unicode form.  ``played_games`` counts the entries of ``player_name``; ``club_games`` counts those for a
    club that has a player named ``suggestion`` on the roster.  NULL names are left out.
    """
    entries = starters.where(F.col("player_name").isNotNull()).groupBy("player_name", "club").agg(F.count(F.lit(1)).alias("n"))
    entries = stored_once(entries, "lineup_names")
    listed = entries.select("player_name").distinct().withColumn("folded", fold_name(F.col("player_name")))
    listed = stored_once(listed, "folded_lineup_names")
    members = roster.where(F.col("player_name").isNotNull()).select(F.col("player_name").alias("suggestion"), "team").distinct()
    members = stored_once(members, "roster_names")
    known = members.select("suggestion").distinct().withColumn("meant", fold_name(F.col("suggestion")))
    known = stored_once(known, "folded_roster_names")
    unknown = listed.join(sort_merged(known.select(F.col("meant").alias("folded")).distinct()), "folded", "left_anti")
    ours = unknown.select("folded").distinct().select("folded", F.explode(shortened("folded")).alias("form"))
    theirs = known.select("meant").distinct().select("meant", F.explode(shortened("meant")).alias("form"))
    pairs = ours.join(sort_merged(theirs), "form").select("folded", "meant").distinct().where(one_error_apart("folded", "meant"))
    suggested = unknown.join(sort_merged(pairs), "folded").join(sort_merged(known), "meant").select("player_name", "suggestion")
    games = suggested.join(sort_merged(entries), "player_name")
    at_club = members.select("suggestion", F.col("team").alias("club"), F.lit(True).alias("same_club")).where(F.col("club").isNotNull())
    return (
        games.join(sort_merged(at_club), ["suggestion", "club"], "left")
        .groupBy("player_name", "suggestion")
        .agg(F.sum("n").alias("played_games"), F.sum(F.when(F.col("same_club"), F.col("n")).otherwise(0)).alias("club_games"))
    )
