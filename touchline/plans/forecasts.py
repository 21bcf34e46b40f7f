"""How likely each of a club's known players is to start in its coming matches.

A name's chance follows from how often it started in the club's last matches and whether it has
started elsewhere since.  What such a record is worth is learned from the half year before the
forecast: the same records are drawn up as of its first day and compared with who then started.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.careers import club_sides, distinct_lineups
from touchline.sources import landing
from touchline.workspace import stored_once

DEFAULT_FORECAST_FROM = date(2026, 1, 1)
LEARNING_DAYS = 182
RECENT_MATCHES = 20
LATEST_MATCHES = 5
# A record seen less often than this leans on the plain share of recent matches started.
PRIOR_ROWS = 20
RECORD = ["recent_starts", "latest_starts", "left"]


def records_before(sides: DataFrame, day: date) -> DataFrame:
    """Every name that started for a club before ``day`` with its record there.

    ``recent_starts`` and ``latest_starts`` count the club's last 20 and 5 matches that it started;
    ``left`` tells that the name has started for another club since.
    """
    newest_first = Window.partitionBy("club").orderBy(F.col("match_date").desc(), "match_id", "side")
    known = (
        sides.where(F.col("match_date") < F.lit(day))
        .withColumn("age", F.row_number().over(newest_first))
        .select("club", "match_date", "age", F.explode("names").alias("player_name"))
        .groupBy("club", "player_name")
        .agg(
            F.count_if(F.col("age") <= RECENT_MATCHES).alias("recent_starts"),
            F.count_if(F.col("age") <= LATEST_MATCHES).alias("latest_starts"),
            F.max("match_date").alias("last_here"),
        )
    )
    anywhere = known.groupBy("player_name").agg(F.max("last_here").alias("last_anywhere"))
    return known.join(anywhere, "player_name").select(
        "club", "player_name", "recent_starts", "latest_starts", (F.col("last_anywhere") > F.col("last_here")).alias("left")
    )


def outcomes(sides: DataFrame, day: date, until: date | None = None) -> DataFrame:
    """For each match side from ``day`` on, the names known to its club before, and who ``started``."""
    later = sides.where(F.col("match_date") >= F.lit(day))
    if until is not None:
        later = later.where(F.col("match_date") < F.lit(until))
    return later.join(records_before(sides, day), "club").select(
        "match_id", "side", "player_name", *RECORD, F.array_contains("names", F.col("player_name")).alias("started")
    )


def forecast_of_sides(sides: DataFrame, day: date) -> DataFrame:
    """The chance that each name known to a club starts in its matches from ``day`` on.

    ``sides`` has one row per lineup with its club, match date and distinct ``names``.  Lineups from
    ``day`` on only fill ``started``.
    """
    learned = (
        outcomes(sides, day - timedelta(days=LEARNING_DAYS), day)
        .groupBy(*RECORD)
        .agg(F.count(F.lit(1)).alias("seen"), F.count_if("started").alias("seen_started"))
    )
    share = F.col("recent_starts") / RECENT_MATCHES
    chance = (F.coalesce("seen_started", F.lit(0)) + PRIOR_ROWS * share) / (F.coalesce("seen", F.lit(0)) + PRIOR_ROWS)
    # One row for each possible record, a few hundred at most.
    return (
        outcomes(sides, day)
        .join(F.broadcast(learned), RECORD, "left")
        .select("match_id", "side", "player_name", chance.alias("start_chance"), "started")
    )


def lineup_forecast(starters: DataFrame, day: date) -> DataFrame:
    """:func:`forecast_of_sides` for ``starters``, one row per lineup entry with its club and match date.

    Entries that lack a name, a club or a date are left out.
    """
    usable = starters.dropna(subset=["player_name", "club", "match_date"])
    sides = usable.groupBy("match_id", "side", "club", "match_date").agg(F.collect_set("player_name").alias("names"))
    return forecast_of_sides(sides, day)


def next_lineup_forecast(spark: SparkSession, root: str, day: date = DEFAULT_FORECAST_FROM) -> DataFrame:
    """Forecast the lineups of all matches from ``day`` on, beside who started in them."""
    sides = distinct_lineups(club_sides(landing.match_files(spark, root)))
    return forecast_of_sides(stored_once(sides, "club_lineups"), day)
