"""The core of each club's team: groups of players who often start together.

Groups are found by FP-growth.  Names that start too seldom by themselves are dropped first, which leaves few
per club, and equal lineups are counted once.  A group is counted at its last name: for each
name, the task that gets it sees what the club's lineups list before it, and grows groups from there.
So even a club with a third of all lineups is shared by as many tasks as it has regular players.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.careers import club_starters
from touchline.sources import landing

# Functions travel to the executors with their code, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_SHARE = 0.5
LEAST_LINEUPS = 20
LEAST_PLAYERS = 3


def frequent_sets(lists: dict[int, int], least: int) -> Iterator[tuple[int, int]]:
    """All sets contained in ``least`` lists or more, with their counts.

    ``lists`` and the sets are bit masks; equal lists are given once with their number.  The empty set is left out.
    """
    counts: Counter = Counter()
    for mask, n in lists.items():
        while mask:
            last = mask & -mask
            counts[last] += n
            mask ^= last
    for item, found in counts.items():
        if found >= least:
            yield item, found
            below: Counter = Counter()
            for mask, n in lists.items():
                if mask & item:
                    below[mask & (item - 1)] += n
            for others, together in frequent_sets(below, least):
                yield item | others, together


def _groups_with(rows: pd.DataFrame) -> pd.DataFrame:
    """Groups that end with one name of one club; ``before`` has the names listed before it."""
    club, name, least, lineups = rows.loc[0, ["club", "name", "least", "lineups"]]
    names = sorted({n for before in rows["before"] for n in before}, key=str.encode)
    bits = {n: 1 << i for i, n in enumerate(names)}
    lists: Counter = Counter()
    for before, n in zip(rows["before"], rows["n"]):
        lists[sum(bits[b] for b in before)] += int(n)
    found = [
        (club, [n for n in names if bits[n] & group] + [name], together, lineups)
        for group, together in frequent_sets(lists, int(least))
        if group.bit_count() >= LEAST_PLAYERS - 1
    ]
    return pd.DataFrame(found, columns=["club", "players", "together", "lineups"])


def regular_groups(starters: DataFrame, share: float = LEAST_SHARE, least_lineups: int = LEAST_LINEUPS) -> DataFrame:
    """Groups of three or more players in at least ``share`` of the lineups of clubs with ``least_lineups`` or more.

    ``starters`` has ``match_id``, ``side``, ``club`` and ``player_name``.  A lineup is the set of different
    names of one match side; NULL names and lineups without a club are left out.  Columns: ``club``, ``players`` (in
    UTF-8 byte order), ``together`` (lineups with all of them) and ``lineups``.
    """

    def least_of(lineups: Column) -> Column:
        # Shares such as 0.1 are not exact in binary; the tiny part keeps them from asking for one lineup more.
        return F.greatest(F.ceil(lineups * share - math.ulp(1.0) * lineups), F.lit(1))

    named = starters.where(F.col("player_name").isNotNull() & F.col("club").isNotNull())
    lineups = named.groupBy("match_id", "side", "club").agg(F.collect_set("player_name").alias("names"))
    # Listed with each of its names and once with NULL, a lineup adds to its players' starts and to its club's lineups.
    listed = F.concat(F.array(F.lit(None).cast("string")), "names")
    starts = lineups.select("club", F.explode_outer(listed).alias("name")).groupBy("club", "name").agg(F.count(F.lit(1)).alias("starts"))
    # No club asks for fewer starts than the smallest, so most names are left out before a club's names meet.
    starts = starts.where(F.col("starts") >= least_of(F.lit(least_lineups)))
    of_club = F.max(F.when(F.col("name").isNull(), F.col("starts"))).over(Window.partitionBy("club"))
    clubs = starts.withColumn("lineups", of_club).withColumn("least", least_of(F.col("lineups")))
    regulars = clubs.where(F.col("name").isNotNull() & (F.col("lineups") >= least_lineups) & (F.col("starts") >= F.col("least")))
    # Few names of a club can be in a given share of its lineups: their shares add up to a lineup's size.
    regulars = regulars.groupBy("club", "lineups", "least").agg(F.collect_set("name").alias("regulars"))
    # With one short row for each club to look up, lineups need no sorting.
    kept = lineups.join(regulars.hint("shuffle_hash"), "club").withColumn("names", F.array_sort(F.array_intersect("names", "regulars")))
    kept = kept.groupBy("club", "lineups", "least", "names").agg(F.count(F.lit(1)).alias("n"))
    ended = kept.select("*", F.posexplode("names").alias("place", "name")).where(F.col("place") >= LEAST_PLAYERS - 1)
    before = F.slice("names", F.lit(1), F.col("place"))
    lists = ended.groupBy("club", "lineups", "least", "name", before.alias("before")).agg(F.sum("n").alias("n"))
    return lists.groupBy("club", "name").applyInPandas(
        _groups_with, "club string, players array<string>, together bigint, lineups bigint"
    )


def regular_lineup_groups(spark: SparkSession, root: str) -> DataFrame:
    return regular_groups(club_starters(landing.match_files(spark, root)))
