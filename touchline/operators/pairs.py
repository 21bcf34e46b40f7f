"""Names that start together on the same side of a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.workspace import ensure_checkpoint_dir


# Most frequent names whose pairs give the lower bound used for pruning.
PROBE_NAMES = 64


def side_name_sets(starters: DataFrame) -> DataFrame:
    """Per (match, side): the sorted set of distinct non-NULL names (``names``).

    One lineup side per row; the set is no larger than that lineup.
    """
    return _sets_of(_sides_of(starters))


def unordered_pairs(names: Column) -> Column:
    """All (player_a, player_b) with player_a < player_b from a sorted distinct array.

    The array is one lineup side, so the pairs of a row are bounded by that
    lineup's length; no join or group-wide expansion is involved.
    """
    return F.when(
        F.size(names) >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.size(names) - 1),
                lambda i: F.transform(
                    F.slice(names, i + 1, F.size(names) - i),
                    lambda b: F.struct(F.element_at(names, i).alias("player_a"), b.alias("player_b")),
                ),
            )
        ),
    ).otherwise(F.array().cast("array<struct<player_a:string,player_b:string>>"))


def pair_counts(starters: DataFrame) -> DataFrame:
    """Number of match sides in which each pair of names starts together (all pairs)."""
    return _pairs_of(side_name_sets(starters))


def _pairs_of(sets: DataFrame) -> DataFrame:
    pairs = sets.select(F.explode(unordered_pairs(F.col("names"))).alias("p")).select("p.player_a", "p.player_b")
    return pairs.groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("together"))


def _sides_of(starters: DataFrame) -> DataFrame:
    return starters.where(F.col("player_name").isNotNull()).select("match_id", "side", "player_name").distinct()


def _sets_of(sides: DataFrame) -> DataFrame:
    return sides.groupBy("match_id", "side").agg(F.sort_array(F.collect_list("player_name")).alias("names"))


def pair_count_lower_bound(sides: DataFrame, k: int, probe_names: int = PROBE_NAMES) -> int:
    """A lower bound on the k-th largest pair count.

    The exact pair counts among the ``probe_names`` most frequent names are a
    subset of all pair counts, so their k-th largest cannot exceed the true one.
    Returns 1 (no pruning) when the probe has fewer than k pairs.
    """
    per_name = sides.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
    probe = per_name.orderBy(F.col("n").desc(), F.col("player_name")).limit(probe_names).select("player_name")
    probe_sides = sides.join(F.broadcast(probe), "player_name", "left_semi")
    counts = _pairs_of(_sets_of(probe_sides))
    kth = counts.orderBy(F.col("together").desc()).limit(k).agg(
        F.count(F.lit(1)).alias("n"), F.min("together").alias("m")
    ).first()
    return int(kth["m"]) if kth["n"] == k else 1


def frequent_pairs(starters: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs that most often start together, ranked 1..k.

    Exact, with pruning: a pair in the top k starts together at least L times,
    L being :func:`pair_count_lower_bound`, so both its names start on at least L
    sides.  Names below that are dropped before any pair is formed, which keeps
    the pair expansion to the frequent names of each lineup.
    """
    ensure_checkpoint_dir(starters.sparkSession)
    # Two passes read the distinct lineup entries: keep them once in the checkpoint folder.
    sides = _sides_of(starters).checkpoint(eager=True)
    bound = pair_count_lower_bound(sides, k)
    frequent = sides.groupBy("player_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= bound)
    kept = sides.join(frequent.select("player_name"), "player_name", "left_semi")
    counts = _pairs_of(_sets_of(kept)).where(F.col("together") >= bound)
    order = [F.col("together").desc(), F.col("player_a").asc(), F.col("player_b").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("pair_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("pair_rank", "player_a", "player_b", "together")
