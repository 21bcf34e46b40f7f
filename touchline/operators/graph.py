"""Connected components of the teammate graph.

Names are nodes; two names are linked when they start on the same side of a
match.  Linking every name of a lineup side to the side's smallest name gives
the same components as linking all pairs, with one edge per lineup entry
instead of a quadratic number.

Components come from the alternating large-star / small-star iteration
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
every round is two aggregations and two joins over the edge list, it converges
in O(log^2 n) rounds, and at the end every component is a star around its
smallest node.  High-degree nodes (the ``Unknown`` placeholder links to most
lineups) are only ever aggregated with map-side partial aggregation or joined
to a one-row-per-node table, never collected.  Each round's edges are
checkpointed to the shared checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.workspace import ensure_checkpoint_dir

# Safety stop: the iteration needs O(log^2 n) rounds in the worst case, a few dozen in practice.
MAX_ROUNDS = 1000


def lineup_star_edges(starters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``player_name``) and star edges (``u`` > ``v``) from starters rows.

    The named entries are checkpointed once; nodes and edges are both read from them.
    """
    ensure_checkpoint_dir(starters.sparkSession)
    named = starters.where(F.col("player_name").isNotNull()).select("match_id", "side", "player_name")
    named = named.checkpoint(eager=True)
    nodes = named.select("player_name").distinct()
    hubs = named.groupBy("match_id", "side").agg(F.min("player_name").alias("hub"))
    edges = (
        named.join(hubs, ["match_id", "side"])
        .where(F.col("player_name") != F.col("hub"))
        .select(F.col("player_name").alias("u"), F.col("hub").alias("v"))
        .distinct()
    )
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(lowest, "a")
        .select(F.col("b").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("x"), F.col("m"))
    own = lowest.select(F.col("u").alias("x"), F.col("m"))
    return moved.unionByName(own).where(F.col("x") != F.col("m")).select(
        F.col("x").alias("u"), F.col("m").alias("v")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and that neighbour has none.

    Both conditions are checked in one job.
    """
    multi_parent = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
    chained = edges.select(F.col("v").alias("u")).distinct().join(edges.select("u").distinct(), "u")
    return multi_parent.unionByName(chained).isEmpty()


def star_forest(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Link every node that has an edge straight to the smallest node of its component.

    ``edges`` has columns ``u`` and ``v`` of any orderable type; their direction does
    not matter and loops are ignored.  The result has one row (``u``, ``v``) for each
    node that is not the smallest of its component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        # A round leaves a converged graph unchanged, so the first check comes after it.
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``player_name``, ``component`` (smallest name of its component), ``component_size``."""
    current = star_forest(edges, max_rounds)
    labelled = nodes.join(current, nodes["player_name"] == current["u"], "left").select(
        "player_name", F.coalesce(F.col("v"), F.col("player_name")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("player_name", "component", "component_size")
