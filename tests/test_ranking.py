"""Distributed ranking operators against brute force, with hot ties and many partitions."""

import random

from pyspark.sql import functions as F

from touchline.operators.ranking import competition_rank, full_row_number, rank_at_most, top_k


def sample_counts(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # A third of the names share one count, as a hot tie would.
    rows = [(f"n{i:05d}" + ("é" if i % 7 == 0 else ""), 1 if i % 3 == 0 else rnd.randint(1, 40)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "player_name STRING, played_games BIGINT").repartition(13)


def test_full_row_number_is_exact(spark):
    rows, df = sample_counts(spark)
    got = {r.player_name: r.play_rank for r in full_row_number(
        df, [F.col("played_games").desc(), F.col("player_name").asc()], "play_rank").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert got == {name: i + 1 for i, (name, _) in enumerate(ordered)}


def test_competition_rank_is_exact(spark):
    rows, df = sample_counts(spark)
    got = {r.player_name: r.play_rank for r in competition_rank(df, "played_games", "play_rank").collect()}
    want = {name: 1 + sum(1 for _, g2 in rows if g2 > g) for name, g in rows}
    assert got == want


def test_top_k_is_prefix_and_plans_without_full_sort(spark):
    _, df = sample_counts(spark)
    order = [F.col("played_games").desc(), F.col("player_name").asc()]
    top10 = [r.player_name for r in top_k(df, order, 10, "r").orderBy("r").collect()]
    top11 = [r.player_name for r in top_k(df, order, 11, "r").orderBy("r").collect()]
    assert top11[:10] == top10
    plan = top_k(df, order, 10, "r")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_rank_at_most_keeps_ties(spark):
    rows, df = sample_counts(spark)
    got = {r.player_name for r in rank_at_most(df, [F.col("played_games").desc()], 10, "rk").collect()}
    want = {name for name, g in rows if 1 + sum(1 for _, g2 in rows if g2 > g) <= 10}
    assert got == want
