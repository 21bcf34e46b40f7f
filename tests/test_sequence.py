"""Predecessor within a key and global positions, with one hot key over many partitions."""

import random

from pyspark.sql import functions as F

from touchline.operators.sequence import global_positions, previous_within_key


def test_previous_within_key_hot_key(spark):
    rnd = random.Random(1)
    rows = [(0 if i % 2 else rnd.randint(1, 300), i, rnd.choice(["a", "b", None])) for i in range(4000)]
    df = spark.createDataFrame(rows, "k BIGINT, t INT, team STRING").repartition(11)
    got = {(r.k, r.t): (r.seq, r.prev_team, r.has_prev) for r in
           previous_within_key(df, "k", [F.col("t").asc()], ["team"]).collect()}
    by_key = {}
    for k, t, team in sorted(rows):
        by_key.setdefault(k, []).append((t, team))
    want = {}
    for k, items in by_key.items():
        for i, (t, _) in enumerate(items):
            want[(k, t)] = (i + 1, items[i - 1][1] if i else None, i > 0)
    assert got == want


def test_global_positions_cover_zero_to_n(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(9)
    got = sorted((r["v"], r["__pos"]) for r in global_positions(df, [F.col("v").desc()]).collect())
    assert got == [(v, 4999 - v) for v in range(5000)]
