"""Teammate components and pairs against brute force on made-up lineups."""

import itertools
import random

from touchline.operators.graph import connected_components, lineup_star_edges
from touchline.operators.pairs import pair_counts


def lineups(seed=3, matches=300):
    rnd = random.Random(seed)
    names = [f"p{i:03d}" for i in range(400)] + ["Unknown"]
    rows = []
    for m in range(matches):
        for side in (1, 2):
            size = rnd.randint(0, 5)
            picked = [rnd.choice(names[: 60 + m]) for _ in range(size)]
            if rnd.random() < 0.1:
                picked.append(None)
            for pos, name in enumerate(picked, 1):
                rows.append((str(m), side, pos, name))
    return rows


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for m, side, _, name in rows:
        if name is None:
            continue
        parent.setdefault(name, name)
        groups.setdefault((m, side), []).append(name)
    for names in groups.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c], key=lambda s: s.encode()), len(members[c])) for n, c in comp.items()}


def test_components_match_union_find(spark):
    rows = lineups()
    starters = spark.createDataFrame(rows, "match_id STRING, side INT, pos INT, player_name STRING")
    nodes, edges = lineup_star_edges(starters)
    got = {r.player_name: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == union_find(rows)


def test_pair_counts_match_brute_force(spark):
    rows = lineups(seed=5, matches=120)
    starters = spark.createDataFrame(rows, "match_id STRING, side INT, pos INT, player_name STRING")
    got = {(r.player_a, r.player_b): r.together for r in pair_counts(starters).collect()}
    sets = {}
    for m, side, _, name in rows:
        if name is not None:
            sets.setdefault((m, side), set()).add(name)
    want = {}
    for names in sets.values():
        for a, b in itertools.combinations(sorted(names), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_frequent_pairs_with_pruning_equal_full_ranking(spark):
    from pyspark.sql import functions as F

    from touchline.operators.pairs import frequent_pairs, pair_counts

    rows = lineups(seed=11, matches=400)
    starters = spark.createDataFrame(rows, "match_id STRING, side INT, pos INT, player_name STRING")
    full = sorted(
        ((r.player_a, r.player_b, r.together) for r in pair_counts(starters).collect()),
        key=lambda t: (-t[2], t[0].encode(), t[1].encode()),
    )
    for k in (1, 10, 100):
        got = [(r.player_a, r.player_b, r.together) for r in frequent_pairs(starters, k).orderBy(F.col("pair_rank")).collect()]
        assert got == full[:k]
