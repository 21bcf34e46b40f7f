import random
import re
from itertools import combinations

import pytest

from touchline.plans.regulars import regular_groups

SCHEMA = "match_id string, side int, club string, player_name string"


@pytest.mark.parametrize("share, least_lineups", [(0.5, 20), (0.3, 5), (0.1, 10)])
def test_groups_equal_a_count_of_all_combinations(spark, share, least_lineups):
    rng = random.Random(3)
    squad = ["Ada", "Bo", "Çağ", "Dee", "Éva", "Flo", "Unknown", "zoë"]
    lineups = []
    for club, n in {"Reds": 30, "Blues": 20, "Tiny": 4, None: 40, "": 10}.items():
        for _ in range(n):
            names = [p for i, p in enumerate(squad) if rng.random() < 0.95 - 0.1 * i]
            lineups.append((club, names + names[:1] + [None]))
    rows = [(str(i), 1 + i % 2, club, name) for i, (club, names) in enumerate(lineups) for name in names]
    want = {}
    for club in {c for c, _ in lineups if c is not None}:
        own = [set(names) - {None} for c, names in lineups if c == club and set(names) - {None}]
        for size in range(3, len(squad) + 1):
            for group in combinations(sorted(squad, key=str.encode), size):
                together = sum(set(group) <= names for names in own)
                if len(own) >= least_lineups and together and together * 10 >= round(share * 10) * len(own):
                    want[club, group] = (together, len(own))
    starters = spark.createDataFrame(rows, SCHEMA)
    got = regular_groups(starters, share, least_lineups).collect()
    assert {(r.club, tuple(r.players)): (r.together, r.lineups) for r in got} == want and len(got) == len(want) > 5


def test_repeated_rows_empty_names_and_missing_match_ids(spark):
    rows = [(match, 1, "Reds", name) for match in ("1", "2", None) for name in ("", "Ada", "Bo", None)]
    rows += [("2", 1, "Reds", "Ada"), (None, 1, "Reds", "Cy"), ("4", 2, "Reds", None), ("5", 1, None, "Ada")]
    got = regular_groups(spark.createDataFrame(rows, SCHEMA), 1.0, 3).collect()
    assert [(r.club, r.players, r.together, r.lineups) for r in got] == [("Reds", ["", "Ada", "Bo"], 3, 3)]
    assert regular_groups(spark.createDataFrame([], SCHEMA), 1.0, 0).collect() == []


def test_lineups_are_moved_once_and_no_table_is_sent_to_every_task(spark):
    groups = regular_groups(spark.createDataFrame([("1", 1, "Reds", "Ada")], SCHEMA))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(club#\d+, names#", plan)
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
