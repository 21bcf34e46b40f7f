from collections import Counter

import pytest

from touchline.operators.changes import row_changes

SCHEMA = "a int, b string, c array<string>"


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_changes_match_repeated_rows_one_to_one(spark, buckets):
    before = [(1, "x", None)] * 3 + [(2, None, ["q"]), (None, None, None), (4, "é", [])] + [(i, "same", ["s"]) for i in range(10, 60)]
    after = [(1, "x", None)] * 2 + [(2, None, ["q"])] * 2 + [(None, None, None), (4, "e", [])] + [(i, "same", ["s"]) for i in range(10, 60)]
    key = lambda r: (r[0], r[1], None if r[2] is None else tuple(r[2]))
    old, new = Counter(map(key, before)), Counter(map(key, after))
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (before, after)]
    got = {key(r): (r.added, r.removed) for r in row_changes(frames[0].select("c", "a", "b"), frames[1], buckets).collect()}
    assert got == {k: ((new - old)[k], (old - new)[k]) for k in (new - old) + (old - new)}
    assert row_changes(frames[0], frames[0].repartition(1), buckets).count() == 0
    assert row_changes(frames[0].limit(0), frames[1], buckets).selectExpr("sum(added)").first()[0] == len(after)


def test_a_null_that_moves_is_a_change(spark):
    schema = "a string, b string, c array<string>"
    before = spark.createDataFrame([(None, "x", ["p", None])], schema)
    for moved in [("x", None, ["p", None]), (None, "x", [None, "p"])]:
        assert row_changes(before, spark.createDataFrame([moved], schema)).count() == 2
