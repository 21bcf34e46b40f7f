import pytest

from touchline.sinks import buckets, tables
from touchline.workspace import Workspace

SCHEMA = "id string, at int, names array<string>"


@pytest.fixture
def ws(spark, request):
    return Workspace.open(spark, request.node.name)


def rows(frame):
    return sorted((r.id, r.at, r.names) for r in frame.collect())


def test_one_changed_row_rewrites_one_bucket(spark, ws):
    first = [(f"m{i}", 1, [str(i)]) for i in range(200)]
    assert rows(buckets.upsert(ws, spark.createDataFrame(first, SCHEMA), "matches", "id", ["at"])) == sorted(first)
    before = buckets.folders(ws, "matches")
    assert len(before) == buckets.DEFAULT_COUNT and len(set(before.values())) == len(before)
    update = spark.createDataFrame([("m7", 2, None), ("m8", 0, ["older"])], SCHEMA)
    merged = rows(buckets.upsert(ws, update, "matches", "id", ["at"]))
    assert merged == sorted([r for r in first if r[0] != "m7"] + [("m7", 2, None)])
    after = buckets.folders(ws, "matches")
    assert sum(before[b] != after[b] for b in before) == 1
    # Again: nothing wins, so nothing is written.
    assert rows(buckets.upsert(ws, update, "matches", "id", ["at"])) == merged
    assert buckets.folders(ws, "matches") == after


def test_null_keys_new_keys_and_empty_updates(spark, ws):
    none = spark.createDataFrame([], SCHEMA)
    assert rows(buckets.upsert(ws, none, "matches", "id", ["at"])) == []
    buckets.upsert(ws, spark.createDataFrame([("a", 3, []), ("a", 5, ["x"])], SCHEMA), "matches", "id", ["at"])
    found = buckets.upsert(ws, spark.createDataFrame([(None, 1, None), (None, 2, ["y"])], SCHEMA), "matches", "id", ["at"])
    assert {(r.id, r.at) for r in found.collect()} == {("a", 5), (None, 2)}
    assert buckets.upsert(ws, none, "matches", "id", ["at"]).count() == 2


def test_least_row_wins_and_plain_tables_are_divided(spark, ws):
    frame = spark.createDataFrame([("a", 3, ["x"]), ("a", 2, ["y"])], SCHEMA)
    assert rows(buckets.upsert(ws, frame, "least", "id", ["at"], take="min")) == [("a", 2, ["y"])]
    tables.publish(ws, spark.createDataFrame([("a", 1, ["old"]), ("b", 9, ["b"])], SCHEMA), "plain")
    assert rows(buckets.upsert(ws, frame, "plain", "id", ["at"])) == [("a", 3, ["x"]), ("b", 9, ["b"])]


def test_a_new_table_is_written_without_copies_on_the_way(spark, ws, monkeypatch):
    monkeypatch.setattr(buckets, "stored_once", None)
    frame = spark.createDataFrame([("a", 1, ["x"]), ("a", 2, ["y"]), ("b", 1, None)], SCHEMA)
    assert rows(buckets.upsert(ws, frame, "fresh", "id", ["at"])) == [("a", 2, ["y"]), ("b", 1, None)]


def test_a_table_dealt_by_range_has_few_files_and_one_row_for_each_key(spark):
    ws = Workspace.open(spark, scope="few_files")
    rows = [(key, at) for key in [None, "", *map(str, range(400))] for at in (2, 1, 2)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = buckets.upsert(ws, spark.createDataFrame(rows, "id string, at int"), "few", "id", ["at"], by_range=True)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got.collect()), key=str) == sorted({(key, 2) for key, _ in rows}, key=str)
    assert len(got.inputFiles()) <= tasks + buckets.DEFAULT_COUNT
