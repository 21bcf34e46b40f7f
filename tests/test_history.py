"""Earlier top lists and club seasons on small hand-made rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from touchline.plans import history
from touchline.sources import landing


def at(hour):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_blocks_cover_each_run_once(spark):
    pairs = [(i, j) for i in range(14) for j in range(i + 1, 15)]
    rows = spark.createDataFrame(pairs, "i int, j int").withColumn("blocks", history.blocks_of(F.col("i"), F.col("j"), 4))
    for row in rows.collect():
        covered = [run for level, block in row.blocks for run in range(block << level, (block + 1) << level)]
        assert sorted(covered) == list(range(row.i, row.j)) and len(row.blocks) <= 6


def test_runs_see_what_had_arrived(spark):
    # Made-up roster records and match files that come in before, between and after the runs.
    def record(key, name, enqueued, processed):
        return (key, name, None, None, None, at(enqueued), at(processed), 0)

    records = spark.createDataFrame(
        [record(1, "a", 0, 0), record(2, "b", 0, 0), record(2, "c", 30, 60), record(2, "b2", 10, 80), record(3, None, 0, 0)],
        landing.PLAYER_INFO_SCHEMA,
    )
    versions = [(5, ["a", "b", None]), (50, ["b", "b", "c", "z"]), (70, ["c", "a"])]
    files = spark.createDataFrame(
        [(f"{h}.json", at(h), json.dumps({"m": {"team1_startings": names}})) for h, names in versions],
        landing.MATCH_FILES_SCHEMA,
    )
    runs = spark.createDataFrame(
        [(1, at(1)), (2, at(5)), (3, at(50)), (4, at(60)), (5, at(60)), (6, at(200))], "run_id long, exec_started_timestamp timestamp"
    )
    got = {}
    for r in history.top_of_every_run(runs, records, files, k=2).orderBy("run_id", "play_rank").collect():
        got.setdefault(r.run_id, []).append((r.player_name, r.played_games))
    assert got == {2: [("a", 1), ("b", 1)], 3: [("b", 2)], 4: [("c", 1)], 5: [("c", 1)], 6: [("a", 1), ("c", 1)]}
    assert history.top_of_every_run(runs.limit(0), records, files).count() == 0
    assert history.top_of_every_run(runs, records.limit(0), files).count() == 0
