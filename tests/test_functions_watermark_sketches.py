"""Birthday parsing, name folding, watermark lateness and sketches."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions.dates import parse_birthday
from touchline.functions.names import fold_name
from touchline.operators.sketches import approx_distinct, approx_quantiles, approx_top_items
from touchline.operators.watermark import flag_late


def test_parse_birthday(spark):
    cases = {
        "1999-02-28": dt.date(1999, 2, 28), " 1999-02-28 ": dt.date(1999, 2, 28), "28/02/1999": dt.date(1999, 2, 28),
        "1999-02-28 00:00:00": dt.date(1999, 2, 28), "1999-02-30": None, "31/31/1999": None, "": None,
        "unknown": None, "n/a": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    got = {r.s: r.d for r in df.select("s", parse_birthday(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_fold_name(spark):
    # Made-up spellings: NFD accents, blanks, case.
    df = spark.createDataFrame([("  Ana  María ",), ("ANA MARÍA",), ("Ana Maria",), (None,)], "n STRING")
    got = [r.f for r in df.select(fold_name(F.col("n")).alias("f")).collect()]
    assert got == ["ana maría", "ana maría", "ana maria", None]


def test_flag_late_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        arrival = base + dt.timedelta(minutes=(i * 7) % 500)
        event = arrival - dt.timedelta(minutes=(i * 37) % 400)
        rows.append((i, event, arrival))
    df = spark.createDataFrame(rows, "id INT, ev TIMESTAMP, arr TIMESTAMP").repartition(5)
    got = {r.id: r.late for r in flag_late(df, "ev", "arr", 7200).collect()}
    for i, ev, arr in rows:
        earlier = [e for _, e, a in rows if a < arr]
        wm = max(earlier) - dt.timedelta(hours=2) if earlier else None
        assert got[i] == (wm is not None and ev < wm), i


def test_sketch_bounds(spark):
    rows = [("hot",)] * 3000 + [(f"n{i % 2000}",) for i in range(9000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "player_name STRING")
    est = approx_distinct(df, "player_name", "d").first()["d"]
    assert abs(est - 2001) <= 0.05 * 2001
    top = {r.player_name: r.est for r in approx_top_items(df, "player_name", 5, "est").collect()}
    assert abs(top["hot"] - 3000) <= 0.001 * 12000
    qs = {r.q: r.v for r in approx_quantiles(df.select(F.length("player_name").alias("v")), "v", [0.5]).collect()}
    assert qs[0.5] in (3, 4, 5)


def test_top_items_are_complete_when_counts_are_flat(spark):
    names = spark.range(240_000).select(F.concat(F.lit("n"), F.col("id") % 80_000).alias("player_name"))
    top = approx_top_items(names, "player_name", 20, "est").collect()
    assert len({r.player_name for r in top}) == 20
    assert all(abs(r.est - 3) <= 0.001 * 240_000 for r in top)
