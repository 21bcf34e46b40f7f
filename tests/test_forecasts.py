"""Lineup forecasts on made-up lineups and on the landing tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.plans.forecasts import lineup_forecast, next_lineup_forecast, outcomes

DAY = dt.date(2024, 1, 1)
COLUMNS = "match_id STRING, side INT, club STRING, match_date DATE, player_name STRING"


def season(coming):
    """Forty weekly matches of club A before the day, then those in ``coming``; all names are made up."""
    rows = []
    for week in range(40):
        day = DAY - dt.timedelta(days=7 * (week + 1))
        names = ["always", "always", *(["half"] if week % 2 else []), *(["gone"] if week > 30 else [])]
        rows += [(f"old{week}", 1, "A", day, name) for name in names]
    rows.append(("other", 2, "B", DAY - dt.timedelta(days=3), "gone"))
    rows += [("odd", 1, None, DAY, "always"), ("odd", 2, "A", None, "always"), ("odd2", 1, "A", DAY, None)]
    return rows + coming


def test_chances_follow_earlier_lineups_only(spark):
    coming = [("new", 2, "A", DAY, "always"), ("new", 2, "A", DAY, "stranger"), ("new", 1, "C", DAY, "half")]
    got = {r.player_name: r for r in lineup_forecast(spark.createDataFrame(season(coming), COLUMNS), DAY).collect()}
    assert {name: (r.match_id, r.side, r.started) for name, r in got.items()} == {
        "always": ("new", 2, True), "half": ("new", 2, False), "gone": ("new", 2, False)
    }
    assert got["always"].start_chance > 0.9 > 0.7 > got["half"].start_chance > 0.3 > 0.1 > got["gone"].start_chance

    changed = [(*row[:4], "someone else") for row in coming]
    again = lineup_forecast(spark.createDataFrame(season(changed), COLUMNS), DAY).collect()
    assert {r.player_name: r.start_chance for r in again} == {n: r.start_chance for n, r in got.items()}


def test_no_earlier_matches_give_no_rows(spark):
    assert lineup_forecast(spark.createDataFrame([("m", 1, "A", DAY, "x")], COLUMNS), DAY).count() == 0
    assert lineup_forecast(spark.createDataFrame([], COLUMNS), DAY).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_halves_the_error_of_the_plain_rate(spark, data_dir, scale):
    started = F.col("started").cast("int")
    error, rate = next_lineup_forecast(spark, str(data_dir / scale)).agg(
        F.avg((F.col("start_chance") - started) ** 2), F.avg(started)
    ).first()
    assert error <= rate * (1 - rate) / 2


def test_outcomes_read_each_part_of_the_lineups_once(spark):
    rows = [("old", 1, "A", DAY - dt.timedelta(days=7), ["x", "y"]), ("new", 2, "A", DAY, ["y", "z"])]
    sides = spark.createDataFrame(rows, "match_id string, side int, club string, match_date date, names array<string>")
    found = outcomes(sides, DAY)
    assert {(r.match_id, r.player_name, r.started) for r in found.collect()} == {("new", "x", False), ("new", "y", True)}
    # The lineups to come, the records, and when a name last started anywhere.
    assert found._jdf.queryExecution().sparkPlan().toString().count("ExistingRDD") == 3
