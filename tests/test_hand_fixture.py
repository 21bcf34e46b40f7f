"""A seven-player roster and five matches whose every result can be checked by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.plans import reports
from touchline.plans.matches import current_matches, match_records
from touchline.plans.roster import current_roster

# Made-up roster records: one record per player id.
ROSTER = [
    (0, "Ada", "Reds", "1995-03-01", "GK"),
    (1, "Çağrı", "Reds", "1995-07-15", "DF"),
    (2, "Lee, Jr.", "Blues", "2000-02-29", "MF"),
    (3, "Mo", "Blues", "1998-12-31", "FW"),
    (4, "Mo", "Greens", "1998-12-31", "FW"),
    (5, "Bench", "Reds", "", "DF"),
    (6, "Free", None, "2000-01-01", "MF"),
]
# Made-up lineups: a NULL element, an empty and a missing lineup, a dotted id, a case variant.
MATCHES = {
    "0": {"team1_startings": ["Ada", "Çağrı"], "team2_startings": ["Lee, Jr.", "Mo"]},
    "1": {"team1_startings": ["Ada", "Ada"], "team2_startings": ["Mo", "Ghost"]},
    "10": {"team1_startings": ["Çağrı", None], "team2_startings": []},
    "cup.1": {"team1_startings": ["Free", "ada"], "team2_startings": None},
    "11": {"venue": "unused field"},
}


@pytest.fixture(scope="module")
def inputs(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(c0, n, team, b, pos, t, t, 0) for c0, n, team, b, pos in ROSTER],
        "_c0 BIGINT, player_name STRING, team STRING, birthday STRING, position STRING, "
        "event_enqueued_utc_time TIMESTAMP, event_processed_utc_time TIMESTAMP, partition_id INT",
    )
    files = spark.createDataFrame(
        [("landing/m.json", t, json.dumps(MATCHES, indent=2, ensure_ascii=False))],
        "file_path STRING, modified_at TIMESTAMP, body STRING",
    )
    roster = current_roster(records)
    current = current_matches(match_records(files))
    starters = lineups.flatten_starters(current)
    counts = lineups.appearance_counts(starters)
    return roster, current, starters, counts


def test_matches_starters_and_counts(inputs):
    _, current, starters, counts = inputs
    assert current.count() == 5
    assert starters.count() == 12
    assert starters.where(F.col("player_name").isNull()).count() == 1
    assert {r.player_name: r.played_games for r in counts.collect()} == {
        "Ada": 3, "Mo": 2, "Çağrı": 2, "Free": 1, "Ghost": 1, "Lee, Jr.": 1, "ada": 1, None: 1,
    }
    assert starters.select("player_name").distinct().count() == 8


def test_roster_joins(inputs):
    roster, _, _, counts = inputs
    left = {r._c0: r.played_games for r in reports.roster_left_join_games(roster, counts).collect()}
    assert len(left) == 7 and left[5] is None
    with_games = reports.roster_with_games(roster, counts).collect()
    assert len(with_games) == 6
    assert sorted(r.player_name for r in with_games if r.player_name == "Mo") == ["Mo", "Mo"]
    assert all(r.player_name != "Bench" for r in with_games)


def test_top_and_teams(inputs):
    roster, _, starters, counts = inputs
    top = [tuple(r) for r in reports.most_played(roster, counts, 10).orderBy("play_rank").collect()]
    assert top == [("Ada", 3, 1), ("Mo", 2, 2), ("Çağrı", 2, 3), ("Free", 1, 4), ("Lee, Jr.", 1, 5)]
    years = {r.born_year: r.players for r in reports.birth_years(roster).collect()}
    assert years == {1995: 2, 1998: 2, 2000: 2, None: 1}
    teams = {r.team: (r.player_count, r.team_rank) for r in reports.team_ranking(roster).collect()}
    assert teams == {"Reds": (3, 1), "Blues": (2, 2), "Greens": (1, 3), None: (1, 3)}
    started = starters.where(F.col("player_name").isNotNull()).select("player_name")
    by_starters = {r.team: (r.player_count, r.team_rank)
                   for r in reports.team_ranking(roster.join(started, "player_name", "left_semi")).collect()}
    assert by_starters == {"Reds": (2, 1), "Blues": (2, 1), "Greens": (1, 3), None: (1, 3)}
    sizes = {r._c0: r.team_size for r in reports.team_size_on_rows(roster).collect()}
    assert len(sizes) == 7 and sizes[6] is None and sizes[0] == 3
