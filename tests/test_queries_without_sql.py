"""Queries with no expected-result SQL, checked against brute force, exact counts or round trips."""

import datetime as dt
import json
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from touchline.plans import appearances, exports, matches, reports, roster
from touchline.streaming import roster as roster_stream


def table(data_dir, scale, name):
    return pq.read_table(str(data_dir / scale / f"{name}.parquet")).to_pylist()


def python_starters(data_dir, scale):
    best = {}
    for f in table(data_dir, scale, "match_files"):
        text = f["body"][1:] if f["body"].startswith("\ufeff") else f["body"]
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for key, value in doc.items():
            rank = (f["modified_at"], f["file_path"].encode())
            if key not in best or rank > best[key][0]:
                best[key] = (rank, value)
    rows = []
    for key, (_, value) in best.items():
        for side, field in ((1, "team1_startings"), (2, "team2_startings")):
            arr = value.get(field) if isinstance(value, dict) else None
            if isinstance(arr, list):
                rows += [(key, side, i + 1, x) for i, x in enumerate(arr)]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_variants(spark, data_dir, scale):
    def fold(s):
        return "".join(c.lower() for c in " ".join(unicodedata.normalize("NFC", s).split()))

    groups = {}
    for r in table(data_dir, scale, "player_info"):
        if r["player_name"] is not None:
            groups.setdefault(fold(r["player_name"]), set()).add(r["player_name"])
    want = {k: sorted(v, key=str.encode) for k, v in groups.items() if len(v) >= 2}
    got = {r.folded_name: r.spelling_list for r in roster.roster_name_variants(spark, str(data_dir / scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_on_delivered_files(spark, data_dir, scale):
    got = {r.file_path: (r.valid, r.n_matches) for r in matches.match_files_validate(spark, str(data_dir / scale)).collect()}
    for f in table(data_dir, scale, "match_files"):
        text = f["body"][1:] if f["body"].startswith("\ufeff") else f["body"]
        try:
            doc = json.loads(text)
            ok = isinstance(doc, dict)
        except ValueError:
            ok = False
        assert got[f["file_path"]] == (ok, len(doc) if ok else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, data_dir, scale):
    root = str(data_dir / scale)
    starters = [r for r in python_starters(data_dir, scale) if r[3] is not None]
    counts = Counter(r[3] for r in starters)
    n_names = len(counts)
    est = appearances.approx_distinct_starters(spark, root).first()["distinct_starters"]
    assert abs(est - n_names) <= 0.05 * n_names

    total = len(starters)
    top = {r.player_name: r.est_games for r in appearances.approx_top_starters(spark, root).collect()}
    assert len(top) == min(20, n_names)
    for name, e in top.items():
        assert abs(e - counts[name]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, n_names) - 1]
    for name, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert name in top

    values = sorted(counts.values())
    for r in appearances.approx_games_quantiles(spark, root).collect():
        ranks = [i for i, v in enumerate(values, 1) if v == r.played_games]
        assert ranks and min(abs(i - r.q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_birthday_quantiles_within_bounds(spark, data_dir):
    root = str(data_dir / "sf0.01")
    days = sorted(r.birthday for r in roster.current_roster(
        spark.read.parquet(f"{root}/player_info.parquet")).collect() if r.birthday is not None)
    for r in reports.approx_birthday_quantiles(spark, root).collect():
        ranks = [i for i, v in enumerate(days, 1) if v == r.birthday]
        assert ranks and min(abs(i - r.q * len(days)) for i in ranks) <= 0.01 * len(days) + 1


def test_components_on_delivered_lineups(spark, data_dir):
    rows = python_starters(data_dir, "sf0.01")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sides = {}
    for m, side, _, name in rows:
        if name is not None:
            parent.setdefault(name, name)
            sides.setdefault((m, side), []).append(name)
    for names in sides.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[a] = b
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {}
    for group in members.values():
        low = min(group, key=str.encode)
        for n in group:
            want[n] = (low, len(group))
    got = {r.player_name: (r.component, r.component_size)
           for r in appearances.teammate_components(spark, str(data_dir / "sf0.01")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_lines_round_trip(spark, data_dir, scale):
    root = str(data_dir / scale)
    back = exports.matches_to_json_lines(spark, root)
    current = matches.current_matches(matches.match_records(spark.read.parquet(f"{root}/match_files.parquet")))
    assert rows_of_spark(back) == rows_of_spark(current.select("match_id", "team1_startings", "team2_startings"))


def test_position_folders(spark, data_dir):
    root = str(data_dir / "odd")
    got = {r.position: (r.rows, r.files) for r in exports.roster_by_position_folders(spark, root).collect()}
    want = Counter(r.position for r in roster.current_roster(
        spark.read.parquet(f"{root}/player_info.parquet")).collect())
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert all(v[1] >= 1 for v in got.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_events_brute_force(spark, data_dir, scale):
    rows = table(data_dir, scale, "player_info")
    got = {r.window_start: (r.events, r.late_dropped)
           for r in roster_stream.stream_roster_hourly_events(spark, str(data_dir / scale)).collect()}
    want = {}
    for r in rows:
        earlier = [x["event_enqueued_utc_time"] for x in rows
                   if x["event_processed_utc_time"] < r["event_processed_utc_time"]]
        late = bool(earlier) and r["event_enqueued_utc_time"] < max(earlier) - dt.timedelta(hours=2)
        start = r["event_enqueued_utc_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        e, l = want.get(start, (0, 0))
        want[start] = (e + (not late), l + late)
    assert got == want
