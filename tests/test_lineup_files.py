"""The lineup run and stream over plain files."""

import json
from urllib.parse import quote

from compare import rows_of_spark
from touchline.operators import lineups
from touchline.plans.runs import run_lineup_from_files
from touchline.sources import keyed_json
from touchline.sources.files import read_keyed_json_files
from touchline.streaming.lineups import start_lineup_file_stream
from touchline.workspace import Workspace

# Made-up deliveries: a corrected match, a truncated file, a byte-order mark and names that need quoting.
DELIVERIES = {
    ("20240101T100000.000001Z", "s/round 1+é.json"): json.dumps({"1": {"team1_startings": ["Ann", "Bo"]}}),
    ("20240101T100000.000002Z", "s/a%20b.json"): json.dumps({"1": {"team1_startings": ["Ann", "Ann"]}}),
    ("20240102T000000.000000Z", "s/cut.json"): '{"2": {"team1_startings": ["Bo"',
    ("20240103T000000.000000Z", "t/bom.json"): "\ufeff" + json.dumps({"3": {"team2_startings": ["Çem", None]}}) + "\r\n",
}
ROSTER = """player_name,_c0,team,birthday,position,event_enqueued_utc_time,event_processed_utc_time,partition_id
Ann,1,T,2000-01-02,GK,2024-01-01T00:00:00Z,2024-01-01T00:00:01Z,0
Bo,2,T,,FW,2024-01-01T00:00:00Z,2024-01-01T00:00:01Z,0
Çem,3,,,,2024-01-01T00:00:00Z,2024-01-01T00:00:01Z,0
"""


def test_run_and_stream_over_files_in_any_folders(spark, scratch):
    roster = scratch / "files_roster.csv"
    roster.write_text(ROSTER, encoding="utf-8")
    for layout in ("flat", "deep"):
        folder = scratch / f"files_{layout}"
        for i, ((stamp, path), body) in enumerate(DELIVERIES.items()):
            place = folder / (f"{9 - i}/x" if layout == "deep" else "")
            place.mkdir(parents=True, exist_ok=True)
            (place / f"{stamp}_{quote(path, safe='')}").write_bytes(body.encode("utf-8"))
        read = read_keyed_json_files(spark, str(folder)).collect()
        assert {(r.modified_at.strftime("%Y%m%dT%H%M%S.%fZ"), r.file_path): r.body for r in read} == DELIVERIES

        ws = Workspace.open(spark, scope=f"files_{layout}")
        got = run_lineup_from_files(ws, str(roster), str(folder)).collect()
        assert {(r._c0, r.player_name, r.played_games) for r in got} == {(1, "Ann", 2), (3, "Çem", 1)}
        assert [r.file_path for r in spark.table(ws.table("match_files_quarantine")).collect()] == ["s/cut.json"]
        assert spark.table(ws.table("top10_most_played")).count() == 2

        streamed = Workspace.open(spark, scope=f"files_stream_{layout}")
        start_lineup_file_stream(streamed, str(folder), max_files_per_trigger=1).awaitTermination()
        for name in ("all_starting_players", "all_starting_players_agg_2"):
            assert rows_of_spark(spark.table(streamed.table(name))) == rows_of_spark(spark.table(ws.table(name)))


def test_files_without_a_stamp_keep_the_facts_of_the_storage(spark, scratch):
    folder = scratch / "files_plain"
    folder.mkdir()
    (folder / "m.json").write_text("{}")
    row = read_keyed_json_files(spark, str(folder)).first()
    assert row.file_path.endswith("files_plain/m.json") and row.modified_at is not None and row.body == "{}"


def test_texts_of_a_folder_are_parsed_where_they_are_read(spark, scratch, monkeypatch):
    folder = scratch / "files_in_place"
    folder.mkdir()
    (folder / "m.json").write_text(json.dumps({"1": {"team1_startings": ["Ann"]}}))
    roster = scratch / "files_in_place.csv"
    roster.write_text(ROSTER, encoding="utf-8")
    dealt = []
    monkeypatch.setattr(keyed_json, "spread", lambda files, *key: dealt.append(files) or files)
    ws = Workspace.open(spark, scope="files_in_place")
    assert [r.player_name for r in run_lineup_from_files(ws, str(roster), str(folder)).collect()] == ["Ann"]
    start_lineup_file_stream(Workspace.open(spark, scope="files_in_place_stream"), str(folder)).awaitTermination()
    assert not dealt


def test_starts_are_counted_from_whole_lineups(spark, scratch, monkeypatch):
    folder = scratch / "files_counted"
    folder.mkdir()
    (folder / "m.json").write_text(json.dumps({"1": {"team1_startings": ["Ann", None, "Ann"]}, "2": {}}))
    roster = scratch / "files_counted.csv"
    roster.write_text(ROSTER, encoding="utf-8")
    read, count = [], lineups.appearance_counts
    monkeypatch.setattr(lineups, "appearance_counts", lambda starters: read.append(starters.inputFiles()) or count(starters))
    ws, streamed = Workspace.open(spark, scope="files_counted"), Workspace.open(spark, scope="files_counted_stream")
    run_lineup_from_files(ws, str(roster), str(folder))
    start_lineup_file_stream(streamed, str(folder)).awaitTermination()
    for tables in (ws, streamed):
        counts = spark.table(tables.table("all_starting_players_agg_2")).collect()
        assert {(r.player_name, r.played_games) for r in counts} == {("Ann", 2), (None, 1)}
    assert len(read) == 2 and all(files and "all_starting_players" not in str(files) for files in read)
