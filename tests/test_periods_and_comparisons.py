import datetime as dt

from touchline.plans import comparisons
from touchline.plans.appearances import starters_from_files
from touchline.sources import landing
from touchline.workspace import Workspace


def test_run_changes_add_up_and_are_saved(spark, data_dir):
    root = str(data_dir / "sf0.001")
    report = {r.table_name: r for r in comparisons.run_changes_report(spark, root).collect()}
    assert set(report) == {"players_only", "all_starting_players", "all_starting_players_agg_2", "top10_most_played"}
    assert all(r.rows_before + r.added - r.removed == r.rows_after for r in report.values())
    assert report["all_starting_players"].added > 0 < report["players_only"].rows_before
    ws = Workspace.open(spark, scope="run_changes", source=root)
    saved = spark.table(ws.table("players_only_changes")).selectExpr("sum(added) a", "sum(removed) r").first()
    assert (saved.a, saved.r) == (report["players_only"].added, report["players_only"].removed)


def test_compared_tables_store_whole_lineups_and_the_finished_top_list(spark, data_dir):
    root = str(data_dir / "sf0.001")
    saved = comparisons.run_tables(landing.player_info(spark, root), landing.match_files(spark, root))
    stored = spark.read.parquet(*saved["all_starting_players"].inputFiles())
    assert stored.count() == stored.select("match_id").distinct().count() < saved["all_starting_players"].count()
    assert "Join" not in saved["top10_most_played"]._jdf.queryExecution().executedPlan().toString()


def test_stored_matches_give_the_same_starters(spark):
    # Made-up deliveries: a file that comes twice, a correction, a missing text and a file that is cut short.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first = ("a.json", at, '{"1": {"team1_startings": ["Ann", null, "Ann"]}, "2": {"team2_startings": []}, "": {}}')
    later = ("b.json", at + dt.timedelta(1), '{"1": {"team1_startings": ["", "Bo"], "team2_startings": ["Ann"]}}')
    rows = [first, first, later, ("c.json", None, None), ("d.json", None, '{"3": {"team1_startings": ["Cy"]}}'), ("e.json", at, '{"4": {')]
    files = spark.createDataFrame(rows, landing.MATCH_FILES_SCHEMA)
    want = {("1", 1, 1, ""), ("1", 1, 2, "Bo"), ("1", 2, 1, "Ann"), ("3", 1, 1, "Cy")}
    for stored_as in (None, "test_matches"):
        got = [tuple(r) for r in starters_from_files(files, stored_as).collect()]
        assert len(got) == len(want) and set(got) == want
        assert starters_from_files(files.limit(0), stored_as).collect() == []
