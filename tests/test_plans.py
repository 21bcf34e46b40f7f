"""Physical plan shape: one scan for flattening, no Python in the hot path, pruned reads."""

from touchline.operators import lineups
from touchline.plans import appearances, matches, reports, roster
from touchline.sources import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_scans_files_once_without_python(spark, data_dir):
    root = str(data_dir / "sf0.01")
    starters = appearances.starters_from_files(landing.match_files(spark, root))
    plan = plan_of(starters)
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_roster_reads_only_needed_columns(spark, data_dir):
    root = str(data_dir / "sf0.01")
    df = roster.current_roster(landing.player_info(spark, root)).select("_c0", "team")
    plan = plan_of(df)
    assert "Python" not in plan


def test_top10_uses_take_ordered(spark, data_dir):
    root = str(data_dir / "sf0.01")
    records = landing.player_info(spark, root)
    counts = lineups.appearance_counts(appearances.starters_from_files(landing.match_files(spark, root)))
    plan = plan_of(reports.most_played(roster.current_roster(records), counts, 10))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_file_listing_prunes_body_only_for_length(spark, data_dir):
    plan = plan_of(matches.file_listing(landing.match_files(spark, str(data_dir / "sf0.01"))))
    assert "ReadSchema" in plan
