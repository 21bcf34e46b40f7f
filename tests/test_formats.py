"""Roster records from CSV files, and tables saved in a chosen format."""

import csv

from touchline.plans import reports
from touchline.plans.roster import ingest_record_csv
from touchline.sinks import tables
from touchline.workspace import Workspace

# Made-up names with everything that CSV readers like to change.
NAMES = ["Ada, Jr.", ' "Mo" \\', "Çağrı\r\nx", "a\nb", "c\rd", "\\\"e", "  ", "é", "\t"]


def test_record_csv_keeps_text_exactly(spark, scratch):
    folder = scratch / "record_csv"
    folder.mkdir()
    header = ["team", "_c0", "player_name", "position", "partition_id", "birthday",
              "event_processed_utc_time", "event_enqueued_utc_time"]
    at = "2024-05-01T10:00:00.123456Z"
    for part in range(2):
        with open(folder / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
            writer.writerow(header)
            for i, name in enumerate(NAMES):
                if i % 2 == part:
                    writer.writerow(["", i, name, None, 3, "01/02/2000", at, at])
    ws = Workspace.open(spark, scope="record_csv")
    got = {r._c0: r for r in ingest_record_csv(ws, str(folder), multi_line=True).collect()}
    assert [got[i].player_name for i in range(len(NAMES))] == NAMES
    assert {(r.team, r.position, str(r.birthday)) for r in got.values()} == {("", None, "2000-02-01")}
    assert {r.enqueued_at.microsecond for r in got.values()} == {123456}


def test_tables_change_their_format(spark, data_dir):
    root = str(data_dir / "sf0.001")
    first = {r.table_name: r for r in reports.lineup_tables_in_format(spark, root).collect()}
    second = {r.table_name: r for r in reports.lineup_tables_in_format(spark, root, "parquet").collect()}
    assert {r.table_format for r in first.values()} == {"orc"} and len(first) == 4
    assert {r.table_format for r in second.values()} == {"parquet"}
    assert {n: r.row_count for n, r in first.items()} == {n: r.row_count for n, r in second.items()}


def test_second_write_keeps_the_catalog_entry(spark):
    ws = Workspace.open(spark, scope="kept_entry")
    tables.publish(ws, spark.range(3), "numbers")
    spark.sql(f"ALTER TABLE {ws.table('numbers')} SET TBLPROPERTIES ('kept' = 'yes')")
    assert tables.publish(ws, spark.range(5), "numbers").count() == 5
    assert "kept" in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {ws.table('numbers')}").collect()}
