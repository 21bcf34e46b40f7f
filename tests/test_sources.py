"""Readers by path: CSV round trip, keyed JSON files read whole, file listing, storage roots."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import rows_of_spark
from touchline.plans.matches import match_records, schema_report
from touchline.plans import roster
from touchline.sources import files
from touchline.workspace import Workspace

ROSTER_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("position", T.StringType()),
])

# Made-up roster rows with commas, quotes, accents, NULLs and a name with a line break.
ROSTER_ROWS = [
    (0, "Ada", "Reds", dt.date(1995, 3, 1), "GK"),
    (1, "Çağrı", "Reds", dt.date(1995, 7, 15), "DF"),
    (2, "Lee, Jr.", "Blues", dt.date(2000, 2, 29), "MF"),
    (3, 'Mo "The Wall"', None, None, "FW"),
    (4, "Two\nLines", "Greens", dt.date(1998, 12, 31), None),
]


def test_csv_round_trip(spark, scratch):
    path = str(scratch / "roster_csv")
    df = spark.createDataFrame(ROSTER_ROWS, ROSTER_SCHEMA)
    df.write.mode("overwrite").option("header", "true").csv(path)
    back = files.read_csv(spark, path, ROSTER_SCHEMA)
    assert rows_of_spark(back) == rows_of_spark(df)
    inferred = files.read_csv(spark, path)
    assert dict(inferred.dtypes)["birthday"] == "date"


def test_keyed_json_files_read_whole(spark, scratch):
    folder = scratch / "keyed_files"
    os.makedirs(folder / "2024", exist_ok=True)
    # Made-up lineups.
    docs = {
        "2024/a.json": {"1": {"team1_startings": ["A", None], "team2_startings": []}, "cup.2": {"team1_startings": ["B"]}},
        "2024/b.json": {},
    }
    for rel, doc in docs.items():
        with open(folder / rel, "w", encoding="utf-8") as fh:
            json.dump(doc, fh, indent=4, ensure_ascii=False)
    read = files.read_keyed_json_files(spark, str(folder / "*" / "*.json"))
    assert read.count() == 2
    got = sorted((r.match_id, r.team1_startings, r.team2_startings) for r in match_records(read).collect())
    assert got == [("1", ["A", None], []), ("cup.2", ["B"], None)]


def test_file_listing_skips_markers(spark, scratch):
    path = str(scratch / "listing")
    spark.range(10).repartition(3).write.mode("overwrite").parquet(path)
    listed = files.list_data_files(spark, path)
    names = [r.path.rsplit("/", 1)[-1] for r in listed.collect()]
    assert names and all(n.endswith(".parquet") for n in names)


def test_storage_root_options_apply_to_its_reads(spark, data_dir):
    root = files.StorageRoot("landing", f"file://{data_dir / 'sf0.001'}", {"mergeSchema": "false"})
    df = root.read(spark, "player_info.parquet")
    assert df.count() == spark.read.parquet(str(data_dir / "sf0.001" / "player_info.parquet")).count()


def test_schema_report_matches_python(spark, data_dir):
    root = data_dir / "sf0.01"
    table = spark.read.parquet(str(root / "match_files.parquet"))
    got = {(r.field, r.json_type): r.matches for r in schema_report(table).collect()}

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    want = {}
    for r in table.select("body").toLocalIterator():
        text = r.body[1:] if r.body.startswith("\ufeff") else r.body
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for match in doc.values():
            if not isinstance(match, dict):
                continue
            for field, value in match.items():
                want[(field, kind(value))] = want.get((field, kind(value)), 0) + 1
                if isinstance(value, list):
                    for t in {kind(x) for x in value}:
                        want[(field + "[]", t)] = want.get((field + "[]", t), 0) + 1
    assert got == want


def test_storage_root_from_configuration(spark, data_dir):
    spark.conf.set("spark.touchline.root.archive.uri", f"file://{data_dir / 'sf0.001'}")
    spark.conf.set("spark.touchline.root.archive.option.recursiveFileLookup", "false")
    try:
        root = files.StorageRoot.from_conf(spark, "archive")
        assert root.options == {"recursiveFileLookup": "false"}
        assert root.read(spark, "match_files.parquet").count() > 0
    finally:
        spark.conf.unset("spark.touchline.root.archive.uri")
        spark.conf.unset("spark.touchline.root.archive.option.recursiveFileLookup")


def test_storage_root_reads_redact_credential_options(spark, data_dir):
    import re

    root = files.StorageRoot("vault", f"file://{data_dir / 'sf0.001'}", {})
    root.read(spark, "player_info.parquet")
    pattern = re.compile(spark.conf.get(files.REDACTION_SETTING).replace("(?i)", ""), re.IGNORECASE)
    for option in ("fs.azure.account.key.example.blob.core.windows.net", "fs.azure.sas.container.account", "url"):
        assert pattern.search(option), option


def test_roster_csv_ingest_round_trip(spark, data_dir, scratch):
    from touchline.plans.roster import current_roster, ingest_roster_csv
    from touchline.workspace import Workspace

    records = spark.read.parquet(str(data_dir / "odd" / "player_info.parquet"))
    roster = current_roster(records)
    path = str(scratch / "roster_export_csv")
    roster.select(
        "_c0", "player_name", "team", F.date_format("birthday", "dd/MM/yyyy").alias("birthday"), "position"
    ).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)
    ws = Workspace.open(spark, scope="csv_ingest")
    saved = ingest_roster_csv(ws, path)
    want = roster.select("_c0", "player_name", "team", "birthday", "position")
    assert rows_of_spark(saved.drop("enqueued_at")) == rows_of_spark(want)
    assert spark.table("players_only_csv").count() == want.count()


def test_damaged_csv_records_are_set_aside(spark, scratch):
    # Made-up records; some are damaged on purpose.
    folder = scratch / "damaged_csv"
    folder.mkdir()
    header = "_c0,team,player_name,birthday,position,event_enqueued_utc_time,event_processed_utc_time,partition_id\n"
    time = "2024-01-02T03:04:05.000006Z"
    good = [f'1,"A, B","two\nlines",unknown,GK,{time},{time},3', f"2,,,,,{time},{time},4"]
    bad = [f"3,T,N,,GK,n/a,{time},3", f"1,T,N,,GK,{time},{time}", f"x,T,N,,GK,{time},{time},1", f'5,"T ""q""",N,,GK,{time},{time},1,9']
    (folder / "a.csv").write_text(header + "\n".join([good[0], bad[0], bad[1], bad[0]]) + "\n", encoding="utf-8")
    (folder / "b.csv").write_text(header + "\n".join([bad[2], good[1], bad[3]]) + "\n", encoding="utf-8")
    ws = Workspace.open(spark, scope="damaged_csv")
    loaded = {r._c0: r for r in roster.ingest_damaged_csv(ws, str(folder), multi_line=True).collect()}
    assert set(loaded) == {1, 2} and loaded[1].player_name == "two\nlines" and loaded[1].birthday is None
    aside = sorted((r.record.strip(), r.reason) for r in spark.table(ws.table("roster_csv_quarantine")).collect())
    reasons = ["unreadable event_enqueued_utc_time", "wrong number of fields", "unreadable _c0", "wrong number of fields"]
    assert aside == sorted(zip([*bad, bad[0]], [*reasons, reasons[0]]))
