"""Exports and reads by path: JSON lines, position folders, storage roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.matches import current_matches, match_records
from touchline.plans.roster import ROSTER_COLUMNS, current_roster
from touchline.sinks import tables
from touchline.sources import files, landing
from touchline.workspace import Workspace

JSON_LINES = "matches_jsonl"
BY_POSITION = "roster_by_position"


def export_json_lines(ws: Workspace, current: DataFrame) -> DataFrame:
    """Write current matches as JSON lines and read them back.

    The export is the external table ``matches_jsonl``, which shows the newest one; earlier files stay.
    """
    lines = current.select("match_id", "team1_startings", "team2_startings")
    tables.save_at_location(lines, ws.table(JSON_LINES), ws.path("exports", JSON_LINES), "json")
    return files.read_json_lines(ws.spark, tables.location(ws, JSON_LINES), files.LINEUP_LINE_SCHEMA)


def roster_position_folders(ws: Workspace, roster: DataFrame) -> DataFrame:
    """Write the roster in one folder per position, list the data files and read them back.

    Returns per position the rows read back from its folder and the number of
    data files listed there.  Folders are named by the position after an underscore, so that
    empty text has a folder apart from that of NULL; the files hold the position itself.
    The export is the external table ``roster_by_position``, which shows the newest one; earlier files stay.
    """
    rows = roster.select(*ROSTER_COLUMNS)
    folder = F.concat(F.lit("_"), "position")
    back = tables.save_at_location(rows, ws.table(BY_POSITION), ws.path("exports", BY_POSITION), folders_by=folder)
    # File metadata gives paths in the percent-encoded form of a URI, the listing as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    per_file = back.select("position", path.alias("path")).groupBy("path", "position").agg(F.count(F.lit(1)).alias("n"))
    listed = files.list_data_files(ws.spark, tables.location(ws, BY_POSITION), "*.parquet").select("path")
    joined = listed.join(per_file, "path")
    return joined.groupBy("position").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def matches_to_json_lines(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace.open(spark, source=root)
    return export_json_lines(ws, current_matches(match_records(landing.match_files(spark, root))))


def roster_by_position_folders(spark: SparkSession, root: str) -> DataFrame:
    return roster_position_folders(Workspace.open(spark, source=root), current_roster(landing.player_info(spark, root)))


def storage_root_read(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing tables through a storage root and report rows and columns per dataset.

    The root ``landing`` is taken from configuration when set; otherwise ``root``
    itself is used with no extra options.
    """
    try:
        storage = files.StorageRoot.from_conf(spark, "landing")
    except KeyError:
        storage = files.StorageRoot("landing", root)
    parts = []
    for name in ("match_files", "player_info"):
        df = storage.read(spark, f"{name}.parquet", "parquet", landing.SCHEMAS[name])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), F.lit(storage.uri).alias("root"), "rows", F.lit(len(df.columns)).alias("columns")
            )
        )
    return parts[0].unionByName(parts[1])
