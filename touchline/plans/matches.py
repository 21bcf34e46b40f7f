"""Match jobs: from delivered keyed JSON files to current matches and starters.

``match_files`` holds one row per delivered file with its whole text.  Files may
be truncated (and delivered again later), corrected by a ``_v2`` file, or repeat
earlier matches, so a match id can occur in several files; the file with the
greatest ``modified_at`` (then the greatest path) holds the current version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.sinks import buckets, tables
from touchline.sources import keyed_json, landing
from touchline.sources import schema_report as schema_report_of
from touchline.workspace import Workspace, stored_once

MATCH_COLUMNS = ["match_id", "file_path", "modified_at", "team1_startings", "team2_startings"]
VERSION_ORDER = ["modified_at", "file_path"]
PLACEHOLDER = "Unknown"


def parse_files(files: DataFrame, spread: bool = True) -> DataFrame:
    """Parse every delivered file once: validity columns plus the map of its matches.

    Without ``spread`` the files are parsed in the tasks that read them.
    """
    files = files.select("file_path", "modified_at", "body")
    return keyed_json.parse_documents(keyed_json.spread(files) if spread else files)


def validation_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_path", "modified_at", "has_bom", "valid", F.col("n_keys").alias("n_matches"), "error")


def records_of(parsed: DataFrame) -> DataFrame:
    return keyed_json.typed_entries(
        parsed.select("file_path", "modified_at", "valid", "_text", "_variant"), "match_id", lineups.LINEUP_FIELDS
    )


def stored_documents(files: DataFrame, spread: bool = True) -> DataFrame:
    """Every file's validity and ``entries`` (its matches' lineups), parsed once and stored without the text."""
    parsed = parse_files(files, spread).drop("body")
    return stored_once(keyed_json.with_entries(parsed, "match_id", lineups.LINEUP_FIELDS), "match_documents")


def validate_files(files: DataFrame) -> DataFrame:
    """One row per file: has_bom, valid, n_matches and an error message for invalid text."""
    return validation_of(parse_files(files))


def invalid_files(validation: DataFrame) -> DataFrame:
    """The quarantine rows: invalid files with their error."""
    return validation.where(~F.col("valid")).select("file_path", "modified_at", "error")


def match_records(files: DataFrame) -> DataFrame:
    """One row per top-level key of each valid file, lineups as ARRAY<STRING>.

    Invalid files contribute no rows.  A match id found in n files gives n rows.
    """
    return records_of(parse_files(files))


def current_matches(records: DataFrame) -> DataFrame:
    """One row per match id, from its newest file."""
    return lineups.current_versions(records).select(*MATCH_COLUMNS)


def version_conflicts(records: DataFrame) -> DataFrame:
    """Match ids delivered in two or more files, distinct lineup versions and the winning file."""
    version = F.struct("team1_startings", "team2_startings")
    return (
        records.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct(version).alias("versions"),
            F.max(F.struct("modified_at", "file_path"))["file_path"].alias("latest_file"),
        )
        .where(F.col("files") >= 2)
    )


def quality_report(records: DataFrame) -> DataFrame:
    """Per valid file: matches, missing and empty lineups, entries, NULL and placeholder entries."""

    def per_match(test) -> F.Column:
        return sum((test(F.col(f)) for f in lineups.LINEUP_FIELDS), F.lit(0))

    def count_of(arr, cond) -> F.Column:
        return F.coalesce(F.array_size(F.filter(arr, cond)), F.lit(0))

    return records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(per_match(lambda a: a.isNull().cast("int"))).cast("bigint").alias("missing_lineups"),
        F.sum(per_match(lambda a: F.coalesce((F.array_size(a) == 0).cast("int"), F.lit(0)))).cast("bigint").alias(
            "empty_lineups"
        ),
        F.sum(per_match(lambda a: F.coalesce(F.array_size(a), F.lit(0)))).cast("bigint").alias("entries"),
        F.sum(per_match(lambda a: count_of(a, lambda x: x.isNull()))).cast("bigint").alias("null_entries"),
        F.sum(per_match(lambda a: count_of(a, lambda x: x == PLACEHOLDER))).cast("bigint").alias(
            "placeholder_entries"
        ),
    )


def schema_report(files: DataFrame) -> DataFrame:
    """Fields of the match objects with their JSON types and how many objects carry them.

    Array fields also report their element types as ``NAME[]``, counting the
    objects with at least one element of that type.  Each object lists its own findings, so
    one count over them is all that is shuffled.
    """

    def findings(field: F.Column) -> F.Column:
        own = F.array(F.struct(field["key"].alias("field"), keyed_json.json_type(field["value"]).alias("json_type")))
        elements = F.try_variant_get(field["value"], "$", "array<variant>")
        within = F.transform(
            F.array_distinct(F.transform(elements, keyed_json.json_type)),
            lambda kind: F.struct(F.concat(field["key"], F.lit("[]")).alias("field"), kind.alias("json_type")),
        )
        return F.when(within.isNull(), own).otherwise(F.concat(own, within))

    objects = keyed_json.keyed_records(parse_files(files).select("file_path", "valid", "_variant"), "match_id", "value")
    fields = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
    found = objects.select(F.inline(F.flatten(F.transform(fields, findings))))
    return found.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("matches"))


def quarantine_resolution(validation: DataFrame) -> DataFrame:
    """Every invalid file and the first later valid retry delivery that replaces it.

    A retry is a valid file named like the invalid one with ``_retry`` before
    ``.json`` in the same folder, modified after it.  ``resolved`` is false
    while no such retry has arrived.
    """
    bad = validation.where(~F.col("valid")).select(
        "file_path", "modified_at", F.regexp_replace("file_path", r"\.json$", "").alias("stem")
    )
    retries = validation.where(F.col("valid") & F.col("file_path").endswith("_retry.json")).select(
        F.regexp_replace("file_path", r"_retry\.json$", "").alias("r_stem"),
        F.col("file_path").alias("r_path"),
        F.col("modified_at").alias("r_at"),
    )
    cond = (F.col("stem") == F.col("r_stem")) & (F.col("r_at") > F.col("modified_at"))
    first = bad.join(retries, cond, "left").groupBy("file_path", "modified_at").agg(
        F.min(F.struct("r_at", "r_path")).alias("r")
    )
    return first.select(
        "file_path",
        "modified_at",
        F.col("r.r_path").alias("retry_file"),
        F.col("r.r_at").alias("retried_at"),
        F.col("r.r_path").isNotNull().alias("resolved"),
    )


def file_listing(files: DataFrame) -> DataFrame:
    """Delivered files as a table: path, folder, size in UTF-8 bytes and modification time."""
    return files.select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.octet_length("body").cast("bigint").alias("bytes"),
        "modified_at",
    )


# --- jobs over the landing tables -------------------------------------------------


def load_matches(ws: Workspace, files: DataFrame, quarantine: str = "replace", spread: bool = True) -> DataFrame:
    """Quarantine invalid files and upsert the current version of every match into ``matches``.

    Files are parsed once, for both the quarantine and the match rows.  ``matches`` is stored in
    buckets, and only those with a new version of a match are written.  With
    ``quarantine='append'`` earlier quarantine rows are kept.  ``spread=False`` is for a folder of
    files, which Spark divides among tasks as it reads them, so their texts need no shuffle.
    """
    documents = stored_documents(files, spread)
    bad = invalid_files(documents)
    if quarantine == "append":
        tables.upsert(ws, bad, "match_files_quarantine", "file_path", ["modified_at"])
    else:
        tables.publish(ws, bad, "match_files_quarantine")
    # The merge finds the current version of each match itself.
    records = keyed_json.entry_rows(documents).select(*MATCH_COLUMNS)
    return buckets.upsert(ws, records, "matches", "match_id", VERSION_ORDER, by_range=True)


def match_files_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validate every delivered file; the invalid ones go to ``match_files_quarantine``."""
    ws = Workspace.open(spark, source=root)
    validation = stored_once(validate_files(landing.match_files(spark, root)), "match_file_validity")
    tables.publish(ws, invalid_files(validation), "match_files_quarantine")
    return validation


def match_records_job(spark: SparkSession, root: str) -> DataFrame:
    return match_records(landing.match_files(spark, root))


def matches_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered version into table ``matches`` and return the current rows."""
    ws = Workspace.open(spark, source=root)
    return load_matches(ws, landing.match_files(spark, root))


def match_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return version_conflicts(match_records(landing.match_files(spark, root)))


def lineup_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(match_records(landing.match_files(spark, root)))


def match_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_report(landing.match_files(spark, root))


def match_objects(files: DataFrame) -> DataFrame:
    """The JSON ``text`` of every match object in all valid files, with all its fields."""
    objects = keyed_json.keyed_records(parse_files(files).select("file_path", "valid", "_variant"), "match_id", "value")
    return objects.where(keyed_json.json_type(F.col("value")) == "object").select(F.to_json("value").alias("text"))


def dataset_schema_report(
    spark: SparkSession, root: str, datasets: dict[str, tuple[str, DataFrame]] | None = None
) -> DataFrame:
    """Every field path and type of several datasets, at every depth, with the number of values found.

    ``datasets`` gives for each name ``parquet`` and its rows, or ``json`` and its values in a column
    ``text``.  By default these are the roster records, the current matches and all match objects.
    """
    if datasets is None:
        datasets = {
            "player_info": ("parquet", spark.read.parquet(landing.dataset_path(root, "player_info"))),
            "matches_current": ("parquet", matches_current(spark, root)),
            "match_objects": ("json", match_objects(landing.match_files(spark, root))),
        }
    reports = {"parquet": schema_report_of.typed_report, "json": schema_report_of.json_report}
    parts = [reports[kind](data).select(F.lit(name).alias("dataset"), "*") for name, (kind, data) in datasets.items()]
    return reduce(DataFrame.unionByName, parts)


def quarantine_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_resolution(stored_once(validate_files(landing.match_files(spark, root)), "match_file_validity"))


def match_file_listing(spark: SparkSession, root: str) -> DataFrame:
    return file_listing(landing.match_files(spark, root))


# --- expected results as SQL (DuckDB dialect) over the landing tables; the tests compare -----

MATCH_DOCUMENTS_SQL = """
SELECT file_path, modified_at,
       starts_with(body, chr(65279)) AS has_bom,
       CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS doc
FROM match_files
"""

VALIDATE_FILES_SQL = f"""
WITH d AS ({MATCH_DOCUMENTS_SQL}),
v AS (SELECT *, json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' AS ok FROM d)
SELECT file_path, modified_at, has_bom, COALESCE(ok, false) AS valid,
       CASE WHEN ok THEN CAST(len(list_distinct(json_keys(CASE WHEN ok THEN doc END))) AS BIGINT) END AS n_matches,
       CASE WHEN ok THEN NULL ELSE 'invalid' END AS error
FROM v
"""

_LINEUP_SQL = """CASE WHEN json_type(v, '$.{f}') = 'ARRAY' THEN
         list_transform(json_extract(v, '$.{f}[*]'),
                        lambda x: CASE WHEN json_type(x) = 'NULL' THEN NULL ELSE json_extract_string(x, '$') END)
       END AS {f}"""

MATCH_RECORDS_SQL = f"""
WITH d AS ({MATCH_DOCUMENTS_SQL}),
ok AS (SELECT * FROM d WHERE json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'),
k AS (SELECT file_path, modified_at, doc, unnest(list_distinct(json_keys(doc))) AS match_id FROM ok),
kv AS (SELECT file_path, modified_at, match_id,
              json_extract(doc, '$."' || replace(match_id, '"', '\\"') || '"') AS v FROM k)
SELECT file_path, modified_at, match_id,
       {_LINEUP_SQL.format(f="team1_startings")},
       {_LINEUP_SQL.format(f="team2_startings")}
FROM kv
"""

CURRENT_MATCHES_SQL = f"""
SELECT match_id, file_path, modified_at, team1_startings, team2_startings
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, file_path DESC) AS rn
      FROM ({MATCH_RECORDS_SQL}))
WHERE rn = 1
"""

STARTERS_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL})
SELECT match_id, 1 AS side, CAST(generate_subscripts(team1_startings, 1) AS INT) AS pos,
       unnest(team1_startings) AS player_name FROM cur
UNION ALL
SELECT match_id, 2 AS side, CAST(generate_subscripts(team2_startings, 1) AS INT) AS pos,
       unnest(team2_startings) AS player_name FROM cur
"""

APPEARANCE_COUNTS_SQL = f"""
SELECT player_name, count(*) AS played_games FROM ({STARTERS_SQL}) GROUP BY player_name
"""

VERSION_CONFLICTS_SQL = f"""
WITH r AS ({MATCH_RECORDS_SQL})
SELECT match_id, count(*) AS files,
       count(DISTINCT [to_json(team1_startings), to_json(team2_startings)]) AS versions,
       arg_max(file_path, (modified_at, file_path)) AS latest_file
FROM r GROUP BY match_id HAVING count(*) >= 2
"""

QUALITY_REPORT_SQL = f"""
WITH r AS ({MATCH_RECORDS_SQL})
SELECT file_path, count(*) AS matches,
       sum((team1_startings IS NULL)::INT + (team2_startings IS NULL)::INT) AS missing_lineups,
       sum(COALESCE((len(team1_startings) = 0)::INT, 0) + COALESCE((len(team2_startings) = 0)::INT, 0)) AS empty_lineups,
       sum(COALESCE(len(team1_startings), 0) + COALESCE(len(team2_startings), 0)) AS entries,
       sum(COALESCE(len(list_filter(team1_startings, lambda x: x IS NULL)), 0)
         + COALESCE(len(list_filter(team2_startings, lambda x: x IS NULL)), 0)) AS null_entries,
       sum(COALESCE(len(list_filter(team1_startings, lambda x: x = 'Unknown')), 0)
         + COALESCE(len(list_filter(team2_startings, lambda x: x = 'Unknown')), 0)) AS placeholder_entries
FROM r GROUP BY file_path
"""

FILE_LISTING_SQL = """
SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       CAST(octet_length(encode(body)) AS BIGINT) AS bytes, modified_at
FROM match_files
"""

QUARANTINE_RESOLUTION_SQL = f"""
WITH d AS ({MATCH_DOCUMENTS_SQL}),
v AS (SELECT *, COALESCE(json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false) AS ok
      FROM d),
bad AS (SELECT file_path, modified_at, regexp_replace(file_path, '\\.json$', '') AS stem FROM v WHERE NOT ok),
retry AS (SELECT regexp_replace(file_path, '_retry\\.json$', '') AS r_stem, file_path AS r_path, modified_at AS r_at
          FROM v WHERE ok AND file_path LIKE '%\\_retry.json' ESCAPE '\\')
SELECT b.file_path, b.modified_at, arg_min(r.r_path, (r.r_at, r.r_path)) AS retry_file,
       min(r.r_at) AS retried_at, count(r.r_path) > 0 AS resolved
FROM bad b LEFT JOIN retry r ON b.stem = r.r_stem AND r.r_at > b.modified_at
GROUP BY b.file_path, b.modified_at
"""
