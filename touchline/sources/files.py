"""Datasets addressed by path: storage roots, file listings, JSON lines, CSV."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_SETTING_PREFIX = "spark.touchline.root."
# Reader option names whose values are secrets; Spark shows them redacted in plans and logs.
CREDENTIAL_OPTIONS = r"(?i)key|secret|token|password|sas|signature|credential"
REDACTION_SETTING = "spark.sql.redaction.options.regex"


def redact_credentials(spark: SparkSession) -> None:
    """Extend the session's option redaction so storage credentials never show in plans."""
    current = spark.conf.get(REDACTION_SETTING, "(?i)url")
    if CREDENTIAL_OPTIONS not in current:
        spark.conf.set(REDACTION_SETTING, f"{current}|{CREDENTIAL_OPTIONS}")


@dataclass(frozen=True)
class StorageRoot:
    """A named storage location with its own reader options (credentials included).

    Replaces mounting a container into a shared folder: every read states its
    root, and the root's options apply to that read only, so two roots with
    different credentials can be read in one session.  Options are taken from
    configuration, never from code: ``spark.touchline.root.<name>.uri`` and
    ``spark.touchline.root.<name>.option.<key>``.
    """

    name: str
    uri: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_conf(cls, spark: SparkSession, name: str) -> "StorageRoot":
        prefix = f"{ROOT_SETTING_PREFIX}{name}."
        settings = {k: v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(prefix)}
        session = spark.conf.getAll
        settings.update({k: v for k, v in (session.items() if isinstance(session, dict) else []) if k.startswith(prefix)})
        uri = settings.get(prefix + "uri")
        if not uri:
            raise KeyError(f"storage root {name!r} is not configured ({prefix}uri)")
        options = {k[len(prefix + "option."):]: v for k, v in settings.items() if k.startswith(prefix + "option.")}
        return cls(name, uri, options)

    def path(self, relative: str) -> str:
        return f"{self.uri.rstrip('/')}/{relative.lstrip('/')}"

    def read(self, spark: SparkSession, relative: str, fmt: str = "parquet", schema=None) -> DataFrame:
        redact_credentials(spark)
        reader = spark.read.format(fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(relative))


def list_data_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Data files under ``root`` (recursively): path, length, modificationTime.

    Spark's file index skips names starting with ``_`` or ``.`` (commit markers),
    so this lists data files, not folders.  File contents are not read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )


LINEUP_LINE_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("team1_startings", T.ArrayType(T.StringType())),
    T.StructField("team2_startings", T.ArrayType(T.StringType())),
])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header row; types declared (preferred) or inferred.

    Values are kept exactly as written: no trimming of leading or trailing blanks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


CSV_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    # Stands for a value left out; with the default, an empty string, empty text would be NULL too.
    "nullValue": "\u0000",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header line in every file, all columns as exact text, named by the header.

    Quotes inside a quoted value are doubled; an empty value is NULL without quotes and empty
    text with them.  Files can be split among tasks unless values hold line breaks, which
    need ``multi_line``.
    """
    return spark.read.options(**CSV_TEXT_OPTIONS, multiLine=multi_line).csv(path)


RECORD_TEXT = "_record"


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """CSV as :func:`read_csv_text` reads it, typed, with damaged records kept instead of failing.

    Columns are found by their header names.  ``_record`` holds the text of every record that has
    another number of fields than the header or a value that its type cannot hold, and is NULL for good ones.
    """
    plain = read_csv_text(spark, path, multi_line)
    types = {f.name: f.dataType for f in schema.fields}
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in plain.columns]
    typed = (
        spark.read.schema(T.StructType([*fields, T.StructField(RECORD_TEXT, T.StringType())]))
        .options(**CSV_TEXT_OPTIONS, multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD_TEXT)
        .csv(path)
    )
    return typed.select(*schema.names, RECORD_TEXT)


def damage(schema: T.StructType, columns: list[str], record: str = RECORD_TEXT) -> Column:
    """Why a record of a CSV file with these header ``columns`` could not be read as ``schema``."""
    texts = F.from_csv(record, ", ".join(f"`{c}` string" for c in columns), {**CSV_TEXT_OPTIONS, "header": "false"})
    reasons = [
        F.when(texts[f.name].isNotNull() & texts[f.name].try_cast(f.dataType).isNull(), F.lit(f"unreadable {f.name}"))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    found = F.array_compact(F.array(*reasons))
    return F.when(F.size(found) > 0, F.array_join(found, ", ")).otherwise("wrong number of fields")


# A delivered file may carry its instant and its original path (percent-encoded) in its name, such as
# 20260630T111250.556626Z_season%2Fround_1.json
STAMPED_NAME = r"^(\d{8}T\d{6}\.\d{6}Z)_(.+)$"


def _documents(raw: DataFrame) -> DataFrame:
    # Spark gives file names in the percent-encoded form of a URI.
    name = F.try_url_decode(F.col("_metadata.file_name"))
    stamp = F.try_to_timestamp(F.regexp_extract(name, STAMPED_NAME, 1), F.lit("yyyyMMdd'T'HHmmss.SSSSSSX"))
    original = F.try_url_decode(F.regexp_extract(name, STAMPED_NAME, 2))
    return raw.select(
        F.when(stamp.isNotNull(), original).otherwise(F.col("_metadata.file_path")).alias("file_path"),
        F.coalesce(stamp, F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("body"),
    )


def read_keyed_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Keyed JSON files in a folder and all folders below it: one (file_path, modified_at, body) row per file.

    A file whose name starts with an instant, as in ``STAMPED_NAME``, keeps that instant and its
    original path wherever it is moved or copied; for others the storage's own facts are used.
    """
    return _documents(spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True))


def stream_keyed_json_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of :func:`read_keyed_json_files` as a stream that picks up files as they arrive."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _documents(reader.text(path, wholetext=True))
