"""The landing tables the loading jobs receive, read with declared schemas.

Declaring the schema skips the inference pass and pins the column types, so a
run over an empty or oddly typed delivery cannot change the shape of the tables
downstream.  Every reader takes the landing folder as an argument; a table named
``name`` is the Parquet dataset ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYER_INFO_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("event_enqueued_utc_time", T.TimestampType()),
    T.StructField("event_processed_utc_time", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
])

MATCH_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EXECUTION_LOGS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("exec_started_timestamp", T.TimestampType()),
    T.StructField("exec_finished_timestamp", T.TimestampType()),
    T.StructField("max_eh3_timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

SCHEMAS = {
    "player_info": PLAYER_INFO_SCHEMA,
    "match_files": MATCH_FILES_SCHEMA,
    "execution_logs": EXECUTION_LOGS_SCHEMA,
}


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(dataset_path(root, name))


def player_info(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "player_info")


def match_files(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "match_files")


def execution_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "execution_logs")
