"""File-stream readers over a landing folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.sinks import tables
from touchline.sources import landing
from touchline.workspace import Workspace


def landing_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of landing table ``name`` under ``root``.

    Files named ``<name>*.parquet`` are picked up as they arrive, and so are all files in folders
    with such a name; the declared schema is used, so no inference pass runs.
    """
    reader = spark.readStream.schema(landing.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def saved_table(ws: Workspace, name: str, source: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Table ``name`` as a stream left it; without any input yet it is created empty.

    ``derive`` makes the table's rows from those of landing table ``source``.
    """
    if not ws.exists(name):
        tables.publish(ws, derive(ws.spark.createDataFrame([], landing.SCHEMAS[source])), name)
    return ws.spark.table(ws.table(name))


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a stateful streaming query with ``state_partitions`` state store partitions.

    Spark fixes a stateful query's partition count from ``spark.sql.shuffle.partitions``
    when the query first starts (later restarts keep it).  The query copies the
    session settings at start, so the setting is changed only for the call.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
