"""Publishing job results as catalog tables.

Plain Parquet tables cannot be overwritten from a query that reads them, and an
overwrite that dies half way leaves a damaged table.  So every table a job owns
is published as a new version: the rows are written to a fresh folder and the
catalog entry is then pointed at it.  Readers see either the old or the new
version, a failed run leaves the previous version in place, and a merge can read
the current version while writing the next.

Tables are managed, except those given an explicit location by the caller
(:func:`save_at_location`).  These are external tables whose versions are folders
under that location; dropping the table keeps its files.  Nothing here deletes
files: earlier versions stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.latest import pick_per_key
from touchline.workspace import Workspace, versioned_folder


# Name of the folders that split an export by a value, as in folder=_GK.
FOLDER = "folder"


class TableExistsError(RuntimeError):
    """Raised by create-once writes when the table is already there."""


class EmptyInputError(RuntimeError):
    """Raised when a job's input has no rows and the job must not write anything."""


def table_format(spark: SparkSession, table: str) -> str:
    """The format the catalog records for a table, in lower case."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'")
    return facts.first()["data_type"].lower()


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    """Names and types; stored columns are always nullable, so nullability says nothing."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def drop_entry(spark: SparkSession, table: str, empty: str) -> None:
    """Remove a table from the catalog and keep its files.

    Dropping a managed table deletes the folder it points at, so it is pointed at ``empty``,
    a folder that holds nothing, first.
    """
    if spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{empty}'")
    spark.sql(f"DROP TABLE {table}")


def _point_table(
    spark: SparkSession, table: str, schema: T.StructType, path: str, fmt: str, kind: str, **options: str
) -> None:
    """Make ``table``, of kind MANAGED or EXTERNAL, show the files at ``path``.

    An existing table of the same kind, columns and format is repointed with one catalog
    update; another one is replaced.
    """
    if spark.catalog.tableExists(table):
        same = (
            spark.catalog.getTable(table).tableType == kind
            and _columns(spark.table(table).schema) == _columns(schema)
            and table_format(spark, table) == fmt.lower()
        )
        if not same:
            drop_entry(spark, table, f"{path}_none")
    if not spark.catalog.tableExists(table):
        if kind == "EXTERNAL":
            spark.catalog.createTable(table, path=path, source=fmt, schema=schema, **options)
            return
        spark.catalog.createTable(table, source=fmt, schema=schema)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def publish(ws: Workspace, df: DataFrame, name: str, fmt: str = "parquet", tag: str | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` (create it when absent).

    ``tag`` is appended to the version folder's name; streaming jobs use it to
    record which micro-batch a version contains.
    """
    path = ws.new_version_path(name) + (f"_{tag}" if tag else "")
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(path)
    _point_table(ws.spark, ws.table(name), df.schema, path, fmt, "MANAGED")
    return ws.spark.table(ws.table(name))


def create_once(ws: Workspace, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Create table ``name`` from ``df``; raise :class:`TableExistsError` if it exists."""
    if ws.exists(name):
        raise TableExistsError(f"table {ws.database}.{name} already exists; its rows are kept")
    return publish(ws, df, name, fmt)


def append(ws: Workspace, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append the rows of ``df`` to table ``name`` (created when absent)."""
    if not ws.exists(name):
        return publish(ws, df, name, fmt)
    table = ws.table(name)
    columns = ws.spark.table(table).columns
    df.select(*columns).write.insertInto(table)
    ws.spark.catalog.refreshTable(table)
    return ws.spark.table(table)


def upsert(
    ws: Workspace,
    updates: DataFrame,
    name: str,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    fmt: str = "parquet",
    take: str = "max",
    tag: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into table ``name`` by ``key``.

    For each key the row that sorts last by ``order`` (first, with ``take='min'``)
    wins; on a tie the stored row stays, so replaying the same updates changes
    nothing.  The merged rows become the table's next version.
    """
    order_cols = list(order)
    if not ws.exists(name):
        merged = pick_per_key(updates, key, [*order_cols], take=take)
        return publish(ws, merged, name, fmt, tag)
    stored = ws.spark.table(ws.table(name)).select(*updates.columns)
    keep_stored = 1 if take == "max" else 0
    union = stored.withColumn("__stored", F.lit(keep_stored)).unionByName(
        updates.withColumn("__stored", F.lit(1 - keep_stored))
    )
    merged = pick_per_key(union, key, [*order_cols, "__stored"], take=take).drop("__stored")
    return publish(ws, merged, name, fmt, tag)


def replace_keys(
    ws: Workspace, rows: DataFrame, name: str, key: str, changed_keys: DataFrame, tag: str | None = None
) -> DataFrame:
    """Remove every stored row whose ``key`` is in ``changed_keys`` and add ``rows``."""
    if not ws.exists(name):
        return publish(ws, rows, name, tag=tag)
    stored = ws.spark.table(ws.table(name)).select(*rows.columns)
    kept = stored.join(changed_keys.select(key).distinct(), key, "left_anti")
    return publish(ws, kept.unionByName(rows), name, tag=tag)


def location(ws: Workspace, name: str) -> str | None:
    """Current storage location of a table (None when the table does not exist)."""
    if not ws.exists(name):
        return None
    rows = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.table(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def save_at_location(
    df: DataFrame, table: str, path: str, fmt: str = "parquet", folders_by: Column | None = None
) -> DataFrame:
    """Create or replace ``table`` as an external table whose files live under ``path``.

    Each run writes a new folder under ``path`` and points the table at it, so
    replacing the rows never deletes files, and dropping the table keeps them.
    With ``folders_by`` the files lie in one folder for each of its values; the files hold all columns.
    """
    target = versioned_folder(path)
    if folders_by is None:
        df.write.format(fmt).mode("errorifexists").save(target)
    else:
        df.withColumn(FOLDER, folders_by).write.format(fmt).mode("errorifexists").partitionBy(FOLDER).save(target)
    nested = {} if folders_by is None else {"recursiveFileLookup": "true"}
    _point_table(df.sparkSession, table, df.schema, target, fmt, "EXTERNAL", **nested)
    return df.sparkSession.table(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types of a table in table order: ordinal, col_name, data_type, comment."""
    schema = spark.table(table).schema
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.metadata.get("comment"))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "ordinal INT, col_name STRING, data_type STRING, comment STRING")


def require_nonempty(inputs: dict[str, DataFrame]) -> None:
    """Raise :class:`EmptyInputError` naming every input with no rows (reads at most one row each)."""
    empty = [name for name, df in inputs.items() if not df.select(F.lit(1)).take(1)]
    if empty:
        raise EmptyInputError(f"input table(s) with no rows: {', '.join(empty)}; nothing was written")


def require_rows(inputs: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the inputs; raise :class:`EmptyInputError` naming any empty one.

    One aggregation per input; only the counts (one row per input) reach the driver.
    """
    spark = next(iter(inputs.values())).sparkSession
    counts = [(name, df.agg(F.count(F.lit(1))).first()[0]) for name, df in inputs.items()]
    report = spark.createDataFrame(
        [(name, n, n > 0) for name, n in counts], "table_name STRING, row_count BIGINT, ok BOOLEAN"
    )
    empty = [name for name, n in counts if n == 0]
    if empty:
        raise EmptyInputError(f"input table(s) with no rows: {', '.join(empty)}; nothing was written")
    return report
