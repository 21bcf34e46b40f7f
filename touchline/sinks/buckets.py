"""Tables in hash buckets, of which a small change rewrites only a few.

A table is split by a hash of its key.  Each bucket is a catalog partition whose files lie in a
folder of their own, so a merge reads and writes the buckets it touches and points just those at
their new folders; the folders of all others stay as they are.  The number of buckets is fixed when the
table is created.  Readers of a bucket see it before or after the merge, never in between, but may
meet a table with some buckets already switched.  Earlier folders are kept, as for all tables here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.latest import pick_per_key
from touchline.sinks.tables import drop_entry
from touchline.workspace import Workspace, stored_once

BUCKET = "bucket"
COUNT_PROPERTY = "touchline.buckets"
COUNT_SETTING = "spark.touchline.buckets"
DEFAULT_COUNT = 16


def _count(ws: Workspace, name: str) -> int | None:
    """Number of buckets of an existing table; None for a table without buckets."""
    facts = ws.spark.sql(f"SHOW TBLPROPERTIES {ws.table(name)}").collect()
    return next((int(r["value"]) for r in facts if r["key"] == COUNT_PROPERTY), None)


def _create(ws: Workspace, columns: DataFrame, name: str) -> int:
    count = int(ws.spark.conf.get(COUNT_SETTING, str(DEFAULT_COUNT)))
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields)
    ws.spark.sql(
        f"CREATE TABLE {ws.table(name)} ({listed}, `{BUCKET}` int) USING parquet PARTITIONED BY (`{BUCKET}`) "
        f"LOCATION '{ws.new_version_path(name)}' TBLPROPERTIES ('{COUNT_PROPERTY}' = '{count}')"
    )
    return count


def folders(ws: Workspace, name: str) -> dict[int, str]:
    """The folder of every bucket that holds or held rows."""
    table, out = ws.table(name), {}
    for row in ws.spark.sql(f"SHOW PARTITIONS {table}").collect():
        bucket = int(row["partition"].split("=")[1])
        facts = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (`{BUCKET}` = {bucket})")
        out[bucket] = facts.where("col_name = 'Location'").first()["data_type"]
    return out


def _switch(ws: Workspace, name: str, written: list[int], path: str) -> None:
    """Point each bucket at its folder below ``path``, adding those that are new."""
    table = ws.table(name)
    known = {int(r["partition"].split("=")[1]) for r in ws.spark.sql(f"SHOW PARTITIONS {table}").collect()}
    places = {b: f"PARTITION (`{BUCKET}` = {b})" for b in written}
    added = [f"{place} LOCATION '{path}/{BUCKET}={b}'" for b, place in places.items() if b not in known]
    if added:
        ws.spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    for bucket in known.intersection(written):
        ws.spark.sql(f"ALTER TABLE {table} {places[bucket]} SET LOCATION '{path}/{BUCKET}={bucket}'")
    ws.spark.catalog.refreshTable(table)


def read(ws: Workspace, name: str) -> DataFrame:
    """The rows of a bucketed table without the bucket."""
    return ws.spark.table(ws.table(name)).drop(BUCKET)


def upsert(
    ws: Workspace,
    updates: DataFrame,
    name: str,
    key: str,
    order: Sequence[str | Column],
    take: str = "max",
    by_range: bool = False,
) -> DataFrame:
    """Merge ``updates`` into the bucketed table ``name`` by ``key`` and return all its rows.

    For each key the row that sorts last by ``order`` (first, with ``take='min'``) wins, and a stored
    row wins a tie.  A table that was saved without buckets is divided first.  Buckets in which no update wins are not written, so running the same updates again
    leaves every folder as it is.  Rows with a null key have a bucket like any other.

    With ``by_range`` a task writes only a few buckets of a new table, so that the table has fewer and larger
    files.  Finding the ranges takes another look at ``updates``: they should be stored, not computed.
    """
    if ws.exists(name) and _count(ws, name) is None:
        plain = stored_once(ws.spark.table(ws.table(name)).select(*updates.columns), "undivided_table")
        drop_entry(ws.spark, ws.table(name), ws.new_version_path(name))
        upsert(ws, plain, name, key, order, take)
    new = not ws.exists(name)
    count = _create(ws, updates, name) if new else _count(ws, name)
    keep_stored = 1 if take == "max" else 0
    placed = updates.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
    if new:
        # Nothing to compare with: the rows go straight to their buckets.  They are dealt out first, so
        # that they are sorted once, in tasks of even size, and not before the shuffle as well.
        path = ws.new_version_path(name)
        dealt = placed.repartitionByRange(BUCKET, key) if by_range else placed.repartition(key)
        picked = pick_per_key(dealt, [BUCKET, key], order, take=take)
        picked.write.option("compression", "zstd").partitionBy(BUCKET).parquet(path)
        written = ws.spark.read.schema(placed.schema).parquet(path).select(BUCKET).distinct().collect()
        _switch(ws, name, [r[0] for r in written], path)
        return read(ws, name)
    placed = stored_once(placed, "bucket_updates")
    # One number for each touched bucket: never more than the table has.
    touched = [r[0] for r in placed.select(BUCKET).distinct().collect()]
    if not touched:
        return read(ws, name)
    stored = ws.spark.table(ws.table(name)).where(F.col(BUCKET).isin(touched)).select(*placed.columns)
    both = stored.withColumn("__stored", F.lit(keep_stored)).unionByName(placed.withColumn("__stored", F.lit(1 - keep_stored)))
    both = both.repartition(key)
    merged = stored_once(pick_per_key(both, [BUCKET, key], [*order, "__stored"], take=take), "bucket_merge")
    changed = [r[0] for r in merged.where(F.col("__stored") != keep_stored).select(BUCKET).distinct().collect()]
    if changed:
        path = ws.new_version_path(name)
        rows = merged.where(F.col(BUCKET).isin(changed)).drop("__stored")
        # Each task writes a file for every bucket it meets: no further shuffle, and no task with a whole bucket.
        rows.write.option("compression", "zstd").partitionBy(BUCKET).parquet(path)
        _switch(ws, name, changed, path)
    return read(ws, name)
