"""Rows that one version of a table has and another has not.

No key is needed: rows are equal when all their columns are, NULL equal to NULL, and repeated rows are
matched one to one.  Rows are dealt into buckets by a hash of all columns.  A row count and a
sum of hashes for each bucket, which do not depend on the order of rows, show the buckets that
differ; only the rows of those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 4096


def _hash(rows: DataFrame, salt: str) -> Column:
    """Hash of all columns.  Spark's hash passes over NULLs, so where they stand is hashed as well."""
    parts = [F.lit(salt)]
    for field in rows.schema.fields:
        column = F.col(f"`{field.name}`")
        parts += [column, column.isNull()]
        if isinstance(field.dataType, T.ArrayType):
            parts.append(F.transform(column, lambda v: v.isNull()))
    return F.xxhash64(*parts)


def _row_bucket(rows: DataFrame, buckets: int) -> Column:
    return F.pmod(_hash(rows, "bucket"), F.lit(buckets))


def bucket_sums(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Row count and order-free checksum of every bucket; a saved version can keep them for later comparisons."""
    # Every row adds a second hash, as a decimal, so sums neither overflow nor cancel out.
    mark = _hash(rows, "checksum").cast("decimal(38,0)")
    return rows.groupBy(_row_bucket(rows, buckets).alias("row_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(mark).alias("checksum")
    )


def row_changes(before: DataFrame, after: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Distinct rows whose number differs, with ``added`` and ``removed`` copies.

    Both versions have the same columns, in any order: plain values or arrays of them.
    """
    columns = after.columns
    before = before.select(*columns)
    old, new = bucket_sums(before, buckets), bucket_sums(after, buckets)
    both = old.unionByName(new).groupBy("row_bucket", "n_rows", "checksum").count()
    # At most one number for each bucket, so the list is small whatever the tables hold.
    differing = both.where("count = 1").select("row_bucket").distinct()
    sides = before.withColumn("__change", F.lit(-1)).unionByName(after.withColumn("__change", F.lit(1)))
    touched = sides.withColumn("row_bucket", _row_bucket(after, buckets)).join(F.broadcast(differing), "row_bucket", "left_semi")
    net = touched.groupBy(*columns).agg(F.sum("__change").alias("__net")).where("__net <> 0")
    return net.select(
        *columns, F.greatest("__net", F.lit(0)).alias("added"), F.greatest(-F.col("__net"), F.lit(0)).alias("removed")
    )
