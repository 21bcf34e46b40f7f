"""Running totals within groups of any size.

A window over a group puts all its rows in one task.  Here the rows of a group are first
dealt into chunks; a small table of chunk sums gives every chunk its start, and only the
rows of one chunk are ordered together.  A group with a third of all rows is thereby
spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, groups: Sequence[str], chunk: Column, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same group.

    Chunks come first in their own order, then ``order`` within a chunk.  Group columns
    may be null.  Rows that tie in ``order`` take their places in any order.
    """
    rows = rows.withColumn("__chunk", chunk).withColumn("__value", value)
    keys = [*groups, "__chunk"]
    sums = rows.groupBy(*keys).agg(F.sum("__value").alias("__sum"))
    before = Window.partitionBy(*groups).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys],
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"),
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    same = F.lit(True)
    for key in keys:
        same = same & placed[key].eqNullSafe(starts[f"__of_{key}"])
    return placed.join(starts, same).select(
        *[placed[c] for c in rows.columns if not c.startswith("__")],
        (F.col("__start") + F.col("__within")).cast("long").alias(name),
    )


def shuffled_chunk(key: Column) -> tuple[Column, list[Column]]:
    """A chunk number and an order that shuffle rows by ``key``, the same in every run."""
    place = F.xxhash64(key, F.lit("order"))
    return F.shiftright(place, 52), [place, key]
