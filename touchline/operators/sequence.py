"""Positions and predecessors in a global order, without a window per key.

A window partitioned by a key holds every row of that key in one task; when one
key carries a large share of the rows, that task does all the work.  Here the
rows are put in one global order by Spark's range-partitioned sort, which
splits even a single hot key across partitions, and the per-row facts are
rebuilt from small per-partition tables:

* ``__pos`` -- 0-based place in the global order: partition offset (one row per
  partition) plus the place inside the partition;
* the predecessor's values -- the previous row in the same partition, or for a
  partition's first row the last row of the preceding partition.

The sorted, numbered rows are checkpointed to the shared checkpoint folder so
that both uses see one fixed order, and lost executors are not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.workspace import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``__part`` (sorted partition) and ``__pos`` (0-based place in ``order``).

    ``order`` must be a total order for the positions to be repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("__part", F.shiftrightunsigned("__id", _LOCAL_BITS)).withColumn(
        "__local", F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    positioned = tagged.join(offsets, "__part")
    return positioned.withColumn("__pos", F.col("__offset") + F.col("__local")).drop("__offset", "__local", "__id")


def _with_previous(df: DataFrame, key: str, order: Sequence[Column], carried: Sequence[str]) -> DataFrame:
    positioned = global_positions(df, [F.col(key).asc(), *order])
    row = F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in carried])
    in_part = Window.partitionBy("__part").orderBy("__pos")
    with_local = positioned.withColumn("__prev", F.lag(row).over(in_part))
    last_rows = positioned.groupBy("__part").agg(F.max_by(row, F.col("__pos")).alias("__last"))
    carry = last_rows.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__carry"))
    joined = with_local.join(carry, "__part")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    same = prev["k"] == F.col(key)
    return joined.select(
        *df.columns,
        "__pos",
        *[F.when(same, prev[c]).alias(f"prev_{c}") for c in carried],
        F.coalesce(same, F.lit(False)).alias("has_prev"),
    )


def with_previous(df: DataFrame, key: str, order: Sequence[Column], carried: Sequence[str]) -> DataFrame:
    """The columns of :func:`previous_within_key` without ``seq``, which costs another shuffle of all rows."""
    return _with_previous(df, key, order, carried).drop("__pos")


def previous_within_key(
    df: DataFrame, key: str, order: Sequence[Column], carried: Sequence[str]
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column (from the preceding row of the same
    ``key`` in ``order``, NULL for a key's first row) and ``seq`` (1-based place of
    the row within its key), and ``has_prev``."""
    out = _with_previous(df, key, order, carried)
    firsts = out.groupBy(key).agg(F.min("__pos").alias("__first"))
    return out.join(firsts, key).withColumn("seq", (F.col("__pos") - F.col("__first") + 1).cast("int")).drop(
        "__pos", "__first"
    )
