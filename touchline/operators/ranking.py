"""Ranking without funnelling the data through one task.

A window with no ``PARTITION BY`` moves every row into a single partition.  These
operators keep the work distributed:

* :func:`top_k` sorts and limits in one step (``TakeOrderedAndProject``): each
  task keeps its own k best rows, so only k rows per task move.
* :func:`competition_rank` ranks from a histogram of the measure.  The histogram
  has one row per distinct measure value; for counts that add up to N there are
  at most about sqrt(2N) of them, so it stays small while the data grows.
* :func:`full_row_number` numbers rows 1..n in a global order using Spark's
  range-partitioned sort plus per-partition offsets, so no partition ever holds
  more than its share, even when one value of the measure is shared by a third
  of the rows.
* :func:`rank_at_most` keeps rows whose competition rank is at most k, ties at
  the cut included; the filter lets Spark limit each task's rows before the
  shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.sequence import global_positions


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with their place 1..k (INT)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_at_most(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """Rows with ``rank() <= k`` in ``order``; tied rows share a rank and all stay."""
    ranked = df.withColumn(rank_col, F.rank().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, measure: str, rank_col: str, descending: bool = True) -> DataFrame:
    """``rank_col`` = 1 + number of rows with a strictly better ``measure``.

    Rows with a NULL measure are not ranked.
    """
    hist = df.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    direction = F.col(measure).desc() if descending else F.col(measure).asc()
    before = Window.orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(measure, (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).alias(rank_col))
    return df.join(offsets, measure)


def full_row_number(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Number all rows 1..n in ``order`` (BIGINT); ``order`` must be a total order.

    The global sort range-partitions the rows, so no task holds more than its
    share even when a third of the rows tie on the measure; a table of partition
    sizes (one row per partition) turns places inside partitions into global
    ones (:func:`~touchline.operators.sequence.global_positions`).
    """
    positioned = global_positions(df, order)
    return positioned.select(*df.columns, (F.col("__pos") + 1).cast("bigint").alias(rank_col))
