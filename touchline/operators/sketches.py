"""Approximate aggregates with bounded memory per task.

Each is a built-in aggregate that sums up the rows of a task before anything is sent, so a hot
value costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct estimate.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("double").alias(name))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> DataFrame:
    """One row per q: a value of ``col`` whose rank is within 1/accuracy of q*n."""
    values = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("__v")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return values.select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("__v").alias(col)))).select(
        F.col("q").cast("double").alias("q"), col
    )


def approx_top_items(df: DataFrame, col: str, k: int, est_col: str) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with their counts; equal counts rank by value.

    One scan counts all values: tasks count their own rows first and spill when there are many values.
    A sketch would save little and lose values whose counts are nearly equal.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("double").alias(est_col))
    return counts.orderBy(F.col(est_col).desc(), F.col(col)).limit(k)
