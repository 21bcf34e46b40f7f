"""Event-time lateness against a watermark that advances with arrivals.

Rows arrive in order of an arrival instant; rows with equal arrival arrive
together.  When a row arrives the watermark is the greatest event time among
rows that arrived strictly before it, minus an allowed delay; a row whose event
time is below the watermark is late.

This is an exclusive running maximum over the arrival order.  It is computed
without a single-partition window: arrivals are collapsed to one row per
instant, range-partitioned by a global sort, and each row's watermark combines
the maximum of all earlier partitions (a table with one row per partition) with
a running maximum inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.sequence import global_positions


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """For each row of ``df`` (unique ``order_col``): max of ``value_col`` over rows with a
    smaller ``order_col``; NULL for the first row."""
    positioned = global_positions(df, [F.col(order_col).asc()])
    part_max = positioned.groupBy("__part").agg(F.max(value_col).alias("__pmax"))
    earlier_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("__part", F.max("__pmax").over(earlier_parts).alias("__carry"))
    within = Window.partitionBy("__part").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    local = positioned.withColumn("__local", F.max(value_col).over(within))
    joined = local.join(carried, "__part")
    return joined.select(*df.columns, F.greatest("__carry", "__local").alias(out_col))


def flag_late(
    df: DataFrame,
    event_col: str,
    arrival_col: str,
    delay_seconds: int,
    late_col: str = "late",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``late_col``: event time below (max earlier event time - delay).

    ``earlier`` holds arrival and event times of rows that count as arrived but are not returned.
    """
    arrivals = df.select(arrival_col, event_col)
    if earlier is not None:
        arrivals = arrivals.unionByName(earlier)
    per_arrival = arrivals.groupBy(arrival_col).agg(F.max(event_col).alias("__emax"))
    marks = exclusive_running_max(per_arrival, arrival_col, "__emax", "__seen").select(
        arrival_col, (F.col("__seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("__wm")
    )
    flagged = df.join(marks, arrival_col)
    late = F.coalesce(F.col(event_col) < F.col("__wm"), F.lit(False))
    return flagged.withColumn(late_col, late).drop("__wm")


def windowed_counts_with_late(
    df: DataFrame,
    event_col: str,
    arrival_col: str,
    delay_seconds: int,
    window: str = "1 hour",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Per tumbling event-time window: rows kept and rows dropped as late."""
    flagged = flag_late(df, event_col, arrival_col, delay_seconds, earlier=earlier)
    return (
        flagged.groupBy(F.window(event_col, window).alias("w"))
        .agg(
            F.count(F.when(~F.col("late"), 1)).alias("events"),
            F.count(F.when(F.col("late"), 1)).alias("late_dropped"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "late_dropped")
    )
