"""Pick one row per key by an ordering, as a single aggregation.

``min``/``max`` over a struct compare field by field (NULL before any value,
strings by UTF-8 bytes), so the chosen row comes out of one hash-partitioned
aggregation with a map-side partial step.  The partial step shrinks a hot key to
one row per task before the shuffle, exact repeats need no separate distinct,
and no window sort over whole groups is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MAX = 9223372036854775807


def newest_first(col: str | Column) -> Column:
    """Sort key that puts later instants first under ``min`` (NULL instants last)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(-F.unix_micros(c), F.lit(_LONG_MAX))


def pick_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    take: str = "min",
) -> DataFrame:
    """For each key keep the row whose ``order`` tuple is smallest (``take='min'``) or
    largest (``take='max'``); the remaining columns break any tie, so the result is
    deterministic.  Columns and their order are preserved.

    Order entries given as column names are carried once in the aggregation
    buffer; other expressions are added as extra sort fields.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    fields, named = [], set()
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            named.add(o)
        else:
            fields.append(o.alias(f"__o{i}"))
    fields += [F.col(c).alias(c) for c in payload if c not in named]
    agg = F.min if take == "min" else F.max
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__pick"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__pick.{c}").alias(c) for c in payload]).select(
        *df.columns
    )
