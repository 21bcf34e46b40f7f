"""Packing sequences into padded batches with optimal length buckets.

Sequences in a batch are padded to one length.  A histogram of all lengths shows what any
set of bucket bounds would cost; dynamic programming finds the bounds with the least
padding.  Inside a bucket, shuffled sequences fill batches up to a token budget.

The histogram has at most ``max_length`` rows, so it fits the driver at every input size.
Places inside a bucket come from running totals over chunks, so a bucket with a third of
all sequences is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import word_count
from touchline.llm.running import running_total, shuffled_chunk
from touchline.workspace import ensure_checkpoint_dir

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 16384


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that give the least padding in total.

    ``lengths`` are distinct and ascending.
    """
    if not len(lengths):
        return []
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = lengths * upto[1:]  # cost of the first j + 1 lengths in one bucket; the sum of lengths is the same for all
    cuts = [np.zeros(len(lengths), dtype=np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        before = np.concatenate([[0.0], best[:-1]])
        following, cut = np.empty_like(best), np.empty(len(lengths), dtype=np.int64)
        for j in range(len(lengths)):
            cost = before[: j + 1] + lengths[j] * (upto[j + 1] - upto[: j + 1])
            cut[j] = np.argmin(cost)
            following[j] = cost[cut[j]]
        best = following
        cuts.append(cut)
    bounds, last = [], len(lengths) - 1
    for cut in reversed(cuts):
        if last < 0:
            break
        bounds.append(int(lengths[last]))
        last = int(cut[last]) - 1
    return bounds[::-1]


def pack(
    documents: DataFrame,
    tokens: Column | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every document's sequences to batches.

    ``tokens`` is a document's length, by default its number of words.  A document longer
    than ``max_length`` is cut into successive sequences, none is shortened.

    Columns: ``doc_id``, ``piece`` (from 0), ``first_token``, ``n_tokens``, ``padded_to``,
    ``batch`` (numbered within ``padded_to``) and ``place`` in the batch.  A batch has
    ``batch_tokens`` tokens at most, padding included.  Documents of length 0 or null keep a
    row without a batch.  Repeated rows are packed as often as they occur.  Documents are
    shuffled by id and text, so reruns agree and rows without an id are spread like others.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for the longest sequence")
    ensure_checkpoint_dir(documents.sparkSession)
    length = F.coalesce(word_count(F.col("text")) if tokens is None else tokens, F.lit(0)).cast("long")
    sizes = documents.select("doc_id", length.alias("length"), F.xxhash64("text").alias("__text"))
    pieces = sizes.select(
        "doc_id", "length", "__text",
        F.explode(F.sequence(F.lit(0), F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / max_length))).alias("piece"),
    )
    sequences = pieces.select(
        "doc_id", "piece",
        (F.col("piece") * max_length).alias("first_token"),
        F.least(F.col("length") - F.col("piece") * max_length, F.lit(max_length)).alias("n_tokens"),
        "__text",
    ).checkpoint(eager=True)

    histogram = sequences.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    bounds = bucket_bounds(
        np.array([r[0] for r in histogram], dtype=np.int64), np.array([r[1] for r in histogram], dtype=np.int64), buckets
    )
    padded = F.lit(None).cast("long")
    for bound in reversed(bounds):
        padded = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(padded)
    padded = F.when(F.col("n_tokens") > 0, padded)

    chunk, order = shuffled_chunk(F.struct("doc_id", "piece", "n_tokens", "__text"))
    ranked = running_total(
        sequences.withColumn("padded_to", padded), ["padded_to"], chunk, order, F.lit(1), "rank"
    )
    room = F.floor(F.lit(batch_tokens) / F.col("padded_to"))
    return ranked.select(
        "doc_id", "piece", "first_token", "n_tokens", "padded_to",
        F.floor(F.col("rank") / room).alias("batch"),
        F.pmod(F.col("rank"), room).alias("place"),
    )
