"""Text quality by logistic regression on hashed word n-grams.

Words and signs (runs of letters and digits, runs of anything else) and pairs of
neighbouring ones are hashed into a fixed number of features; a feature's value is its
share of the text.  Weights are learned with the follow-the-regularised-leader rule, one
text at a time, and most stay exactly zero.  A score is a sparse dot product, found for
many texts at once.

The model is fitted on at most ``sample`` labelled texts, chosen by a hash of their ids.
Its weights have a fixed size, so they can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import SPACES, SpanHashes, ended, mixed, runs_of, slices

FEATURE_BITS = 18
SAMPLE = 6000
EPOCHS = 4
SCALE = 20.0  # Shares are small numbers; this brings them to the size that the learning rate suits.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.01

_KINDS = np.full(256, 2, dtype=np.uint8)
_KINDS[SPACES] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams in some texts, and the text each belongs to (ascending).

    The bytes of every text end with a space.
    """
    starts, ends = runs_of(_KINDS[data])
    tokens = SpanHashes(data).of(starts, ends)
    owners = np.searchsorted(bounds, starts, side="right") - 1
    pairs = np.flatnonzero(owners[1:] == owners[:-1])
    again = tokens[pairs] == tokens[pairs + 1]
    both = np.where(again, np.uint64(1), mixed(tokens[pairs] * np.uint64(3) + tokens[pairs + 1]))
    numbers = np.concatenate([tokens, both]) >> np.uint64(64 - FEATURE_BITS)
    owners = np.concatenate([owners, owners[pairs]])
    order = np.argsort(owners, kind="stable")
    return numbers[order].astype(np.int64), owners[order]


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights (the last one is the bias) after several passes over (numbers, values, label)."""
    z = np.zeros((1 << FEATURE_BITS) + 1)
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for numbers, values, label in examples:
            w = weights(numbers)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = gradient * gradient
            z[numbers] += gradient - (np.sqrt(n[numbers] + squares) - np.sqrt(n[numbers])) / ALPHA * w
            n[numbers] += squares
    return weights(slice(None)).astype(np.float32)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for rows, data, bounds in slices(batches, "text"):
        numbers, owners = features(data, bounds)
        edges = np.searchsorted(owners, np.arange(rows.num_rows + 1))
        for i, label in enumerate(rows.column("label").to_pylist()):
            own, counts = np.unique(numbers[edges[i] : edges[i + 1]], return_counts=True)
            values = np.append(counts * (SCALE / max(1, counts.sum())), 1.0)
            examples.append((np.append(own, 1 << FEATURE_BITS), values, label))
    yield pa.RecordBatch.from_arrays([pa.array([fit_weights(examples).tobytes()], pa.binary())], names=["weights"])


def fit(documents: DataFrame, labels: DataFrame, label: Column, sample: int = SAMPLE) -> np.ndarray:
    """Learn weights from at most ``sample`` rows of ``labels``, whose texts are in ``documents``.

    Rows without a label are passed over.  Without any labelled text all weights are zero and
    every score is 0.5.
    """
    known = labels.select(F.col("doc_id").alias("of"), label.cast("int").alias("label")).where("label IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("of"), "of", "label").limit(sample)
    texts = documents.select("doc_id", ended(F.col("text")).alias("text"))
    # The chosen labels have `sample` rows at most, and so have their texts.
    examples = texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["of"]).select("doc_id", "text", "label")
    model = (
        examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label").select("text", "label")
        .mapInArrow(_fit_batches, "weights binary").first()
    )
    return np.frombuffer(model[0], dtype=np.float32) if model else np.zeros((1 << FEATURE_BITS) + 1, np.float32)


def _scores(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    numbers, owners = features(data, bounds)
    counts = np.bincount(owners, minlength=rows.num_rows)
    sums = np.bincount(owners, weights=weights[numbers], minlength=rows.num_rows)
    logits = sums * SCALE / np.maximum(counts, 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in slices(batches, "text"):
        scores = pa.array(_scores(rows, data, bounds, weights))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), scores], names=["doc_id", "score"])


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null and empty texts get the score of the bias alone.  Repeated rows are scored each.
    """
    rows = documents.select("doc_id", ended(F.col("text")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_score_batches, weights=weights), f"doc_id {id_type}, score double")


def _accept_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in slices(batches, "scored_text"):
        accepted = rows.filter(pa.array(_scores(rows, data, bounds, weights) >= least))
        yield accepted.select([name for name in rows.schema.names if name != "scored_text"])


def accepted(documents: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The documents whose texts score ``least`` or more, with all their columns."""
    rows = documents.withColumn("scored_text", ended(F.col("text")))
    return rows.mapInArrow(partial(_accept_batches, weights=weights, least=least), documents.schema)
