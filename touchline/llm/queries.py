"""Corpus jobs over the ``documents``, ``pages`` and ``labels`` tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    hyperminhash,
    length_buckets,
    quality_classifier,
    repeated_passages,
    rule_ledger,
    scaled_sketch,
    simhash,
    source_mix,
    style_tree,
    token_counts,
    whitening,
)

VOCABULARY = "byte_bpe_50k.tiktoken"
GOOD_SCORE = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, with the vocabulary in TOKENIZER_DIR."""
    return token_counts.count_tokens(
        _table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their targets."""
    return source_mix.mix(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, from which nothing is learned."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def quality_weights(spark: SparkSession, documents: DataFrame, sf_dir: str):
    labels = _table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_classifier.fit(documents, labels, F.col("quality"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = _table(spark, sf_dir, "documents")
    scored = quality_classifier.score(documents, quality_weights(spark, documents, sf_dir))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    return repeated_passages.without_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return style_tree.main_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return scaled_sketch.compare_with_edits(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches of padded sequences made from all documents."""
    return length_buckets.pack(_table(spark, sf_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return rule_ledger.judge(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", simhash.hexadecimal("fingerprint").alias("fingerprint"), "component_id"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coordinates of every embedding on the 16 leading whitened components, in steps of 1/64."""
    x = whitening.fixed_point("embedding", steps=64, offset=1_000_000)
    return whitening.whiten(_table(spark, sf_dir, "embeddings"), "vec_id", x)


def shingle_set_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked at 85 % of shared three-word shingles; the first of each component is kept."""
    found = hyperminhash.near_duplicates(_table(spark, sf_dir, "documents"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
