"""From raw documents to packed training batches.

Five steps, each over everything that the one before it kept: texts of poor quality go, one
document of each group of near copies stays, passages that occur earlier in the corpus are
cut out, sources are mixed to their target weights, and the result is packed into batches.

The first step puts the documents in order of their ids and numbers them.  The number, not the id, tells
rows apart in all later steps, so ids may be missing or repeated.  Columns that a corpus has besides
those of ``documents`` travel in one packed column, whatever their names, and come back unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import length_buckets, quality_classifier, repeated_passages, simhash, source_mix
from touchline.llm.queries import GOOD_SCORE, quality_weights
from touchline.workspace import checkpoint_root, stored_once

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_NUMBER = "corpus_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows in order of their ids; rows that share an id follow a hash of their texts."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.withColumn(ROW_NUMBER, F.monotonically_increasing_id())


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """Row number and ``used`` columns as they are, all others in one column named ``others``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (ROW_NUMBER, *used)]
    return docs.select(ROW_NUMBER, *used, F.struct(*rest, F.lit(None).cast("int").alias(f"{ROW_NUMBER}_end")).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, after a step worked on its packed rows."""
    return rows.select(*[F.col(c) if c in (ROW_NUMBER, *used) else F.col("others")[c].alias(c) for c in docs.columns])


def _with_numbers(docs: DataFrame) -> DataFrame:
    return docs if ROW_NUMBER in docs.columns else stored_once(_numbered(docs), "numbered_documents")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, numbered."""
    weights = quality_weights(spark, docs, sf_dir)
    numbered = _numbered(docs)
    return _unpacked(quality_classifier.accepted(_packed(numbered, "text"), weights, GOOD_SCORE), numbered, "text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every SimHash component; of identical rows one stays."""
    docs = _with_numbers(docs)
    found = simhash.near_duplicates(docs.select(F.col(ROW_NUMBER).alias("doc_id"), "text"))
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW_NUMBER))
    return docs.join(extra, ROW_NUMBER, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that start earlier in the corpus.

    Characters of which a cut leaves only some bytes are dropped; all others stay.
    """
    docs = _with_numbers(docs)
    rows = _packed(docs, "text", "n_chars").withColumnRenamed(ROW_NUMBER, "doc_id")
    cut = repeated_passages.without_repeats(rows, ["others"], whole_characters=True)
    text = F.col("kept").cast("string")
    n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
    rows = cut.select(F.col("doc_id").alias(ROW_NUMBER), text.alias("text"), n_chars.alias("n_chars"), "others")
    return _unpacked(rows, docs, "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    docs = _with_numbers(docs)
    rows = _packed(docs, "text", "source").withColumn("doc_id", F.col(ROW_NUMBER))
    mixed = source_mix.mixed_documents(rows, ROW_NUMBER).withColumnRenamed("doc_id", ROW_NUMBER)
    return _unpacked(mixed, docs, "text", "source").drop(ROW_NUMBER)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of padded sequences."""
    return length_buckets.pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply all steps to ``docs``; each step's rows are written to shared storage.

    Null and empty texts are documents like any other until the mix, which has nothing to take from
    them.  Identical rows leave one; different texts that share an id all stay.  An empty table
    gives no rows.
    """
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for place, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table; quality is learned from ``labels``."""
    return run_stages(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)
