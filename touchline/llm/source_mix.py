"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal size.  Slot t gets a point of a golden-ratio
sequence in [0, 1); the sources divide that interval by their targets, so every stretch
of the mix holds the sources in nearly the wanted shares.  The r-th slot of a source takes
the r-th block of its shuffled documents, starting over when they are used up, at most
``MAX_PASSES`` times.

Slots are ranked and documents are laid end to end by running totals over chunks, so a
source with a third of all rows is spread over many tasks.  Texts are read once, for their
sizes, and are never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import word_count
from touchline.llm.running import running_total, shuffled_chunk
from touchline.workspace import ensure_checkpoint_dir

MAX_PASSES = 3
BLOCK_WORDS = 64
# Successive Fibonacci numbers; their ratio approximates the golden ratio and products stay below 2^63.
_STEP, _PERIOD = 1134903170, 1836311903
_CELLS = 4096
_SLOTS_IN_CHUNK = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` (words) of every source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, weigh
    1, 2, 3 and so on again.  They share the sum of all sizes by weight; a target stops at
    ``MAX_PASSES`` times its source's size and the others share the rest by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", (F.pmod(place - 1, F.lit(3)) + 1).cast("double"))
    cap = F.col("source_size") * float(MAX_PASSES)
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    # With the sources before it at their caps, each of the others would get `level` for one unit of weight.
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward)).withColumn("full_at", cap / F.col("weight"))
    water = F.min(F.when(F.col("full_at") >= F.col("level"), F.col("full_at"))).over(everything)
    level = F.min(F.when(F.col("full_at") == water, F.struct(-F.col("level"), F.col("level").alias("x")))).over(everything)["x"]
    return levels.withColumn("water", level).select(
        "source", "source_size", "weight", F.least(cap, F.col("water") * F.col("weight")).alias("target")
    )


def _blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the number of equal blocks of each source and its part of the unit interval."""
    count = F.ceil(F.col("source_size") / block_words)
    slots = F.col("target") / (F.col("source_size") / count)
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return (
        targets.where("source_size > 0")
        .withColumn("n_blocks", count.cast("long"))
        .withColumn("slots", slots)
        .withColumn("upper", F.sum("slots").over(upto) / F.sum("slots").over(everything))
        .withColumn("lower", F.coalesce(F.lag("upper").over(Window.orderBy(F.col("source").asc_nulls_last())), F.lit(0.0)))
    )


def schedule(blocks: DataFrame) -> DataFrame:
    """The mix, one row a slot: ``slot``, ``source``, ``block`` and ``pass`` (from 0).

    Slots whose source has been used up ``MAX_PASSES`` times stay out.
    """
    spark = blocks.sparkSession
    total = blocks.agg(F.sum("slots")).first()[0] or 0
    point = F.pmod(F.pmod(F.col("id"), F.lit(_PERIOD)) * F.lit(_STEP), F.lit(_PERIOD)) / F.lit(float(_PERIOD))
    slots = spark.range(round(total)).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * _CELLS))
    # Sources are looked up by cell of the unit interval, then by their exact part of it.
    cells = blocks.select(
        "source", "n_blocks", "lower", "upper",
        F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), F.floor(F.col("upper") * _CELLS))).alias("cell"),
    )
    owned = slots.join(cells, "cell").where("point >= lower AND point < upper").select("slot", "source", "n_blocks")
    ranked = running_total(
        owned, ["source"], F.floor(F.col("slot") / _SLOTS_IN_CHUNK), [F.col("slot")], F.lit(1), "rank"
    )
    return ranked.select(
        "slot", "source",
        F.pmod(F.col("rank"), F.col("n_blocks")).alias("block"),
        F.floor(F.col("rank") / F.col("n_blocks")).alias("pass"),
    ).where(F.col("pass") < MAX_PASSES)


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS, others: Sequence[str] = ()) -> DataFrame:
    """How many words of every document the mix takes.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, after
    the columns named in ``others``.
    ``taken`` counts repeated passes and is at most ``MAX_PASSES`` times ``size``.  Null texts
    and texts without words have size 0 and give nothing.  A null source is a source of its
    own.  Repeated rows are separate documents.  An empty table gives no rows.  Documents are
    shuffled by id and text, so reruns agree and rows without an id are spread like others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select(
        *others, "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("__text")
    ).checkpoint(eager=True)
    targets = source_targets(sizes).checkpoint(eager=True)
    blocks = _blocks(targets, block_words).checkpoint(eager=True)
    uses = schedule(blocks).groupBy("source", "block").agg(F.count(F.lit(1)).alias("uses"))

    chunk, order = shuffled_chunk(F.struct("doc_id", "size", "__text"))
    laid = running_total(sizes.where("size > 0"), ["source"], chunk, order, F.col("size"), "start")
    shape = blocks.select(
        F.col("source").alias("of"), "n_blocks",
        F.floor(F.col("source_size") / F.col("n_blocks")).alias("short"),
        F.pmod(F.col("source_size"), F.col("n_blocks")).alias("n_long"),
    )
    laid = laid.join(shape, laid["source"].eqNullSafe(shape["of"])).drop("of")

    def block_at(place: Column) -> Column:
        """The first ``n_long`` blocks of a source have ``short`` + 1 words, the others ``short``."""
        long_words = F.col("n_long") * (F.col("short") + 1)
        return F.when(place < long_words, F.floor(place / (F.col("short") + 1))).otherwise(
            F.col("n_long") + F.floor((place - long_words) / F.col("short"))
        )

    def start_of(block: Column) -> Column:
        return block * F.col("short") + F.least(block, F.col("n_long"))

    end = F.col("start") + F.col("size")
    parts = laid.withColumn("part", F.explode(F.sequence(block_at(F.col("start")), block_at(end - 1))))
    inside = F.least(end, start_of(F.col("part") + 1)) - F.greatest(F.col("start"), start_of(F.col("part")))
    parts = parts.select(*others, "doc_id", "source", "size", "start", "part", inside.alias("inside"))
    used = parts.join(
        uses.withColumnRenamed("source", "of"),
        parts["source"].eqNullSafe(F.col("of")) & (parts["part"] == F.col("block")),
        "left",
    )
    taken = used.groupBy(*others, "doc_id", "source", "size", "start").agg(
        F.sum(F.col("inside") * F.coalesce("uses", F.lit(0))).cast("long").alias("taken")
    ).drop("start")
    nothing = sizes.where("size = 0").drop("__text").withColumn("taken", F.lit(0).cast("long"))
    rows = taken.unionByName(nothing)
    goals = targets.select(F.col("source").alias("of"), "source_size", "target")
    return rows.join(goals, rows["source"].eqNullSafe(goals["of"])).select(
        *others, "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mixed_documents(documents: DataFrame, row_key: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix: each as often as the mix takes it, rounded to whole texts.

    ``row_key`` names a stored column that is different in every row; the result is without
    it.  Ids may be missing or repeated: each row is a document of its own.
    """
    passes = mix(documents, block_words, [row_key]).select(
        F.col(row_key).alias("of"), F.round(F.col("taken") / F.col("size")).cast("int").alias("passes")
    ).where("size > 0 AND passes > 0")
    return documents.join(passes, documents[row_key] == passes["of"]).select(
        *[c for c in documents.columns if c != row_key], F.explode(F.sequence(F.lit(1), F.col("passes"))).alias("pass")
    ).drop("pass")
