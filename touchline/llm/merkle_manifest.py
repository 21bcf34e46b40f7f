"""Hash-tree manifests: one root digest for a data set, and a short proof for each of its rows.

Each row's digest is a leaf.  The leaves of a branch (for instance a language) are put in order,
every ``fanout`` successive nodes are hashed together, and so on up to the branch's root; the
branch roots form a tree in the same way.  Whoever knows only the top root can check a single row
with the sibling digests on its way up.

Leaves are dealt into aligned blocks, each a whole subtree that one task hashes.  Above them the
blocks work like a butterfly network: in every round, ``fanout`` neighbouring subtrees swap their
roots, block by block, and every block hashes their common ancestor itself.  That repeats some
hashing, but no digest ever travels back down: after the last round each block holds the root and all
upper siblings of its leaves.  A round moves one short row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.workspace import ensure_checkpoint_dir, stored_once

# Most leaves in a block; a block's digests take a few megabytes.
BLOCK_LEAVES = 1 << 14
HEX = 64

_PATH = "places array<int>, siblings array<string>"
_ROW_ID_BITS = 33


def row_digest(*fields: Column) -> Column:
    """SHA-256 of some values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to.

    ``siblings`` has the joined digests of the other nodes for each level from the leaf up, and
    ``places`` how many of them stand before the node itself.
    """

    def parent(node: Column, level: Column) -> Column:
        cut = level["places"] * HEX
        before, after = F.substr(level["siblings"], F.lit(1), cut), F.substr(level["siblings"], cut + 1)
        return F.sha2(F.concat(before, node, after), 256)

    return F.aggregate(F.arrays_zip(places.alias("places"), siblings.alias("siblings")), leaf, parent)


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(leaves: list[str], alone: bool, fanout: int, height: int) -> list[list[str]]:
    """All levels of a block, leaves first.  A block that is a whole branch ends at its single root."""
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        levels.append(_parents(levels[-1], fanout))
    return levels


def _blocks(batches: Iterator[pa.RecordBatch], starts_block) -> Iterator[pa.Table]:
    """Cut sorted rows into one table for each block, wherever the batches end."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        for start in np.flatnonzero(starts_block(batch)):
            if start > at:
                kept.append(batch.slice(at, start - at))
            if kept:
                yield pa.Table.from_batches(kept)
            kept, at = [], int(start)
        if batch.num_rows > at:
            kept.append(batch.slice(at))
    if kept:
        yield pa.Table.from_batches(kept)


def _block_roots(batches: Iterator[pa.RecordBatch], fanout: int, height: int) -> Iterator[pa.RecordBatch]:
    width = fanout**height
    for table in _blocks(batches, lambda b: b.column("position").to_numpy() % width == 0):
        size = table.column("size")[0].as_py()
        node = _levels(table.column("leaf").to_pylist(), size <= width, fanout, height)[-1][0]
        first = table.slice(0, 1).select(["branch", "block", "size"]).combine_chunks()
        yield from first.append_column("node", pa.array([node])).to_batches()


def _row_paths(
    batches: Iterator[pa.RecordBatch], carried: Sequence[str], fanout: int, height: int
) -> Iterator[pa.RecordBatch]:
    """Proofs of all leaves of each block; its own facts come as a first row without a leaf."""
    for table in _blocks(batches, lambda b: pc.is_null(b.column("leaf")).to_numpy(zero_copy_only=False)):
        facts = table.slice(0, 1).select(["size", "subroot", "root", "places", "siblings"]).to_pylist()[0]
        rows = table.slice(1)
        leaves = rows.column("leaf").to_pylist()
        levels = _levels(leaves, facts["size"] <= fanout**height, fanout, height)[:-1]
        places, siblings = [], []
        for i in range(len(leaves)):
            own_places, own_siblings = [], []
            for nodes in levels:
                start = i - i % fanout
                own_places.append(i - start)
                own_siblings.append("".join(nodes[start:i] + nodes[i + 1 : start + fanout]))
                i //= fanout
            places.append(own_places + facts["places"])
            siblings.append(own_siblings + facts["siblings"])
        out = rows.select([*carried, "leaf"])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([facts[name]] * len(leaves), pa.string()))
        out = out.append_column("places", pa.array(places, pa.list_(pa.int32())))
        out = out.append_column("siblings", pa.array(siblings, pa.list_(pa.string())))
        yield from out.combine_chunks().to_batches(max_chunksize=4096)


def _placed(leaves: DataFrame, order: Sequence[str], width: int) -> DataFrame:
    """Leaves with their ``position`` in their branch, the branch's ``size`` and their ``block``.

    A range-partitioned sort splits large branches; a table with one row for each branch in each
    sorted part turns places within parts into positions.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    ordered = leaves.orderBy("branch", *order, "leaf").withColumn("row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True).withColumn("part", F.shiftrightunsigned("row_id", _ROW_ID_BITS))
    runs = ordered.groupBy("branch", "part").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("branch")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("branch").alias("of_branch"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    same = (ordered["part"] == starts["of_part"]) & ordered["branch"].eqNullSafe(starts["of_branch"])
    placed = ordered.join(starts, same).withColumn("position", F.col("row_id") + F.col("shift"))
    return placed.withColumn("block", F.floor(F.col("position") / width)).drop(
        "row_id", "part", "first", "of_branch", "of_part", "shift"
    )


def _swap_roots(blocks: DataFrame, fanout: int, width: int) -> DataFrame:
    """Give every block its branch's root and the part of the proofs above the block.

    ``blocks`` holds one row for each block with its own root, ``node``.
    """
    state = blocks.withColumn("blocks", F.ceil(F.col("size") / width)).withColumns(
        {"places": F.array().cast("array<int>"), "siblings": F.array().cast("array<string>")}
    )
    state = state.checkpoint(eager=True)
    most = state.agg(F.max("blocks")).first()[0] or 0
    reach = 1
    while reach < most:
        subtree = F.floor(F.col("block") / reach)
        first = subtree - subtree % fanout
        last = F.least(first + fanout, F.ceil(F.col("blocks") / reach)) - 1
        # The partner has the same place in its subtree; an incomplete subtree has its blocks asked in turn.
        partners = F.transform(
            F.filter(F.sequence(first, last), lambda other: other != subtree),
            lambda other: F.struct(
                other.alias("subtree"),
                (other * reach + F.col("block") % reach % F.least(F.lit(reach), F.col("blocks") - other * reach)).alias("asked"),
            ),
        )
        working = F.col("blocks") > reach
        asking = state.where(working).select("branch", "block", F.explode(partners).alias("partner"))
        answers = state.select(F.col("branch").alias("of_branch"), F.col("block").alias("asked"), F.col("node").alias("answer"))
        same = (F.col("partner.asked") == F.col("asked")) & F.col("branch").eqNullSafe(F.col("of_branch"))
        heard = (
            asking.join(answers, same)
            .groupBy(F.col("branch").alias("to_branch"), F.col("block").alias("to_block"))
            .agg(F.sort_array(F.collect_list(F.struct("partner.subtree", "answer"))).alias("heard"))
        )
        mine = (F.col("block") == F.col("to_block")) & F.col("branch").eqNullSafe(F.col("to_branch"))

        def joined(test) -> Column:
            chosen = F.filter(F.coalesce("heard", F.array().cast("array<struct<subtree:bigint,answer:string>>")), test)
            return F.array_join(F.transform(chosen, lambda x: x["answer"]), "")

        before, after = joined(lambda x: x["subtree"] < subtree), joined(lambda x: x["subtree"] > subtree)
        level = {
            "node": F.sha2(F.concat(before, F.col("node"), after), 256),
            "places": F.concat("places", F.array((subtree - first).cast("int"))),
            "siblings": F.concat("siblings", F.array(F.concat(before, after))),
        }
        state = state.join(heard, mine, "left").select(
            "branch", "block", "size", "blocks", *[F.when(working, c).otherwise(F.col(n)).alias(n) for n, c in level.items()]
        )
        state = state.checkpoint(eager=True)
        reach *= fanout
    return state


def _tree(leaves: DataFrame, order: Sequence[str], fanout: int, height: int) -> tuple[DataFrame, DataFrame]:
    placed = _placed(leaves, order, fanout**height)
    dealt = placed.select("branch", "block", "position", "size", "leaf").repartition("branch", "block")
    schema = f"branch {leaves.schema['branch'].dataType.simpleString()}, block long, size long, node string"
    roots = dealt.sortWithinPartitions("branch", "block", "position").mapInArrow(
        partial(_block_roots, fanout=fanout, height=height), schema
    )
    return placed, _swap_roots(roots, fanout, fanout**height)


def _with_paths(placed: DataFrame, blocks: DataFrame, carried: Sequence[str], fanout: int, height: int) -> DataFrame:
    """Rows with their proofs; ``blocks`` has ``subroot``, ``root`` and the upper part of the proofs."""
    facts = blocks.select("branch", "block", F.lit(-1).cast("long").alias("position"), "size", "subroot", "root", "places", "siblings")
    rows = placed.unionByName(facts, allowMissingColumns=True).repartition("branch", "block")
    fields = T.StructType([T.StructField(c, placed.schema[c].dataType) for c in carried])
    schema = T.StructType(fields.fields + T.StructType.fromDDL(f"leaf string, subroot string, root string, {_PATH}").fields)
    return rows.sortWithinPartitions("branch", "block", "position").mapInArrow(
        partial(_row_paths, carried=carried, fanout=fanout, height=height), schema
    )


def manifest(
    rows: DataFrame,
    leaf: Column,
    branch: Column,
    order: Column,
    carried: dict[str, Column] | None = None,
    fanout: int = 2,
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """Every row's ``leaf``, its branch's ``subroot``, the ``root`` of all, and its proof.

    The proof is ``places`` and ``siblings``, as :func:`folded_root` takes them.  ``carried`` names
    further values to return with each row.  Leaves of a branch stand in ascending ``order``, null
    first, and rows that tie there stand by their digests, so repeated rows and reruns give the
    same root.  Rows with a null branch form a branch of their own, which comes first.  Columns
    of ``rows`` are only read through the given expressions, so their names cannot clash.  An
    empty table gives no rows.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    height = 1
    while fanout ** (height + 1) <= block_leaves:
        height += 1
    carried = carried or {}
    names = {name: f"carried_{i}" for i, name in enumerate(carried)}
    leaves = rows.select(
        branch.alias("branch"), order.alias("place"), leaf.alias("leaf"), *[c.alias(names[n]) for n, c in carried.items()]
    )
    placed, blocks = _tree(stored_once(leaves, "manifest_leaves"), ["place"], fanout, height)
    subroots = blocks.where("block = 0").select(
        F.lit(0).alias("branch"), F.col("branch").alias("place"), F.col("node").alias("leaf")
    )
    top_placed, top_blocks = _tree(subroots, ["place"], fanout, height)
    top_blocks = top_blocks.select("*", F.col("node").alias("subroot"), F.col("node").alias("root"))
    top = _with_paths(top_placed, top_blocks, ["place"], fanout, height).select(
        F.col("place").alias("of_branch"), "root", F.col("places").alias("top_places"), F.col("siblings").alias("top_siblings")
    )
    blocks = blocks.join(top, blocks["branch"].eqNullSafe(top["of_branch"])).select(
        "branch", "block", "size", F.col("node").alias("subroot"), "root",
        F.concat("places", "top_places").alias("places"), F.concat("siblings", "top_siblings").alias("siblings"),
    )
    paths = _with_paths(placed, blocks, list(names.values()), fanout, height)
    return paths.select(*[F.col(short).alias(name) for name, short in names.items()], "leaf", "subroot", "root", "places", "siblings")
