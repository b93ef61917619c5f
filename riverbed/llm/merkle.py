"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows form one tree per group, and the groups' roots form a tree above them.
Each tree's leaves are cut into aligned blocks. A block hashes its own subtree;
then blocks exchange roots like a butterfly: in each round the blocks of one
run swap the roots of the subtrees they stand for, and every block hashes the
common parent itself. So each block ends with the tree's root and all proofs
above it, and nothing has to be handed down again. A round moves one short row
per block and sibling, whatever the rows' size.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructField, StructType

from riverbed.llm.staging import staged

#: Leaves in a block, at most; a block's hashes are held in memory by one task.
BLOCK = 4096
PROOF = "array<struct<left:string,right:string>>"
RESULTS = ("subroot", "root", "proof")


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest and its proof lead to. It equals the dataset's root only if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _subtree(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels of a block: ``height`` of them above the leaves, or up to a single node if that is None."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _blocks(leaves: DataFrame, size: int) -> DataFrame:
    """``leaves`` (tree, place, leaf, row) with each leaf's position in its tree, its block and the tree's number of blocks."""
    # equal rows are told apart by their number, so that many copies spread over partitions
    ordered = (leaves.withColumn("tie", F.monotonically_increasing_id())
               .repartitionByRange("tree", "place", "leaf", "tie").sortWithinPartitions("tree", "place", "leaf", "tie"))
    numbered = staged(ordered.select("tree", "leaf", "row", F.spark_partition_id().alias("part"),
                                     F.monotonically_increasing_id().alias("at")), "merkle-order")
    # one row per partition and tree in it
    parts = numbered.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(W.partitionBy("tree").orderBy("part")) - F.col("n")
    parts = parts.select("part", "tree", (earlier - F.col("first")).alias("shift"), F.sum("n").over(W.partitionBy("tree")).alias("total"))
    position = F.col("at") + F.col("shift")
    return numbered.join(parts, ["part", "tree"]).select(
        "tree", "leaf", "row", position.alias("position"), F.floor(position / size).alias("block"),
        F.ceil(F.col("total") / size).alias("blocks"))


def _exchange(blocks: DataFrame, fanout: int, width: int) -> DataFrame:
    """One round: runs of ``fanout`` subtrees, each held by up to ``width`` blocks, swap roots and hash their parent.

    Where a tree's last subtree has fewer blocks than its siblings, each of
    them serves several blocks of the others.
    """
    held = lambda subtree: F.least(F.lit(width).cast("long"), F.col("blocks") - subtree * width)
    own, subtrees = F.floor(F.col("block") / width), F.ceil(F.col("blocks") / width)
    first, offset = own - own % fanout, F.col("block") % width
    receivers = F.flatten(F.transform(
        F.sequence(first, F.least(first + fanout, subtrees) - 1),
        lambda to: F.when(to == own, F.array("block"))
        .when(offset < held(to), F.transform(F.sequence(offset, held(to) - 1, held(own)), lambda k: to * width + k))
        .otherwise(F.array().cast("array<bigint>"))))
    sent = blocks.select("tree", "block", "blocks", "node", "proof", own.alias("subtree"), F.explode(receivers).alias("to"))
    mine = F.col("to") == F.col("block")
    met = sent.groupBy("tree", "to").agg(
        F.first("blocks").alias("blocks"), F.first(F.when(mine, F.col("proof")), ignorenulls=True).alias("proof"),
        F.max(F.when(mine, F.col("subtree"))).alias("own"), F.array_sort(F.collect_list(F.struct("subtree", "node"))).alias("run"))
    nodes = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
    level = F.struct(nodes(lambda x: x["subtree"] < F.col("own")).alias("left"), nodes(lambda x: x["subtree"] > F.col("own")).alias("right"))
    grown = F.col("blocks") > width  # else the tree was complete before this round
    return met.select("tree", F.col("to").alias("block"), "blocks",
                      F.when(grown, F.sha2(nodes(lambda x: F.lit(True)), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
                      F.when(grown, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"))


def _trees(leaves: DataFrame, fanout: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Each leaf with the proof inside its block, and each block with its tree's root and the proof above it."""
    height, size = 0, 1
    while size * fanout <= block:
        height, size = height + 1, size * fanout
    placed = _blocks(leaves, size)

    def levels(rows: pa.Table) -> list[list[str]]:
        return _subtree(rows["leaf"].to_pylist(), fanout, None if rows["blocks"][0].as_py() == 1 else height)

    def roots(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "blocks": rows["blocks"][:1],
                         "node": [levels(rows)[-1][0]]})

    def proofs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        below = levels(rows)[:-1]
        left, right = [], []
        for at in range(len(rows)):
            for level in below:
                first = at - at % fanout
                left.append("".join(level[first:at]))
                right.append("".join(level[at + 1:first + fanout]))
                at //= fanout
        ends = pa.array(range(0, len(left) + 1, len(below)) if below else [0] * (len(rows) + 1), pa.int32())
        inner = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())],
                                                                          names=["left", "right"]))
        return pa.table({"tree": rows["tree"], "block": rows["block"], "row": rows["row"], "inner": inner})

    groups = placed.groupBy("tree", "block")
    blocks = (placed.drop("row").groupBy("tree", "block").applyInArrow(roots, "tree string, block long, blocks long, node string")
              .withColumn("proof", F.array().cast(PROOF)))
    blocks = staged(blocks, "merkle-blocks")
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        blocks, width = _exchange(blocks, fanout, width), width * fanout
    schema = StructType([*placed.select("tree", "block", "row").schema.fields, StructField("inner", blocks.schema["proof"].dataType)])
    return groups.applyInArrow(proofs, schema), staged(blocks, "merkle-roots")


def merkle_manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = 2,
                    block: int = BLOCK) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has the digest of each row in ``leaf`` (see :func:`row_digest`),
    besides ``group`` and ``order``. Within a group leaves ascend by ``order``,
    equal ones by digest, nulls first; every ``fanout`` neighbours are hashed to
    a parent until one node, the ``subroot``, is left. A run at the end may be
    shorter, even a single node, and is hashed too; a lone leaf is its own
    subroot. The subroots, null group first, are joined to ``root`` likewise.
    ``proof`` holds the siblings of every level from the leaf up, those on the
    left and those on the right joined to one text each; :func:`fold` applies
    it. Repeated rows are leaves of their own. A column of ``leaves`` that is
    named like a result is replaced; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # keeps the order, and null apart
    kept = [c for c in leaves.columns if c.lower() not in RESULTS]
    rows = staged(leaves.select(tree.alias("tree"), F.col(order).alias("place"), "leaf", F.struct(*kept).alias("row")), "merkle-leaves")
    inner, blocks = _trees(rows, fanout, block)
    # the groups' roots are the leaves of the tree above
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("node").alias("leaf"),
                                                F.struct("tree").alias("row"))
    upper, top = _trees(subroots, fanout, block)
    upper = upper.join(top, ["tree", "block"]).select(
        F.col("row.tree").alias("tree"), F.col("node").alias("root"), F.concat("inner", "proof").alias("upper"))
    above = blocks.join(upper, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "upper").alias("above"))
    return inner.join(above, ["tree", "block"]).select("row.*", "subroot", "root", F.concat("inner", "above").alias("proof"))
