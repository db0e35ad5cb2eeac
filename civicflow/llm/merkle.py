"""A Merkle manifest of a table: one digest for all rows, and for each row a proof against it.

Every group of rows (a language, a source) is a tree of its own; the groups' roots are the leaves of
a last tree, whose root stands for the table. A row's proof holds its siblings on every level, so
anybody with the root can tell whether a row is the one that the manifest was made of.

Trees are built by a butterfly exchange. Each tree's leaves are cut into aligned blocks, and every
block hashes its own subtree. Then, round by round, aligned sets of up to eight blocks that differ in
one digit of their number swap their roots. Every member hashes the common ancestor itself, so after
the last round each block holds the root and all its upper siblings: nothing has to be passed down.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import stored

#: so many consecutive nodes have one parent
FANOUT = 8
#: levels of a tree that one task builds at once: a block has FANOUT ** BLOCK_LEVELS leaves
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
LEVEL = "array<struct<before:string,after:string>>"
LEVEL_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, as lowercase hex. A null value counts as ``-``, any other one as
    its length in UTF-8 bytes, a colon and the value, so no two rows are written alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of a proof."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up, left to right."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position`` (0, 1, ... within each ``tree`` by the given order, nulls first),
    ``block``, ``size`` (the tree's rows) and ``height`` (the levels of a block, null if it is the tree).

    Rows are dealt by ranges; a range needs only the count of the rows before it, so no tree is
    ever sorted in one task. Rows that are equal in the order are split too."""
    rows = stored(rows.withColumn("copy", F.monotonically_increasing_id()), "manifest-rows")  # ranges take two passes
    ranged = stored(rows.repartitionByRange(
        "tree", *order, "copy").withColumn("range", F.spark_partition_id()), "manifest-ranges")
    counts = ranged.groupBy("range", "tree").agg(F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("range", "tree", F.coalesce(before, F.lit(0)).alias("before"), F.sum("held").over(tree).alias("size"))
    own = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order, "copy"))
    position = F.col("before") + F.col("own") - 1
    return ranged.withColumn("own", own).join(offsets, ["range", "tree"]).select(
        "tree", "row", "hash", position.alias("position"), F.floor(position / BLOCK).alias("block"), "size",
        F.when(F.col("size") > BLOCK, BLOCK_LEVELS).alias("height"))


def levels(leaves: list[str], height: int | None = None) -> list[list[str]]:
    """The nodes of each level from ``leaves`` up to a single root, or ``height`` levels higher."""
    built = [leaves]
    while len(built) <= height if height is not None else len(built[-1]) > 1:
        below = built[-1]
        built.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return built


def _block_levels(leaves: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """A block in order, with its levels. A tree of one block ends at its root; in a larger tree
    every block has full height."""
    leaves = leaves.sort_by("position")
    return leaves, levels(leaves["hash"].to_pylist(), leaves["height"][0].as_py())


def _block_root(leaves: pa.Table) -> pa.Table:
    leaves, built = _block_levels(leaves)
    return leaves.slice(0, 1).select(["tree", "block", "size"]).append_column("root", pa.array(built[-1], pa.string()))


def _leaf_proofs(leaves: pa.Table, upper: pa.Table) -> pa.Table:
    """Each leaf of a block with its siblings inside the block and those that the block acquired."""
    leaves, built = _block_levels(leaves)
    upper, proofs = upper.to_pylist()[0], []
    for i in range(leaves.num_rows):
        proof = []
        for level in built[:-1]:
            first = i - i % FANOUT
            proof.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1:first + FANOUT])})
            i //= FANOUT
        proofs.append(proof + upper["above"])
    same = {name: pa.array([upper[name]] * leaves.num_rows, pa.string()) for name in ("subroot", "root")}
    return pa.table({"row": leaves["row"], "leaf": leaves["hash"], **same, "proof": pa.array(proofs, LEVEL_TYPE)})


def _joined(roots: str, keep: Callable[[Column], Column]) -> Column:
    """The roots of chosen members of a set, one after another."""
    return F.array_join(F.transform(F.filter(roots, keep), lambda r: r["root"]), "")


def exchanged(leaves: DataFrame) -> DataFrame:
    """tree, block, root, above: each block with its tree's root and its upper siblings.

    In the round with stride s, blocks whose numbers agree but for the digit of s form a set. A last
    subtree that has fewer blocks than s sends copies in the place of the missing ones."""
    blocks = leaves.groupBy("tree", "block").applyInArrow(_block_root, "tree string, block long, size long, root string")
    blocks, done, stride = blocks.withColumn("above", F.expr(f"cast(array() as {LEVEL})")), None, 1
    count = F.ceil(F.col("size") / BLOCK)
    while True:
        blocks = stored(blocks, "manifest-round")
        finished = blocks.where(count <= stride)
        done = finished if done is None else done.unionByName(finished)
        blocks = blocks.where(count > stride)
        if blocks.isEmpty():
            return done.drop("size")
        subtree = F.floor(F.col("block") / stride)
        seat, held = F.col("block") - subtree * stride, F.least(F.lit(stride), count - subtree * stride)
        sent = blocks.select("*", F.floor(subtree / FANOUT).alias("set"), (subtree % FANOUT).alias("digit"), seat.alias("own"),
                             F.explode(F.sequence(seat, F.lit(stride - 1).cast("long"), held)).alias("seat"))
        member = F.when(F.col("seat") == F.col("own"), F.struct("block", "size", "digit", "above"))
        met = sent.groupBy("tree", "set", "seat").agg(
            F.sort_array(F.collect_list(F.struct("digit", "root"))).alias("roots"), F.collect_list(member).alias("members"))
        each = met.select("tree", "roots", F.explode("members").alias("m"))
        siblings = F.struct(_joined("roots", lambda r: r["digit"] < F.col("m.digit")).alias("before"),
                            _joined("roots", lambda r: r["digit"] > F.col("m.digit")).alias("after"))
        blocks = each.select("tree", "m.block", "m.size", F.sha2(_joined("roots", lambda r: F.lit(True)), 256).alias("root"),
                             F.concat("m.above", F.array(siblings)).alias("above"))
        stride *= FANOUT


def _proofs(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    schema = f"row {leaves.schema['row'].dataType.simpleString()}, leaf string, subroot string, root string, proof {LEVEL}"
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_leaf_proofs, schema)


def manifest(rows: DataFrame, values: list[str], order: str, group: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row, with leaf, subroot, root and proof.

    A leaf is the ``leaf_hash`` of ``values``. Leaves of a ``group`` ascend by ``order``; groups
    ascend as UTF-8 text. Nulls come first and are a group of their own. Rows that tie in the order
    ascend by their leaf, so the root depends on nothing but the rows' values. An empty table has no
    root, and columns that aren't named are not read."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(numbered(rows.select(
        tree.alias("tree"), F.struct(*keep).alias("row"), F.col(order).alias("order"), leaf_hash(*values).alias("hash")),
        "order", "hash"), "manifest-leaves")
    blocks = exchanged(leaves)
    groups = numbered(blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.struct(F.col("tree").alias("group")).alias("row"), F.col("root").alias("hash"),
        F.col("tree").alias("order")), "order")
    tops = _proofs(groups, exchanged(groups).withColumn("subroot", F.col("root"))).select(
        F.col("row.group").alias("tree"), F.col("root").alias("top"), "proof")
    upper = blocks.join(tops, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("above", "proof").alias("above"))
    return _proofs(leaves, upper).select("row.*", "leaf", "subroot", "root", "proof")


def document_manifest(docs: DataFrame, received: str) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for all ``docs``.

    ``received`` names a column with the leaf hash of the row as somebody else holds it, or null where
    it is the same. It is folded with the row's proof, and verified tells whether that gives the root."""
    made = manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", ["doc_id", received])
    rooted = made.withColumn("folded_root", folded(F.coalesce(received, "leaf"), "proof"))
    return rooted.select("doc_id", "leaf", "subroot", "root", proof_hash("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
