"""A Merkle manifest of a dataset: one digest for all of it, and a witness per row.

Every row is a leaf. The leaves of a group (such as a source) form a tree whose runs of three
neighbouring nodes become one digest; the groups' roots form a tree of their own. A row's
witness lists, level by level, the digests around its own, so that anyone who holds the row and
the root can tell whether the row is unchanged, without reading another row.

Witnesses grow while leaves are appended: a finished subtree stays open until its siblings are
finished too, and each completed run extends the witnesses of all leaves below it. A tree of any
size is grown in aligned blocks of leaves, each in one task; the blocks' roots are then appended
in the same way, and so on until one root is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.operators.joins import join_small, store

ARITY = 3
# Levels grown in one task: blocks of 3**7 = 2,187 leaves.
BLOCK_LEVELS = 7
# Stands for the node itself in a step of a witness, between the digests of its siblings.
OWN = "*"
# Most blocks whose witnesses, of a few KB each, are sent to every task.
BROADCAST_BLOCKS = 10_000


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, NULL as ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class GrowingTree:
    """A hash tree that leaves are appended to, with the witness of every leaf so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[list[tuple[str, int, int]]] = [[]]  # per level, finished subtrees: (digest, first leaf, end)

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._attach(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def _attach(self, level: int, digest: str, first: int, end: int) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, first, end))
        if len(self._open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            step = "".join([*digests[:k], OWN, *digests[k + 1 :]])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._attach(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def close(self, levels: int | None = None) -> str:
        """Complete all open runs and return the root; with ``levels``, the root of a tree of that height."""
        level = 0
        while True:
            run = self._open[level]
            if level == levels or (levels is None and len(run) == 1 and not any(self._open[level + 1 :])):
                return run[0][0]
            if run:
                self._complete(level)
            level += 1


def _positioned(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their 0-based ``position`` in their ``tree`` by ``order``, and the tree's ``size``.

    Leaves are range-sorted once. Positions then follow from the number of rows that each
    partition holds of each tree, so a tree of any size is numbered by many tasks.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = store(ordered.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row")), "ordered-leaves").frame
    parts = placed.groupBy("tree", "__part").agg(F.min("__row").alias("first"), F.count(F.lit(1)).alias("rows"))
    trees = Window.partitionBy("tree")
    before = F.sum("rows").over(trees.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("tree", "__part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("__shift"), F.sum("rows").over(trees).alias("size"))
    return join_small(placed, shifts, ["tree", "__part"]).withColumn("position", F.col("__row") + F.col("__shift")).drop("__part", "__row", "__shift")


def _grow_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Append ``nodes`` (tree, position, size, digest, ...) block by block; adds block, steps and block_root."""
    leaves = ARITY**levels
    blocked = nodes.withColumn("block", F.floor(F.col("position") / leaves))

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = GrowingTree()
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        root = tree.close(levels if block.column("size")[0].as_py() > leaves else None)
        return block.append_column("steps", pa.array(tree.witnesses, pa.list_(pa.string()))).append_column("block_root", pa.array([root] * len(block)))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocked.schema)
    return store(blocked.groupBy("tree", "block").applyInArrow(grow, f"{kinds}, steps array<string>, block_root string"), "grown-blocks").frame


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """Grow every tree of ``nodes`` to its root; adds steps (to that root) and tree_root."""
    grown = _grow_blocks(nodes, levels)
    blocks = grown.groupBy("tree", "block").agg(F.first("block_root").alias("digest"), F.first("size").alias("size"))
    above = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / ARITY**levels).alias("size"), "digest")
    if (grown.agg(F.max("size")).first()[0] or 0) > ARITY**levels:
        above = _grow(above, levels)
    else:
        above = above.select("*", F.array().cast("array<string>").alias("steps"), F.col("digest").alias("tree_root"))
    upper = above.select("tree", F.col("position").alias("block"), F.col("steps").alias("__above"), "tree_root")
    joined = join_small(grown, upper, ["tree", "block"], max_rows=BROADCAST_BLOCKS)
    return joined.withColumn("steps", F.concat("steps", "__above")).drop("__above", "block", "block_root")


def build_manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add to ``leaves`` what proves each of them: ``steps``, ``subroot`` and ``root``.

    ``digest`` names the column with the leaf's digest (see ``row_digest``). Leaves form one tree
    per value of ``group``, by rising ``order`` (NULL first; rows that tie, by digest). The
    groups' roots form the top tree, NULL first, then by their text as UTF-8 bytes. ``steps``
    holds a string per level from leaf to root: the run's digests with ``*`` for the node itself.

    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    named = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("__order"), F.col(digest).alias("digest"),
        F.struct(*leaves.columns).alias("__leaf"),
    )
    lower = _grow(_positioned(named, ["__order", "digest"]).drop("__order"), block_levels)
    groups = lower.groupBy("tree").agg(F.first("tree_root").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _grow(_positioned(groups, ["group"]), block_levels).select(F.col("group").alias("tree"), F.col("steps").alias("__above"), F.col("tree_root").alias("root"))
    return join_small(lower, top, ["tree"], max_rows=BROADCAST_BLOCKS).select("__leaf.*", F.concat("steps", "__above").alias("steps"), F.col("tree_root").alias("subroot"), "root")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def witness_digest(steps: Column) -> Column:
    """SHA-256 of a witness: all sibling digests from leaf to root, left to right."""
    return F.sha2(F.replace(F.array_join(steps, ""), F.lit(OWN), F.lit("")), 256)
