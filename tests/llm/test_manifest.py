"""The manifest's trees against one built level by level in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trackline.llm.manifest import GrowingTree, build_manifest, fold, row_digest, witness_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and every leaf's siblings from leaf to root."""
    siblings: list[list[str]] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        nodes, below = [digest(*(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in below[k]] for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("size", [*range(1, 12), 27, 28, 100])
def test_growing_tree_matches_level_by_level(size):
    leaves, grown = [digest(str(k)) for k in range(size)], GrowingTree()
    for leaf in leaves:
        grown.append(leaf)
    root, siblings = tree(leaves)
    assert grown.close() == root
    assert ["".join(w).replace("*", "") for w in grown.witnesses] == ["".join(s) for s in siblings]


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_matches_one_tree_per_group(spark, block_levels):
    """Made-up rows: a large group, small ones, no group, repeated and missing ids, texts of every kind."""
    rows = [(k, "big", f"text {k}") for k in range(200)] + [(k, f"é{k % 3}", None) for k in range(300, 311)]
    rows += [(5, None, "a\nb"), (None, "big", ""), (5, "big", "again"), (5, "big", "again"), (1, "", "empty name")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, tree string")
    leaves = docs.select("*", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"))
    got = build_manifest(leaves, group="source", order="doc_id", block_levels=block_levels)
    got = got.select("doc_id", "source", "text", "leaf", "subroot", "root", witness_digest(F.col("steps")), fold(F.col("leaf"), F.col("steps")), "tree")

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([leaf(r) for r in groups[g]]) for g in order}
    root, above = tree([subtrees[g][0] for g in order])
    want = []
    for g, top in zip(order, above):
        subroot, siblings = subtrees[g]
        want += [(*row, leaf(row), subroot, root, digest(*own, *top), root, "x") for row, own in zip(groups[g], siblings)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_a_changed_row_does_not_verify_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([(k, "s", digest(str(k))) for k in range(10)], "doc_id long, source string, leaf string")
    proven = build_manifest(leaves, "source", "doc_id")
    assert proven.where(fold(F.lit(digest("other")), F.col("steps")) == F.col("root")).count() == 0
    assert build_manifest(leaves.limit(0), "source", "doc_id").count() == 0
