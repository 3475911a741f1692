"""Exact duplicate texts by naming blocks with integers, without trusting a hash for equality.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and named by their
place in the order, then neighbouring names are paired and the distinct pairs named in the
same way, until one name is left per text (Karp, Miller and Rosenberg, 1972). Two texts of
the same depth are equal exactly when their last names are.

Blocks are sorted by their hash first and by their content where hashes tie. Content is
therefore compared once, while equal blocks are combined before and after one shuffle; all
later steps move only integers, so a text that a third of all rows repeat stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.operators.joins import join_small, store

BLOCK_CHARS = 4096
_ROW = ["doc_id", "text_key"]


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Distinct rows with ``name``: integers that grow along the sort order. Stored, so that names never change."""
    return store(distinct.orderBy(*order).withColumn("name", F.monotonically_increasing_id()), "names").frame


def _ties(blocks: DataFrame, hashes: DataFrame) -> DataFrame | None:
    """Blocks of unequal content under one hash, numbered by content: (hash, block, tie); None when there are none."""
    tied = store(hashes.where("tied").select("hash"), "tied-hashes")
    if not tied.rows:
        return None
    contents = join_small(blocks, tied.frame, ["hash"], "left_semi", rows_at_most=tied.rows).select("hash", "block").distinct()
    by_content = Window.partitionBy("hash").orderBy("block")
    return store(contents.withColumn("tie", F.row_number().over(by_content)), "ties").frame


def text_names(texts: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """One row (doc_id, text_key, depth, name) per row key of ``texts`` (doc_id, text_key, text).

    Texts are equal exactly when (depth, name) are. ``block_hash`` only orders the blocks; a
    poor one costs time, never correctness.
    """
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = texts.select(*_ROW, F.posexplode(cut).alias("place", "block")).withColumn("hash", block_hash("block"))
    hashes = store(blocks.groupBy("hash").agg((F.min("block") != F.max("block")).alias("tied")), "hashes").frame
    ties = _ties(blocks, hashes)
    if ties is None:
        placed = blocks.select(*_ROW, "place", "hash", F.lit(0).alias("tie"))
    else:
        placed = blocks.join(ties, ["hash", "block"], "left").select(*_ROW, "place", "hash", F.coalesce("tie", F.lit(0)).alias("tie"))
    placed = store(placed, "blocks").frame
    names = _named(placed.select("hash", "tie").distinct(), ["hash", "tie"])
    current = store(placed.join(names, ["hash", "tie"]).select(*_ROW, "place", "name"), "named-blocks").frame

    finished, depth = [], 0
    while True:
        # A text is finished when its only name is at place 0.
        longer = store(current.where("place > 0").select(*_ROW).distinct(), "longer-texts")
        done = current.join(longer.frame, _same_row(current, longer.frame), "left_anti") if longer.rows else current
        finished.append(done.select(*_ROW, F.lit(depth).alias("depth"), "name").distinct())
        if not longer.rows:
            break
        open_names = current.join(longer.frame, _same_row(current, longer.frame), "left_semi")
        pairs = store(
            open_names.groupBy(*_ROW, F.floor(F.col("place") / 2).alias("place")).agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left_name"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right_name"),
            ),
            "name-pairs",
        ).frame
        names = _named(pairs.select("left_name", "right_name").distinct(), ["left_name", "right_name"])
        current = store(pairs.join(names, ["left_name", "right_name"]).select(*_ROW, "place", "name"), "named-pairs").frame
        depth += 1
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """Groups of equal texts of ``documents`` (doc_id, text); the row with the largest doc_id of each stays.

    One row per input row: doc_id, keep_id (the doc_id that stays), group_size (rows with
    this text), kept, text_sha256 (lowercase hex of the text in UTF-8). A NULL text counts as
    empty. Rows that repeat a doc_id with the same text share one verdict; a NULL doc_id
    stays only where no other row has its text. Further columns are ignored, an empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text, F.length(text)).alias("text_key"), text.alias("text"))
    names = store(text_names(texts, block_chars, block_hash), "text-names").frame
    rows = texts.select(*_ROW, F.sha2("text", 256).alias("text_sha256"))
    placed = store(
        rows.join(names, _same_row(rows, names)).select(rows["doc_id"], "depth", "name", "text_sha256"),
        "placed-texts",
    ).frame
    groups = store(placed.groupBy("depth", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups").frame
    return placed.join(groups, ["depth", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
