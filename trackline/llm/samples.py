"""Bounded training samples of labelled documents, and what held-out rows are told by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import Stored, store

# Most labelled documents that a classifier is fitted on; scoring always covers all rows.
FIT_ROWS = 10_000


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its doc_id as text, modulo ``folds``; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = FIT_ROWS) -> Stored:
    """At most ``rows`` labelled texts (text, label), picked by a hash of doc_id among those that ``usable`` admits.

    Rows are dealt out and sorted the same way in every run, so that a fit repeats exactly.
    """
    known = labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = store(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "picked-labels").frame
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    return store(texts.select("text", "label").repartition(8).sortWithinPartitions("text", "label"), "labelled-texts")
