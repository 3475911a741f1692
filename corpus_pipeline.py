"""Clean a corpus and pack it for training: five stages, each reading what the one before it kept.

A stage takes (spark, docs, tables_dir) and returns a DataFrame. ``docs`` is the table
``documents`` (doc_id, text and further columns) as the stages so far left it; ``tables_dir``
holds the tables, of which ``labels`` teaches the toxicity classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm import line_dedup, near_duplicates, packing, quality_rules, toxicity
from trackline.llm.queries import tokenizer_file
from trackline.operators.joins import store


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number per row in ``__row``, since doc_id may repeat or be NULL."""
    return store(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered").frame


def _by_row(numbered: DataFrame) -> DataFrame:
    """What the operators judge: the texts, with the row's number as doc_id."""
    return numbered.select(F.col("__row").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold.

    NULL and empty texts have nothing toxic and stay. Repeated rows are judged alike, by their text alone.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    sample = toxicity.labelled_texts(docs, labels, "toxic", F.lit(True))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample.frame), "__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.TOXIC_SCORE).drop("__toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules vote to keep.

    NULL, empty and very short texts go. Repeated rows are judged alike, by their text alone.
    """
    numbered = _numbered(docs)
    kept = quality_rules.judge_quality(_by_row(numbered)).where("kept").select(F.col("doc_id").alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share, except where such a line comes first.

    So one of many copies keeps its text. Documents left without any text are dropped, as are
    NULL and empty texts; ``n_chars`` follows the text. Other columns are handed through.
    """
    filled = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D][^\n]*")).alias("__filled_lines")
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = docs.select("doc_id", "text", filled, F.struct(F.lit(True).alias("__row"), *rest).alias("__rest"))
    left = line_dedup.drop_repeated_lines(carried, keep_first=True).where("n_dropped < __filled_lines")
    cleaned = left.select(*(F.col("__rest")[c].alias(c) if c in rest else c for c in docs.columns))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, NULL last."""
    numbered = _numbered(docs)
    groups = near_duplicates.near_duplicate_components(_by_row(numbered)).select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "__row")
    ordered = numbered.select("__row", order.alias("order")).join(groups, "__row")
    kept = ordered.groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.__row").alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as pieces of packed training sequences.

    Every row is packed for itself, repeated ones too; a NULL or empty text is one piece with the end id.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-")).frame
    return docs
