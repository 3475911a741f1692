"""The operators with production settings over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm import (
    byte_pairs, exact_duplicates, license_notices, line_dedup, manifest, near_duplicates, packing, quality_rules, quality_score, sharding, toxicity, url_filter, whitening,
)

SHARDS = [f"shard-{k:03d}" for k in range(256)]
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its near-duplicate group."""
    return near_duplicates.near_duplicate_components(_table(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated across documents, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted outside the held-out fold."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 256."""
    return sharding.place_on_shards(_table(spark, tables_dir, "documents"), SHARDS)


def quality_rules_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and the voted quality verdict of every document."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), ranks)
    return byte_pairs.with_digests(byte_pairs.decode_ids(encoded, ranks))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted outside the held-out fold."""
    return quality_score.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page URL by the rules above, else by its host's propagated trust."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the first 16 whitened components of all distinct ones."""
    whitened = whitening.whiten_embeddings(_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document in a manifest by source, checked against a copy that lost line breaks.

    The copy differs where the CRC-32 of doc_id is even: there it lacks the text's line breaks.
    Its documents are verified by their own digest and the manifest's witnesses alone.
    """
    documents = _table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select("doc_id", "source", manifest.row_digest(*fields, F.col("text")).alias("leaf"), manifest.row_digest(*fields, copied).alias("copied_leaf"))
    proven = manifest.build_manifest(leaves, group="source", order="doc_id")
    folded = proven.withColumn("proof_sha256", manifest.witness_digest(F.col("steps"))).withColumn("folded_root", manifest.fold(F.col("copied_leaf"), F.col("steps")))
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, by exact phrases and by notices with small errors."""
    found = license_notices.scan_notices(_table(spark, tables_dir, "documents"))
    first_words = F.transform("phrases", lambda x: x["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"), F.array_max(first_words).alias("last_word"),
        license_notices.license_labels("phrases").alias("base_labels"), license_notices.license_labels("phrases", "notices").alias("labels"),
        license_notices.license_score().alias("score"),
    )
