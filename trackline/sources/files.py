"""Readers of exported text files: sheet tabs as comma CSV, route files as ';' CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.contracts import ROUTE_FILE_COLUMNS, STAGES
from trackline.functions.keys import stage_key_from_file
from trackline.functions.text import missing_to_null, typed_value
from trackline.operators.ranking import position_in_group

# Byte width of the buckets that spread one large file's rows over several ranking tasks.
FILE_BYTES_BUCKET = 1 << 26


def read_sheet_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A comma-separated export with a header, as text columns matched by header name.

    Quoted values may hold commas, doubled quotes and line breaks. Values are kept exactly
    as written (spaces and Unicode included); empty values and missing tokens become NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    present = set(raw.columns)
    return raw.select(
        *[(missing_to_null(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route files ('NN.csv', ';'-separated, header) as text, with the file name and the
    file's split offset, kept for ordering lines."""
    raw = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("inferSchema", False)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    return raw.select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_order"),
    )


def route_file_table(spark: SparkSession, folder: str) -> DataFrame:
    """Route files as one typed table keyed by the stage from each file name."""
    lines = read_route_lines(spark, folder)
    typed = [typed_value(F.col(c), STAGES.text_rules.get(c, "text")).cast(STAGES.type_of(c)).alias(c) for c in ROUTE_FILE_COLUMNS]
    return lines.select(stage_key_from_file("file_name").alias("stage_id"), *typed)


def file_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line with ``index``: the number of data lines before it in its file.

    A large file is split across several readers; each line is ordered by its split's
    byte offset, then by its position within the split, and numbered without gaps.
    """
    lines = read_route_lines(spark, folder)
    ranked = position_in_group(
        lines, ["file_name"], "block_start", "index", bucket_width=FILE_BYTES_BUCKET, then_by=[F.col("scan_order")]
    )
    return ranked.select("file_name", "index", "latitude", "longitude", "kmdone")


def union_by_name(parts: dict[str, DataFrame], key: str = "stage_id") -> DataFrame:
    """Stack per-partition tables by column name, NULL for columns a table lacks, adding the key."""
    frames = [df.withColumn(key, F.lit(k)) for k, df in sorted(parts.items())]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
