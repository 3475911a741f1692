"""Expected partition keys of the lake tables, as DataFrames rather than driver lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.keys import pad_key

# Daily telemetry partitions run from this day up to, not including, the end day.
RACE_FIRST_DAY = "2023-07-01"
RACE_END_DAY = "2023-07-24"
# Route files are keyed by stage number 1 to 21.
STAGE_COUNT = 21


def day_keys(spark: SparkSession, start: str = RACE_FIRST_DAY, end: str = RACE_END_DAY) -> DataFrame:
    """One row per day in [start, end) as column ``day`` (date); empty when end <= start."""
    if dt.date.fromisoformat(end) <= dt.date.fromisoformat(start):
        return spark.range(0).select(F.lit(None).cast("date").alias("day"))
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("day")
    )


def stage_keys(spark: SparkSession, count: int = STAGE_COUNT, width: int = 2) -> DataFrame:
    """One row per stage key '01' .. count, as column ``stage_id`` (text)."""
    return spark.range(1, count + 1).select(pad_key(F.col("id"), width).alias("stage_id"))
