"""Row positions within a group that never put a whole group into one task.

A plain ``row_number()`` over ``partitionBy(group)`` sends every row of a group to a single
task, so one huge group (a long route file, a dense recording) stalls the job. Here the
ordering column is cut into fixed-width buckets: rows are numbered within each
(group, bucket), and each bucket's offset is the running row count of the earlier buckets,
computed on a per-bucket count table that is tiny next to the data. The numbered rows are
already hash-partitioned by (group, bucket), so joining the offsets moves only the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def position_in_group(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out: str = "index",
    bucket_width: float = DEFAULT_BUCKET_WIDTH,
    then_by: list = (),
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group, by a numeric ``order_col``.

    ``then_by`` (column names or sort expressions) breaks ties of ``order_col``. NULL group
    values form a group of their own. Rows still tied are numbered in no fixed order.
    """
    # A struct of the group columns compares NULL fields as equal, so it is a NULL-safe key.
    keyed = df.withColumn("__rank_group", F.struct(*group_cols)).withColumn(
        "__rank_bucket", F.floor(F.col(order_col) / F.lit(bucket_width))
    )
    counts = keyed.groupBy("__rank_group", "__rank_bucket").agg(F.count(F.lit(1)).alias("__rank_rows"))
    before = Window.partitionBy("__rank_group").orderBy("__rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__rank_group", "__rank_bucket", F.coalesce(F.sum("__rank_rows").over(before), F.lit(0)).alias("__rank_offset"))
    within = Window.partitionBy("__rank_group", "__rank_bucket").orderBy(F.col(order_col), *then_by)
    numbered = keyed.withColumn("__rank_local", F.row_number().over(within) - 1)
    joined = numbered.join(offsets, ["__rank_group", "__rank_bucket"], "inner")
    return joined.withColumn(out, (F.col("__rank_offset") + F.col("__rank_local")).cast("long")).drop(
        "__rank_group", "__rank_bucket", "__rank_offset", "__rank_local"
    )


def standings(df: DataFrame, group_cols: list[str], value_col: str, bucket_width: float) -> DataFrame:
    """Add ``position`` (1 for the smallest ``value_col`` of the group, ties share it) and ``gap`` to that smallest value.

    Values are cut into buckets of ``bucket_width`` like rows in ``position_in_group``, so a
    group of any size is ranked by many tasks. ``df`` is read twice; store it first when it
    is costly. NULL group values form a group of their own; values must not be NULL.
    """
    keyed = df.withColumn("__rank_group", F.struct(*group_cols)).withColumn("__rank_bucket", F.floor(F.col(value_col) / F.lit(bucket_width)))
    buckets = keyed.groupBy("__rank_group", "__rank_bucket").agg(F.count(F.lit(1)).alias("rows"), F.min(value_col).alias("least"))
    before = Window.partitionBy("__rank_group").orderBy("__rank_bucket")
    offsets = buckets.select(
        "__rank_group",
        "__rank_bucket",
        F.coalesce(F.sum("rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__rank_offset"),
        F.first("least").over(before).alias("__rank_least"),
    )
    within = Window.partitionBy("__rank_group", "__rank_bucket").orderBy(value_col)
    placed = keyed.withColumn("__rank_local", F.rank().over(within)).join(offsets, ["__rank_group", "__rank_bucket"])
    return placed.select(
        *df.columns,
        (F.col("__rank_offset") + F.col("__rank_local")).cast("int").alias("position"),
        (F.col(value_col) - F.col("__rank_least")).alias("gap"),
    )
