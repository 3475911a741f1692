"""Sequential operators over ordered groups (recordings, routes) that stay skew-safe.

* ``with_next`` pairs every row with the following row of its group: within fixed-width
  buckets of the ordering column by ``lead``, across buckets through a table with one row
  per bucket; no window ever holds a whole group.
* ``time_slices`` copies each row into its own fixed-width time slice and into the slice
  before it, so a range window of at most one slice width, evaluated per (group, slice),
  sees every row it needs while each task holds at most two slices of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackline.operators.ranking import DEFAULT_BUCKET_WIDTH


def with_next(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    carry: list[str],
    prefix: str = "next_",
    bucket_width: float = DEFAULT_BUCKET_WIDTH,
    then_by: list = (),
) -> DataFrame:
    """Every row with ``prefix + c`` for each ``c`` in ``carry`` taken from the following row.

    The last row of a group gets NULLs. Rows are ordered by ``order_col`` then ``then_by``;
    that order should have no ties for the pairing to be repeatable.

    The ordering column is cut into fixed-width buckets. Inside a bucket the next row comes
    from ``lead``; the last row of a bucket takes the first row of the next non-empty bucket
    from a table with one row per bucket. No task ever holds more than one bucket of a group.
    """
    keyed = df.withColumns({"__seq_group": F.struct(*group_cols), "__seq_bucket": F.floor(F.col(order_col) / F.lit(bucket_width))})
    order = [F.col(order_col), *[F.col(c) if isinstance(c, str) else c for c in then_by]]
    w = Window.partitionBy("__seq_group", "__seq_bucket").orderBy(*order)
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    inside = keyed.select(
        "*",
        F.lead(row).over(w).alias("__seq_next"),
        F.lead(F.lit(True)).over(w).isNull().alias("__seq_last"),
        (F.row_number().over(w) == 1).alias("__seq_first"),
    )
    firsts = inside.where("__seq_first").select("__seq_group", "__seq_bucket", row.alias("__seq_head"))
    following = Window.partitionBy("__seq_group").orderBy("__seq_bucket")
    bridges = firsts.select(
        "__seq_group", "__seq_bucket", F.lead("__seq_head").over(following).alias("__seq_bridge")
    )
    joined = inside.join(bridges, ["__seq_group", "__seq_bucket"], "left")
    nxt = F.when(F.col("__seq_last"), F.col("__seq_bridge")).otherwise(F.col("__seq_next"))
    return joined.select(
        *df.columns, *[nxt[c].alias(prefix + c) for c in carry]
    )


def time_slices(df: DataFrame, time_col: str, width: float) -> DataFrame:
    """Rows tagged with ``__slice`` = floor(time / width) and ``__home`` = True, plus a copy
    of each row in the previous slice with ``__home`` = False (its look-ahead copy)."""
    s = F.floor(F.col(time_col) / F.lit(width))
    home = df.withColumn("__slice", s).withColumn("__home", F.lit(True))
    ahead = df.withColumn("__slice", s - 1).withColumn("__home", F.lit(False))
    return home.unionByName(ahead)
