"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
# Tasks over which a spread shuffle join deals out the rows of one key.
SALTS = 16


def small_enough(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default ``BROADCAST_MAX_ROWS``);
    reads at most max_rows + 1 of them."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def join_spread(big: DataFrame, small: DataFrame, on: list[str], spread: str, salts: int = SALTS) -> DataFrame:
    """Inner join on ``on`` that deals out each key's rows of ``big`` over ``salts`` parts by a hash of ``spread``.

    ``small`` is repeated once per part. Use it where an aggregate by the same keys follows:
    adaptive execution does not split such a join, since the aggregate would need another
    shuffle. Here the aggregate combines partially within the parts before its own shuffle.
    """
    dealt = big.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(salts)))
    repeated = small.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return dealt.join(repeated, [*on, "__salt"]).drop("__salt")


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int | None = None,
    null_safe: bool = False,
    rows_at_most: int | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Join ``big`` with a dimension table, broadcasting it only when its row count is checked small.

    ``rows_at_most`` is a known upper bound on the rows of ``small`` (such as the count
    observed while storing it); without one the rows are counted. Beyond ``max_rows``
    (default ``BROADCAST_MAX_ROWS``) the
    join is an ordinary shuffle join, or for inner joins with ``spread`` a ``join_spread``.
    With ``null_safe`` the keys match NULL to NULL.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    fits = rows_at_most <= limit if rows_at_most is not None else small_enough(small, limit)
    if not fits and spread and how == "inner" and not null_safe:
        return join_spread(big, small, on, spread)
    side = F.broadcast(small) if fits else small
    if not null_safe:
        return big.join(side, on, how)
    renamed = {c: f"__right_{c}" for c in on}
    right = side.withColumnsRenamed(renamed)
    cond = reduce(lambda a, b: a & b, [big[c].eqNullSafe(right[renamed[c]]) for c in on])
    return big.join(right, cond, how).drop(*renamed.values())


class Stored:
    """A DataFrame read back from storage, with the row count observed while writing it."""

    def __init__(self, frame: DataFrame, rows: int, path: str):
        self.frame = frame
        self.rows = rows
        self._path = path

    def remove(self) -> None:
        """Delete the stored files, once nothing reads ``frame`` any more."""
        spark = self.frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, label: str = "stored") -> Stored:
    """Write ``df`` as Parquet to a new folder under the session's checkpoint folder and read it back.

    The result is computed once, its rows are counted by an observation on the write itself,
    and its lineage is cut, so a lost executor never forces the work before it to run again.
    """
    from pyspark.sql import Observation

    from trackline.session import scratch_dir

    path = scratch_dir(df.sparkSession, label)
    obs = Observation(f"store-{label}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"])
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), rows, path)


def materialize(df: DataFrame, label: str = "stored") -> DataFrame:
    """``store`` without the row count."""
    return store(df, label).frame
