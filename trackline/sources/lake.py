"""The Parquet lake: contract-checked writes, partition overwrites, profiles and catalog tables.

Writes never append: a table, a partition or a snapshot version is always replaced, so
rerunning any job after a failure gives the same lake. Partition overwrites use Spark's
dynamic mode, whose commit moves all new partitions into place at the end of the job, so a
stopped job leaves the previous partitions untouched.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.contracts import Contract
from trackline.plans.quality import preview
from trackline.sources.tables import path_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ContractViolation(ValueError):
    """A DataFrame does not match its contract; nothing was written."""


def schema_problems(df: DataFrame, contract: Contract) -> list[str]:
    """Missing contract columns and columns whose type differs from the contract."""
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in contract.schema.fields:
        if f.name not in types:
            problems.append(f"missing column {f.name}")
        elif types[f.name] != f.dataType:
            problems.append(f"column {f.name} is {types[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    return problems


def check_schema(df: DataFrame, contract: Contract) -> None:
    """Raise ``ContractViolation`` unless every contract column is present with its type."""
    problems = schema_problems(df, contract)
    if problems:
        raise ContractViolation(f"{contract.name}: " + "; ".join(problems))


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """The contract's columns, in contract order."""
    return df.select(*contract.column_names)


def millis(df: DataFrame, strict: bool = False) -> DataFrame:
    """Timestamps truncated to whole milliseconds toward the past (UTC instants).

    With ``strict`` the returned DataFrame fails when evaluated if any timestamp carries
    sub-millisecond digits, instead of truncating silently.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            micros = F.unix_micros(c.cast("timestamp"))
            truncated = F.timestamp_micros(micros - F.pmod(micros, F.lit(1000))).cast(f.dataType)
            if strict:
                truncated = F.when(
                    F.pmod(micros, F.lit(1000)) != 0,
                    F.raise_error(F.concat(F.lit(f"{f.name} has sub-millisecond precision: "), c.cast("string"))),
                ).otherwise(c)
            c = F.when(c.isNull(), c).otherwise(truncated)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class WriteProfile:
    """What was written: row count (observed during the write), schema and a preview."""

    table_name: str
    row_count: int
    column_names: list[str]
    column_types: list[str]
    preview: list[dict] = field(default_factory=list)
    partition_rows: dict = field(default_factory=dict)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.table_name, self.row_count, self.column_names, self.column_types)],
            "table_name string, row_count bigint, column_names array<string>, column_types array<string>",
        )


@contextmanager
def _millisecond_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write timestamps with millisecond type and statistics; the Parquet writer reads this from the session only."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MILLIS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _json_safe(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def write_table(
    df: DataFrame,
    path: str,
    table_name: str,
    partition_by: str | None = None,
    preview_order: list[str] | None = None,
    partition_values: list | None = None,
    strict: bool = False,
) -> WriteProfile:
    """Replace a lake table (or, with ``partition_by``, the partitions present in ``df``).

    Timestamps are stored with millisecond precision; with ``strict`` the write fails
    instead of truncating finer ones.

    Rows are counted by an observation on the write itself. With ``partition_values`` they
    are also counted per partition value, and values without rows end as empty partitions.
    Partitioned rows are rebalanced by partition first, so that a small partition gets one
    file and a large one several. The profile and a five-row preview are stored next to the
    data in ``_profile`` (ignored by Parquet readers): one for the table, or one for each of
    ``partition_values``, which later writes of other partitions leave as it is.
    """
    spark = df.sparkSession
    by_value = partition_by and partition_values
    metrics = [F.count(F.lit(1)).alias("rows")]
    rows = millis(df, strict)
    if partition_by:
        rows = rows.hint("rebalance", F.col(partition_by))
    if by_value:
        metrics.append(F.collect_set(partition_by).alias("present"))
    obs = Observation(f"write-{table_name}")
    writer = rows.observe(obs, *metrics).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    with _millisecond_timestamps(spark):
        writer.parquet(path)
    got = obs.get
    written = spark.read.schema(df.schema).parquet(path)
    counts = {}
    if by_value:
        # One row for each of the given values; partitions that got no rows may still hold old ones.
        written = written.where(F.col(partition_by).isin(list(got["present"])))
        counts = {str(r[0]): int(r[1]) for r in written.groupBy(partition_by).count().collect()}
        clear_partitions(spark, path, partition_by, [v for v in partition_values if str(v) not in counts], df.schema)
    sample = [{k: _json_safe(v) for k, v in r.asDict().items()} for r in preview(written, 5, preview_order).collect()]
    profile = WriteProfile(
        table_name,
        int(got["rows"]),
        df.columns,
        [f.dataType.simpleString() for f in df.schema.fields],
        sample,
        {str(v): counts.get(str(v), 0) for v in partition_values or []},
    )
    if by_value:
        _store_partition_profiles(spark, path, profile, partition_by)
    else:
        record = json.dumps(profile.__dict__, default=str)
        spark.createDataFrame([(record,)], "profile string").coalesce(1).write.mode("overwrite").text(f"{path}/_profile")
    return profile


def _store_partition_profiles(spark: SparkSession, path: str, profile: WriteProfile, column: str) -> None:
    """One profile per written partition value; those of other values stay."""
    records = []
    for value, rows in profile.partition_rows.items():
        shown = [r for r in profile.preview if str(r[column]) == value]
        one = profile.__dict__ | {"row_count": rows, "partition_rows": {value: rows}, "preview": shown}
        records.append((value, json.dumps(one, default=str)))
    (
        spark.createDataFrame(records, "of string, profile string")
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("of")
        .text(f"{path}/_profile")
    )


def renew_profile(table: DataFrame, rows: int, path: str, table_name: str, preview_order: list[str] | None = None) -> None:
    """Replace the profile of a whole stored table, now of ``rows`` rows, after some were removed; those of partitions stay."""
    spark = table.sparkSession
    if not path_exists(spark, f"{path}/_profile"):
        return
    stored = spark.read.schema("value string, of string").text(f"{path}/_profile").where("of is not null")
    sample = [{k: _json_safe(v) for k, v in r.asDict().items()} for r in preview(table, 5, preview_order).collect()]
    profile = WriteProfile(table_name, rows, table.columns, [f.dataType.simpleString() for f in table.schema.fields], sample)
    records = [(r["value"], r["of"]) for r in stored.collect()] + [(json.dumps(profile.__dict__, default=str), None)]
    writer = spark.createDataFrame(records, "profile string, of string").coalesce(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy("of").text(f"{path}/_profile")


def partition_profiles(spark: SparkSession, path: str) -> dict[str, dict]:
    """The stored profile of every partition value that was written by name, empty partitions included."""
    if not path_exists(spark, f"{path}/_profile"):
        return {}
    stored = spark.read.schema("value string, of string").text(f"{path}/_profile")
    return {r["of"]: json.loads(r["value"]) for r in stored.where("of is not null").collect()}


def clear_partitions(spark: SparkSession, path: str, column: str, values: list, schema: T.StructType) -> None:
    """Replace the given partitions of a lake table with empty ones (the rows are gone)."""
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)
    for v in values:
        name = NULL_PARTITION if v is None else str(v)
        empty.write.mode("overwrite").parquet(f"{path}/{column}={name}")


def overwrite_partitions(
    df: DataFrame, path: str, table_name: str, column: str, values: list, preview_order: list[str] | None = None
) -> WriteProfile:
    """Replace exactly the partitions ``values`` of ``column``: those with rows get the new
    rows, those without rows end empty; every other partition is left as it was."""
    chosen = df.where(F.col(column).isin(list(values)))
    return write_table(chosen, path, table_name, column, preview_order, list(values))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lake table read back with its declared schema (partition columns typed by it too)."""
    return spark.read.schema(schema).parquet(path)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: str | None = None, description: str = "") -> None:
    """(Re)create a catalog table over lake files with the declared schema: types, descriptions, partitions."""

    def comment(text: str) -> str:
        escaped = text.replace("\\", "\\\\").replace("'", "\\'")
        return f" COMMENT '{escaped}'" if text else ""

    def column(f: T.StructField) -> str:
        return f"`{f.name}` {f.dataType.simpleString()}" + comment(f.metadata.get("comment", ""))

    cols = ", ".join(column(f) for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    partition = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet{partition} LOCATION '{path}'{comment(description)}")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    """Names and types; stored tables add comments and always allow NULL, which makes no difference."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema]


def replace_named_table(df: DataFrame, name: str, base_path: str) -> DataFrame:
    """Store ``df`` under a catalog name, replacing any previous version in full.

    The new version is written to its own folder first; only when that write has
    succeeded does the name move to it, so a failed rebuild leaves the previous
    version readable.
    """
    import uuid

    spark = df.sparkSession
    target = f"{base_path.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name)) == _columns(df):
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{target}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
    register_table(spark, name, target, df.schema)
    return spark.table(name)
