"""Data quality: contract checks, unique and not-null tests, duplicates, previews.

Every check is a grouped aggregate or a single-pass count, so it costs one scan and a
map-side-combined shuffle however large or skewed the table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.contracts import Contract
from trackline.functions.text import is_violation, typed_value

# Telemetry columns the results depend on, checked by ``null_counts``.
RESULT_INPUT_COLUMNS = ("rider_slug", "stage_id", "time", "latitude", "longitude", "heartrate")


def _missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, columns=RESULT_INPUT_COLUMNS) -> DataFrame:
    """(column_name, null_rows): rows where each column is NULL or NaN, one row per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(*[F.count_if(_missing(F.col(c), types[c])).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (all non-NULL) held by more than one row, with occurrences and distinct rows.

    Rows are compared on all columns, NULL equal to NULL. Two aggregates, both combined
    map-side: distinct rows per key first, then their counts per key.
    """
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_row = df.where(non_null).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("copies").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_key.where(F.col("occurrences") > 1)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with ``copies``; NULL and NaN compare equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def contract_problems(spark: SparkSession, raw: DataFrame, contract: Contract) -> DataFrame:
    """Problems of a raw text export against its contract: (column_name, problem, rows).

    'missing_column' and 'extra_column' come from the header (rows 0); 'bad_value' counts
    rows whose value is present but fails the column's type rule. Missing tokens are NULL,
    never violations.
    """
    present = set(raw.columns)
    expected = contract.column_names
    header = [(c, "missing_column", 0) for c in expected if c not in present]
    header += [(c, "extra_column", 0) for c in raw.columns if c not in set(expected)]
    schema = "column_name string, problem string, rows bigint"
    header_df = spark.createDataFrame(header, schema)
    checked = [c for c in expected if c in present and contract.text_rules.get(c, "text") != "text"]
    if not checked:
        return header_df
    counts = raw.agg(*[F.count_if(is_violation(F.col(c), contract.text_rules[c])).alias(c) for c in checked])
    bad = (
        counts.unpivot([], checked, "column_name", "rows")
        .where(F.col("rows") > 0)
        .select("column_name", F.lit("bad_value").alias("problem"), F.col("rows").cast("long"))
    )
    return header_df.unionByName(bad)


def violations_by_column(raw: DataFrame, contract: Contract) -> dict[str, int]:
    """Bad-value counts per column, collected as a small dict (one aggregate row)."""
    checked = [c for c in contract.column_names if c in raw.columns and contract.text_rules.get(c, "text") != "text"]
    if not checked:
        return {}
    row = raw.agg(*[F.count_if(is_violation(F.col(c), contract.text_rules[c])).alias(c) for c in checked]).first()
    return {c: int(row[c]) for c in checked if row[c]}


def unique_and_not_null(typed: DataFrame, column: str) -> DataFrame:
    """The two declared data tests on one column: 'unique' and 'not_null', with failures and status."""
    value = F.col(column)
    repeats = typed.where(value.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unique_failures = repeats.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("unique").alias("test_name"), "failures"
    )
    null_failures = typed.agg(F.count_if(value.isNull()).cast("long").alias("failures")).select(
        F.lit("not_null").alias("test_name"), "failures"
    )
    both = unique_failures.unionByName(null_failures)
    return both.select(
        "test_name",
        F.lit(column).alias("column_name"),
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def preview(df: DataFrame, rows: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``rows`` rows in a fixed order: by ``order`` (default all columns), ascending,
    NULLs first and NaN after every number. Planned as a distributed top-k."""
    cols = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(rows)


def typed_with_violations(raw: DataFrame, contract: Contract) -> DataFrame:
    """Contract columns typed by name plus ``_violations``: the names of columns with bad values."""
    cols, flags = [], []
    for f in contract.schema.fields:
        rule = contract.text_rules.get(f.name, "text")
        src = F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string")
        cols.append(typed_value(src, rule).cast(f.dataType).alias(f.name))
        if rule != "text" and f.name in raw.columns:
            flags.append(F.when(is_violation(src, rule), F.lit(f.name)))
    return raw.select(*cols, F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("_violations"))
