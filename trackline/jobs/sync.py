"""Keep the race lake table equal to its source database, day by day, without joining the two."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.contracts import RACE
from trackline.jobs.lake import extract_days
from trackline.plans.staging import telemetry_typed
from trackline.sources import lake
from trackline.sources.jdbc import read_jdbc_days
from trackline.sources.tables import path_exists


def day_fingerprints(race: DataFrame) -> DataFrame:
    """Per load day: its rows and a fingerprint of them that ignores their order but not how often each occurs.

    Two different hashes of every row are summed up exactly. Hashes skip NULLs, so which columns
    are NULL is hashed too.
    """
    typed = telemetry_typed(race)
    blanks = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in typed.columns))
    sums = [F.sum(F.xxhash64(F.lit(seed), blanks, *typed.columns).cast("decimal(38,0)")) for seed in ("a", "b")]
    return typed.groupBy("updated_at").agg(F.count(F.lit(1)).alias("day_rows"), F.struct(*sums).alias("fingerprint"))


def sync_days(source: DataFrame, lake_path: str, days: list[dt.date]) -> DataFrame:
    """Extract again only those of ``days`` whose rows differ between ``source`` and the race lake table.

    Returns one row per day: updated_at, source_rows, lake_rows (before), status. A day is
    'unchanged' when both sides hold the same rows equally often (NaN readings count as NULL),
    'added' when the lake had none, 'cleared' when the source has none, else 'replaced'. A
    source that breaks the race contract stops the job before anything is written. Run it again
    after a stop: finished days are then unchanged.
    """
    spark = source.sparkSession
    lake.check_schema(source, RACE)

    def sides(race: DataFrame) -> dict:
        return {r["updated_at"]: (r["day_rows"], r["fingerprint"]) for r in day_fingerprints(race.where(F.col("updated_at").isin(days))).collect()}

    theirs, ours = sides(source), sides(lake.read_table(spark, lake_path, RACE.schema)) if path_exists(spark, lake_path) else {}
    report = []
    for day in days:
        there, here = theirs.get(day, (0, None)), ours.get(day, (0, None))
        status = "unchanged" if there == here else "added" if not here[0] else "cleared" if not there[0] else "replaced"
        report.append((day, there[0], here[0], status))
    differing = [day for day, _, _, status in report if status != "unchanged"]
    if differing:
        extract_days(source, lake_path, differing)
    return spark.createDataFrame(report, "updated_at date, source_rows bigint, lake_rows bigint, status string")


def sync_days_from_database(spark: SparkSession, url: str, table: str, lake_path: str, days: list[dt.date], properties: dict | None = None) -> DataFrame:
    """``sync_days`` with a database table; the database is asked for each day by its own task."""
    return sync_days(read_jdbc_days(spark, url, table, days, properties=properties), lake_path, days)
