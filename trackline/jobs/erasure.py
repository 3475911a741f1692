"""Remove one person from the lake: telemetry, rider row, stored metric versions and results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.contracts import RACE, RESULT_SNAPSHOTS, RIDERS
from trackline.jobs.inputs import RaceInputs
from trackline.operators.joins import materialize
from trackline.plans import tracks
from trackline.plans.staging import clean_telemetry
from trackline.session import scratch_dir
from trackline.sources import lake


@dataclass(frozen=True)
class StoredTables:
    """Where the tables that hold personal data lie: race by day, riders, and metric versions by snapshot_id."""

    race: str
    riders: str
    result_snapshots: str


def _same(column: str | Column, keys: list[str]) -> Column:
    """Whether a value is one of the keys, whatever its case and outer spaces; NULL never is."""
    return F.coalesce(F.lower(F.trim(column)).isin(keys), F.lit(False))


def person_keys(riders: DataFrame, slug: str) -> list[str]:
    """Every key that a rider appears by: the official slug and the tracker ids of the rows with it."""
    own = slug.strip().lower()
    trackers = riders.where(_same("slug", [own])).select(F.lower(F.trim("strava")).alias("key")).where("key != ''").distinct().collect()
    return sorted({own, *(r["key"] for r in trackers)})


def _rewrite_partitions(table: DataFrame, path: str, name: str, column: str, held: Column) -> tuple[int, int]:
    """Rewrite the partitions with rows that are ``held``, without these rows; returns rows removed and kept."""
    spark = table.sparkSession
    counts = table.groupBy(column).agg(F.count_if(held).alias("held"), F.count(F.lit(1)).alias("rows")).collect()
    removed, total = sum(r["held"] for r in counts), sum(r["rows"] for r in counts)
    left = {r[0]: r["rows"] - r["held"] for r in counts if r["held"]}
    if left:
        # Dynamic overwrites replace partitions after all rows are written, so these can be read meanwhile.
        kept, values = table.where(~held), [v for v in left if v is not None]
        if values:
            lake.overwrite_partitions(kept, path, name, column, values)
        if left.get(None):
            unnamed = kept.where(F.col(column).isNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            unnamed.partitionBy(column).parquet(path)
        elif None in left:
            lake.clear_partitions(spark, path, column, [None], table.schema)
        lake.renew_profile(lake.read_table(spark, path, table.schema), total - removed, path, name)
    return removed, total - removed


def erase_rider(spark: SparkSession, stored: StoredTables, slug: str) -> DataFrame:
    """Remove a person from the stored tables under every key: table_name, removed_rows, kept_rows.

    Files that hold the person are replaced, with the previews stored beside them; partitions
    without the person are not touched. The rider row goes last: it holds the keys, so a run that
    was stopped can be repeated. A second run removes nothing.
    """
    riders = lake.read_table(spark, stored.riders, RIDERS.schema)
    keys = person_keys(riders, slug)
    race = lake.read_table(spark, stored.race, RACE.schema).select(*RACE.column_names)
    counts = {"race": _rewrite_partitions(race, stored.race, "race", "updated_at", _same("rider_slug", keys))}
    versions = lake.read_table(spark, stored.result_snapshots, RESULT_SNAPSHOTS).select(*RESULT_SNAPSHOTS.fieldNames())
    held = _same("rider_slug", keys) | _same(F.regexp_replace("unique_key", "-[^-]*$", ""), keys)
    counts["result_snapshots"] = _rewrite_partitions(versions, stored.result_snapshots, "result_snapshots", "snapshot_id", held)
    held = _same("slug", keys) | _same("strava", keys)
    removed, total = riders.agg(F.count_if(held), F.count(F.lit(1))).first()
    if removed:
        lake.write_table(materialize(riders.where(~held), "riders-kept"), stored.riders, "riders", preview_order=RIDERS.column_names)
    counts["riders"] = (removed, total - removed)
    return spark.createDataFrame([(name, *found) for name, found in counts.items()], "table_name string, removed_rows bigint, kept_rows bigint")


def rebuild_results(spark: SparkSession, tables_dir: str, race_path: str, name: str = "stage_results") -> DataFrame:
    """Stage results computed anew from the stored race table, and stored under their catalog name."""
    inputs = RaceInputs(spark, tables_dir)
    inputs.samples = clean_telemetry(lake.read_table(spark, race_path, RACE.schema))
    inputs.prepare_results()
    results = tracks.stage_results(tracks.window_summary(inputs.windows(["time", "point", "heartrate"])), inputs.dims, inputs.stored_dims.rows)
    return lake.replace_named_table(results, name, scratch_dir(spark, "warehouse"))
