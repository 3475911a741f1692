"""Jobs that load the lake, register catalog tables, rebuild models and snapshot metrics.

Each job writes into a new lake folder under the session's checkpoint folder (one per
run), so reruns never see each other's files; on a cluster that folder is shared storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.contracts import RACE, RESULT_SNAPSHOTS, RIDERS, ROUTE_SNAPSHOTS, STAGES, STAGES_INFO
from trackline.functions.partitions import RACE_END_DAY, RACE_FIRST_DAY
from trackline.jobs.inputs import RaceInputs
from trackline.jobs.models import stage_results
from trackline.operators.joins import materialize
from trackline.plans import drift
from trackline.plans.quality import typed_with_violations
from trackline.plans.staging import route_metrics, telemetry_typed
from trackline.session import scratch_dir
from trackline.sources import lake
from trackline.sources.jdbc import read_jdbc_days
from trackline.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def _days(start: str, end: str) -> list[dt.date]:
    first, stop = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [first + dt.timedelta(days=i) for i in range((stop - first).days)]


# ---------------------------------------------------------------- telemetry extracts


def extract_days(source: DataFrame, lake_path: str, days: list[dt.date]) -> lake.WriteProfile:
    """Extract the given load days of telemetry into the day-partitioned race lake table.

    The source is checked against the race contract first. Days with rows replace their
    partition; days without rows end with an empty partition; other days are untouched.
    """
    lake.check_schema(source, RACE)
    typed = telemetry_typed(source.where(F.col("updated_at").isin(days)))
    return lake.overwrite_partitions(typed, lake_path, "race", "updated_at", days, preview_order=RACE.column_names)


def extract_days_from_database(
    spark: SparkSession, url: str, table: str, lake_path: str, days: list[dt.date], properties: dict | None = None
) -> lake.WriteProfile:
    """``extract_days`` from a database table; the database is asked for each day by its own task."""
    return extract_days(read_jdbc_days(spark, url, table, days, properties=properties), lake_path, days)


def backfill_days(source: DataFrame, lake_path: str, days: list[dt.date], days_per_job: int = 7) -> None:
    """Extract ``days`` in jobs of ``days_per_job``, leaving out days that an earlier, stopped backfill finished.

    A day is finished once its profile is stored, which is the last step of its write. To
    extract a finished day again, use ``extract_days``.
    """
    finished = lake.partition_profiles(source.sparkSession, lake_path)
    left = [d for d in days if str(d) not in finished]
    for k in range(0, len(left), days_per_job):
        extract_days(source, lake_path, left[k : k + days_per_job])


def telemetry_daily_extract(spark: SparkSession, tables_dir: str, day: str = "2023-07-05") -> DataFrame:
    """One day of telemetry extracted into the lake; returns that day's partition."""
    path = scratch_dir(spark, "race-lake")
    d = dt.date.fromisoformat(day)
    extract_days(RaceInputs(spark, tables_dir).raw.race, path, [d])
    return lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == d).select(*RACE.column_names)


def telemetry_backfill(
    spark: SparkSession, tables_dir: str, start: str = RACE_FIRST_DAY, end: str = RACE_END_DAY
) -> DataFrame:
    """All days in [start, end) extracted into the lake; returns the whole lake table.

    A stopped run keeps the days it finished, and running it again on the same lake does the
    others: no day is written twice or lost.
    """
    path = scratch_dir(spark, "race-lake")
    backfill_days(RaceInputs(spark, tables_dir).raw.race, path, _days(start, end))
    return lake.read_table(spark, path, RACE.schema).select(*RACE.column_names)


def rerun_days(source: DataFrame, lake_path: str, days: list[dt.date]) -> DataFrame:
    """Re-extract chosen days into an existing race lake table; returns the table after it."""
    extract_days(source, lake_path, days)
    return lake.read_table(source.sparkSession, lake_path, RACE.schema).select(*RACE.column_names)


# ---------------------------------------------------------------- sheet and route ingests


def ingest_sheet(raw: DataFrame, contract, lake_path: str) -> tuple[DataFrame, dict]:
    """Type a text export by its contract; replace the lake table only when it has no bad values.

    Returns the typed rows and the bad-value counts per column (empty when written).
    """
    typed = typed_with_violations(raw, contract)
    counts = (
        typed.select(F.explode("_violations").alias("column_name")).groupBy("column_name").count().collect()
    )
    violations = {r["column_name"]: int(r["count"]) for r in counts}
    missing = [c for c in contract.column_names if c not in raw.columns]
    rows = typed.drop("_violations")
    if violations or missing:
        log.warning("%s not written: bad values %s, missing columns %s", contract.name, violations, missing)
        return rows, {**violations, **{c: "missing" for c in missing}}
    lake.write_table(rows, lake_path, contract.name, preview_order=contract.column_names)
    return lake.read_table(raw.sparkSession, lake_path, contract.schema), {}


def riders_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The riders export typed into the riders lake table."""
    rows, _ = ingest_sheet(RaceInputs(spark, tables_dir).raw.riders, RIDERS, scratch_dir(spark, "riders-lake"))
    return rows


def stages_info_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages_info export typed into the stages_info lake table."""
    rows, _ = ingest_sheet(RaceInputs(spark, tables_dir).raw.stages_info, STAGES_INFO, scratch_dir(spark, "stages-info-lake"))
    return rows


def route_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route lines typed, keyed and indexed into the stages lake table, one partition per stage."""
    inputs = RaceInputs(spark, tables_dir)
    stages = inputs.stages
    lake.check_schema(stages, STAGES)
    flagged = typed_with_violations(inputs.raw.stage_routes.select(*STAGES.column_names[2:]), STAGES)
    bad = flagged.select(F.explode("_violations").alias("c")).groupBy("c").count().collect()
    if bad:
        log.warning("stages: bad values %s", {r["c"]: r["count"] for r in bad})
    path = scratch_dir(spark, "stages-lake")
    keys = [r["stage_id"] for r in stages.select("stage_id").distinct().collect()]
    lake.overwrite_partitions(stages, path, "stages", "stage_id", keys, preview_order=["stage_id", "index"])
    return lake.read_table(spark, path, STAGES.schema).select(*STAGES.column_names)


def write_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile recorded while writing the race table: row count, column names and types."""
    race = RaceInputs(spark, tables_dir).raw.race
    profile = lake.write_table(race, scratch_dir(spark, "race-profiled"), "race", preview_order=RACE.column_names)
    return profile.as_frame(spark)


# ---------------------------------------------------------------- round trips and catalog


def parquet_roundtrip(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Result snapshots written with millisecond timestamps and read back by declared schema.

    With ``strict`` the write fails instead of truncating a sub-millisecond timestamp.
    """
    path = scratch_dir(spark, "roundtrip")
    lake.write_table(RaceInputs(spark, tables_dir).raw.result_snapshots, path, "result_snapshots", strict=strict)
    return lake.read_table(spark, path, RESULT_SNAPSHOTS)


def parquet_partitioned_scan(
    spark: SparkSession, tables_dir: str, first: str = "2023-07-03", last: str = "2023-07-05"
) -> DataFrame:
    """Race written partitioned by load day, read back for a day range (only those partitions)."""
    path = scratch_dir(spark, "race-by-day")
    race = telemetry_typed(RaceInputs(spark, tables_dir).raw.race)
    lake.write_table(race, path, "race", partition_by="updated_at", preview_order=RACE.column_names)
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return lake.read_table(spark, path, RACE.schema).where(F.col("updated_at").between(lo, hi)).select(*RACE.column_names)


def materialize_table(spark: SparkSession, tables_dir: str, name: str = "route_metrics") -> DataFrame:
    """Route metrics rebuilt and stored under a catalog name, read back from the catalog."""
    inputs = RaceInputs(spark, tables_dir)
    metrics = route_metrics(inputs.paths, inputs.lengths)
    return lake.replace_named_table(metrics, name, scratch_dir(spark, "warehouse"))


def load_lake(spark: SparkSession, tables_dir: str) -> dict[str, tuple[str, object, str | None]]:
    """Run the four ingests into a new lake; returns name -> (path, contract, partition column)."""
    inputs = RaceInputs(spark, tables_dir)
    root = scratch_dir(spark, "lake")
    paths = {name: f"{root}/{name}" for name in ("race", "riders", "stages_info", "stages")}
    extract_days(inputs.raw.race, paths["race"], _days(RACE_FIRST_DAY, RACE_END_DAY))
    for name, contract in (("riders", RIDERS), ("stages_info", STAGES_INFO)):
        rows = typed_with_violations(getattr(inputs.raw, name), contract).drop("_violations")
        lake.write_table(rows, paths[name], name, preview_order=contract.column_names)
    stages = inputs.stages
    keys = [r["stage_id"] for r in stages.select("stage_id").distinct().collect()]
    lake.overwrite_partitions(stages, paths["stages"], "stages", "stage_id", keys, preview_order=["stage_id", "index"])
    return {
        "race": (paths["race"], RACE, "updated_at"),
        "riders": (paths["riders"], RIDERS, None),
        "stages_info": (paths["stages_info"], STAGES_INFO, None),
        "stages": (paths["stages"], STAGES, "stage_id"),
    }


def lake_external_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tables over the lake files with declared types; one row per table column."""
    described = []
    for name, (path, contract, partition) in load_lake(spark, tables_dir).items():
        lake.register_table(spark, name, path, contract.schema, partition, contract.description)
        for f in spark.table(name).schema.fields:
            described.append((name, f.name, f.dataType.simpleString(), f.name == partition))
    return spark.createDataFrame(described, "table_name string, column_name string, data_type string, is_partition boolean")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every column of the named catalog tables with its type and both descriptions, as the catalog holds them."""
    described = []
    for name in names:
        table = spark.catalog.getTable(name).description
        described += [(name, c.name, c.dataType, table, c.description) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(described, "table_name string, column_name string, data_type string, table_description string, column_description string")


def lake_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data dictionary of the registered lake tables."""
    tables = load_lake(spark, tables_dir)
    for name, (path, contract, partition) in tables.items():
        lake.register_table(spark, name, path, contract.schema, partition, contract.description)
    return describe_tables(spark, list(tables))


def models_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six models rebuilt in dependency order as stored tables; one row per stored model."""
    from trackline.jobs import models

    base = scratch_dir(spark, "warehouse")
    built = []
    for name, job in (
        ("clean_telemetry", models.clean_telemetry),
        ("clean_riders", models.clean_riders),
        ("route_points", models.route_points),
        ("route_paths", models.route_paths),
        ("route_metrics", models.route_metrics),
        ("stage_results", models.stage_results),
    ):
        stored = lake.replace_named_table(job(spark, tables_dir), name, base)
        built.append((name, stored.count()))
    return spark.createDataFrame(built, "model string, rows bigint")


# ---------------------------------------------------------------- drift


def _snapshot_ids(snapshots: DataFrame) -> list[int]:
    """Distinct version ids, highest first (a handful of scalars)."""
    return [r[0] for r in snapshots.select("snapshot_id").distinct().orderBy(F.desc("snapshot_id")).collect()]


def drift_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that differ between the two latest stored versions of the stage results metric."""
    snaps = RaceInputs(spark, tables_dir).raw.result_snapshots
    ids = _snapshot_ids(snaps)
    b, a = ids[0], ids[1]
    return drift.cell_diff(drift.version(snaps, a, drift.RESULT_VALUES), drift.version(snaps, b, drift.RESULT_VALUES), drift.RESULT_VALUES)


def drift_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts between the stored (second latest) and incoming (latest) versions; the
    incoming version is then stored as the accepted metric."""
    snaps = RaceInputs(spark, tables_dir).raw.result_snapshots
    ids = _snapshot_ids(snaps)
    stored = drift.version(snaps, ids[1], drift.RESULT_VALUES)
    incoming = drift.version(snaps, ids[0], drift.RESULT_VALUES)
    counts = drift.status_counts(
        drift.classify(stored, incoming, drift.RESULT_VALUES), drift.error_keys(stored, incoming, drift.RESULT_VALUES)
    )
    accepted = SnapshotStore(spark, scratch_dir(spark, "accepted-metric"), RESULT_SNAPSHOTS)
    accepted.store(snaps.where(F.col("snapshot_id") == ids[0]).drop("snapshot_id", "taken_at"), ids[0], dt.datetime.now(dt.timezone.utc))
    return counts


def drift_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric key across versions: appearances, changes and conflicts."""
    return drift.history(RaceInputs(spark, tables_dir).raw.result_snapshots, drift.RESULT_VALUES)


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key's rows from the latest version holding it."""
    return drift.latest(RaceInputs(spark, tables_dir).raw.result_snapshots, drift.RESULT_VALUES)


def snapshot_metric(
    spark: SparkSession,
    current: DataFrame,
    history: DataFrame,
    schema,
    values: list[str],
    label: str,
    snapshot_id: int | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Compare a current metric with the latest stored version before ``snapshot_id``, store
    it as version ``snapshot_id`` (default: highest + 1), and return the change log
    (unique_key, status).

    A retry with the same ``snapshot_id`` compares with the same stored version and
    overwrites the same version, so it changes nothing. Counts per status (errors included)
    are logged, and NULL or repeated keys are written next to the history under
    ``_errors/snapshot_id=N``.
    """
    current = materialize(current, f"{label}-current")
    store = SnapshotStore(spark, store_path or scratch_dir(spark, label), schema)
    if store_path is None:
        store.seed(history)
    stored_versions = store.read().select("snapshot_id").distinct()
    if snapshot_id is not None:
        stored_versions = stored_versions.where(F.col("snapshot_id") < snapshot_id)
    previous = stored_versions.agg(F.max("snapshot_id")).first()[0]
    version_id = snapshot_id if snapshot_id is not None else (previous or 0) + 1
    stored = store.version(previous).select(drift.KEY, *values) if previous is not None else current.limit(0)
    changes = drift.classify(stored, current, values)
    errors = drift.error_keys(stored, current, values)
    counts = {r["status"]: r["keys"] for r in drift.status_counts(changes, errors).collect()}
    log.info("%s version %s: %s", label, version_id, counts)
    errors.write.mode("overwrite").parquet(f"{store.path}/_errors/snapshot_id={version_id}")
    store.store(current, version_id, dt.datetime.now(dt.timezone.utc))
    return changes


def stage_results_drift_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the stage results metric against its latest stored version."""
    inputs = RaceInputs(spark, tables_dir)
    current = drift.result_metric(stage_results(spark, tables_dir))
    return snapshot_metric(spark, current, inputs.raw.result_snapshots, RESULT_SNAPSHOTS, drift.RESULT_VALUES, "result-history")


def route_metrics_drift_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the route length metric against its latest stored version."""
    inputs = RaceInputs(spark, tables_dir)
    current = drift.route_metric(route_metrics(inputs.paths, inputs.lengths))
    return snapshot_metric(spark, current, inputs.raw.route_snapshots, ROUTE_SNAPSHOTS, drift.ROUTE_VALUES, "route-history")
