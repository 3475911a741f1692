"""The whole daily refresh: ingest the sources, rebuild the models, store both metric snapshots.

Tables are refreshed in dependency order. A source that breaks its contract is refused before
anything of it is written; what is built from it is skipped, all else is refreshed. Refused and
skipped tables keep the version they had. A run that stops half way may simply run again: every
step replaces whole days, tables or versions.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trackline.contracts import CONTRACTS, RACE, RESULT_SNAPSHOTS, RIDERS, ROUTE_SNAPSHOTS, STAGES, STAGES_INFO
from trackline.functions.partitions import RACE_END_DAY, RACE_FIRST_DAY
from trackline.jobs.inputs import RaceInputs
from trackline.jobs.lake import _days, extract_days, ingest_sheet, snapshot_metric
from trackline.jobs.models import results_between_gates
from trackline.operators.joins import materialize
from trackline.plans import drift, staging
from trackline.plans.quality import typed_with_violations, unique_and_not_null, violations_by_column
from trackline.session import scratch_dir
from trackline.sources import lake
from trackline.sources.snapshots import SnapshotStore
from trackline.sources.tables import Tables, path_exists

log = logging.getLogger(__name__)

BUILT, FAILED, SKIPPED = "built", "failed", "skipped"

# What each table is built from; sources are built from nothing here.
BUILT_FROM = {
    "race": [],
    "riders": [],
    "stages_info": [],
    "stages": [],
    "clean_telemetry": ["race"],
    "clean_riders": ["riders"],
    "route_points": ["stages"],
    "route_paths": ["stages_info", "route_points"],
    "route_metrics": ["route_paths"],
    "stage_results": ["clean_telemetry", "route_metrics"],
    "stage_results_snapshot": ["stage_results"],
    "route_metrics_snapshot": ["route_metrics"],
}


@dataclass(frozen=True)
class Sources:
    """What a refresh reads: telemetry from the database, both sheets and the route lines as text."""

    race: DataFrame
    riders: DataFrame
    stages_info: DataFrame
    stage_routes: DataFrame


class LakeInputs(RaceInputs):
    """Inputs of the models read from the typed lake tables instead of the raw exports."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.spark = spark
        self.lake_path = lake_path

    def table(self, name: str) -> DataFrame:
        contract = CONTRACTS[name]
        return lake.read_table(self.spark, f"{self.lake_path}/{name}", contract.schema).select(*contract.column_names)

    @cached_property
    def samples(self) -> DataFrame:
        return staging.clean_telemetry(self.table("race"))

    @cached_property
    def stages(self) -> DataFrame:
        return self.table("stages")

    @cached_property
    def route_lines(self) -> DataFrame:
        return self.stages.withColumnRenamed("index", "line_no")

    @cached_property
    def stages_info(self) -> DataFrame:
        return self.table("stages_info")

    @cached_property
    def riders(self) -> DataFrame:
        return staging.clean_riders(self.table("riders"))


class Refresh:
    """One refresh of a lake folder, the catalog's models and the metric histories beside the lake."""

    def __init__(self, spark: SparkSession, sources: Sources, lake_path: str, days: list[dt.date]):
        self.spark, self.sources, self.lake_path, self.days = spark, sources, lake_path.rstrip("/"), days
        self.inputs = LakeInputs(spark, self.lake_path)

    def run(self) -> dict[str, tuple[str, int | None]]:
        """Refresh every table; returns name -> (status, rows stored)."""
        steps = self._steps()
        done: dict[str, tuple[str, int | None]] = {}
        for name, needs in BUILT_FROM.items():
            if any(done[n][0] != BUILT for n in needs):
                done[name] = (SKIPPED, None)
            else:
                rows = steps[name]()
                done[name] = (FAILED, None) if rows is None else (BUILT, rows)
            log.info("%s: %s, rows %s", name, *done[name])
        self.report_rider_tests()
        return done

    def _steps(self) -> dict[str, Callable[[], int | None]]:
        """Per table, the step that stores it and returns its rows, or None for a source that is refused."""
        inputs = self.inputs
        return {
            "race": self._race,
            "riders": lambda: self._sheet(self.sources.riders, RIDERS),
            "stages_info": lambda: self._sheet(self.sources.stages_info, STAGES_INFO),
            "stages": self._routes,
            "clean_telemetry": lambda: self._model("clean_telemetry", inputs.samples),
            "clean_riders": lambda: self._model("clean_riders", inputs.riders),
            "route_points": lambda: self._model("route_points", inputs.points),
            "route_paths": lambda: self._model("route_paths", inputs.paths),
            "route_metrics": lambda: self._model("route_metrics", staging.route_metrics(inputs.paths, inputs.lengths, inputs.stored_lengths.rows)),
            "stage_results": lambda: self._model("stage_results", results_between_gates(inputs)),
            "stage_results_snapshot": lambda: self._snapshot("stage_results", drift.result_metric, RESULT_SNAPSHOTS, drift.RESULT_VALUES),
            "route_metrics_snapshot": lambda: self._snapshot("route_metrics", drift.route_metric, ROUTE_SNAPSHOTS, drift.ROUTE_VALUES),
        }

    def _race(self) -> int | None:
        try:
            extract_days(self.sources.race, f"{self.lake_path}/race", self.days)
        except lake.ContractViolation as refused:
            log.warning("%s", refused)
            return None
        return self.inputs.table("race").count()

    def _sheet(self, raw: DataFrame, contract) -> int | None:
        _, problems = ingest_sheet(raw, contract, f"{self.lake_path}/{contract.name}")
        return None if problems else self.inputs.table(contract.name).count()

    def _routes(self) -> int | None:
        lines = self.sources.stage_routes
        missing = [c for c in STAGES.column_names[2:] if c not in lines.columns]
        bad = {} if missing else violations_by_column(lines, STAGES)
        if missing or any(bad.values()):
            log.warning("stages not written: bad values %s, missing columns %s", bad, missing)
            return None
        path, vertices = f"{self.lake_path}/stages", materialize(staging.route_vertices(lines), "route-vertices")
        keys = vertices.select("stage_id")
        if path_exists(self.spark, path):
            keys = keys.union(self.inputs.table("stages").select("stage_id"))  # a route no longer delivered ends empty
        stages = [r["stage_id"] for r in keys.distinct().collect()]
        lake.overwrite_partitions(vertices, path, "stages", "stage_id", stages, ["stage_id", "index"])
        return self.inputs.table("stages").count()

    def _model(self, name: str, rows: DataFrame) -> int:
        return lake.replace_named_table(rows, name, f"{self.lake_path}/_models").count()

    def history(self, model: str, schema) -> SnapshotStore:
        """The stored versions of a model's metric."""
        return SnapshotStore(self.spark, f"{self.lake_path}/_history/{model}", schema)

    def _snapshot(self, model: str, metric: Callable[[DataFrame], DataFrame], schema, values: list[str]) -> int:
        store = self.history(model, schema)
        snapshot_metric(self.spark, metric(self.spark.table(model)), store.read(), schema, values, f"{model}-history", store_path=store.path)
        return store.version(store.latest_id()).count()

    def report_rider_tests(self) -> None:
        """Test the incoming riders' bib, also of a refused sheet; logged and stored beside the lake."""
        riders = typed_with_violations(self.sources.riders, RIDERS).drop("_violations")
        path = f"{self.lake_path}/_tests/riders"
        unique_and_not_null(riders, "bib").write.mode("overwrite").parquet(path)
        for test in self.spark.read.parquet(path).collect():
            log.info("riders: %s", test.asDict())


def full_refresh(spark: SparkSession, tables_dir: str, first: str = RACE_FIRST_DAY, end: str = RACE_END_DAY) -> DataFrame:
    """The refresh of a new lake whose histories hold the given snapshots; one row per table.

    ``status`` is 'failed' for a source that lacks a column or has a value of the wrong type,
    'skipped' for what is built from a failed or skipped table, else 'built'; ``rows`` are the
    rows stored, NULL unless built.
    """
    raw = Tables(spark, tables_dir)
    sources = Sources(raw.race, raw.riders, raw.stages_info, raw.stage_routes)
    refresh = Refresh(spark, sources, scratch_dir(spark, "refreshed-lake"), _days(first, end))
    refresh.history("stage_results", RESULT_SNAPSHOTS).seed(raw.result_snapshots)
    refresh.history("route_metrics", ROUTE_SNAPSHOTS).seed(raw.route_snapshots)
    rows = [(name, status, stored) for name, (status, stored) in refresh.run().items()]
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")
