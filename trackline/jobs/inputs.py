"""Shared inputs of the race jobs, built once per job from the raw tables of one folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trackline.functions.geo import geo_point
from trackline.operators.joins import materialize, store
from trackline.plans.staging import (
    clean_riders,
    clean_telemetry,
    route_endpoints,
    route_lengths,
    route_lines_typed,
    route_paths,
    route_points,
    route_vertices,
    stage_dimensions,
    typed_riders,
    typed_stages_info,
)
from trackline.plans.tracks import gate_times, timed_windows
from trackline.sources.tables import Tables


class RaceInputs:
    """Staged tables and the gate table of one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.raw = Tables(spark, tables_dir)

    @cached_property
    def samples(self) -> DataFrame:
        return clean_telemetry(self.raw.race)

    @cached_property
    def route_lines(self) -> DataFrame:
        return route_lines_typed(self.raw.stage_routes)

    @cached_property
    def stored_endpoints(self):
        """Per route: first and last vertex point, stored once (with its row count) for later joins.

        line_no orders vertices exactly as their 0-based index does, so no ranking is needed.
        """
        return store(route_endpoints(self.route_lines, order_col="line_no"), "route-endpoints")

    @cached_property
    def stored_lengths(self):
        """Per route: great-circle length, stored once (with its row count)."""
        return store(route_lengths(self.route_lines, order_col="line_no"), "route-lengths")

    @cached_property
    def endpoints(self) -> DataFrame:
        return self.stored_endpoints.frame

    @cached_property
    def stages(self) -> DataFrame:
        # Typed, ranked route vertices are read by several steps: store them once.
        return materialize(route_vertices(self.raw.stage_routes))

    @cached_property
    def points(self) -> DataFrame:
        return route_points(self.stages)

    @cached_property
    def stages_info(self) -> DataFrame:
        return typed_stages_info(self.raw.stages_info)

    @cached_property
    def riders(self) -> DataFrame:
        return clean_riders(typed_riders(self.raw.riders))

    @cached_property
    def lengths(self) -> DataFrame:
        return self.stored_lengths.frame

    @cached_property
    def paths(self) -> DataFrame:
        # Lines ordered by line_no, the same order as index, without ranking the vertices.
        lines = self.route_lines.withColumn("point", geo_point("longitude", "latitude"))
        return route_paths(self.stages_info, lines, order_col="line_no")

    @cached_property
    def stored_dims(self):
        """Stage dimensions (stage, date, route length), stored once with their row count."""
        return store(stage_dimensions(self.stages_info, self.lengths, self.stored_lengths.rows), "stage-dimensions")

    @cached_property
    def dims(self) -> DataFrame:
        return self.stored_dims.frame

    @cached_property
    def gates(self) -> DataFrame:
        return gate_times(self.samples, self.endpoints, endpoint_rows=self.stored_endpoints.rows)

    @cached_property
    def stored_gates(self):
        """The gate table written to the checkpoint folder: computed once, rows counted, lineage cut."""
        return store(self.gates, "gate-times")

    def windows(self, columns: list[str]) -> DataFrame:
        """Timed-window samples (with both gate times) of every qualifying track."""
        gates = self.stored_gates
        return timed_windows(self.samples, gates.frame, columns, gate_rows=gates.rows)

    def prepare_results(self) -> None:
        """Store the gate table, and meanwhile the route lengths and stage dimensions.

        The two chains are independent (telemetry against route ends; route vertices and the
        stage list), so they run as concurrent Spark jobs instead of one after the other.
        """
        with ThreadPoolExecutor(max_workers=1) as pool:
            dims = pool.submit(lambda: self.stored_dims)
            self.stored_gates
            dims.result()
