"""Jobs of the quality checks and analyses over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackline.contracts import RIDERS
from trackline.jobs.inputs import RaceInputs
from trackline.jobs.models import stage_results
from trackline.plans import analysis, quality, tracks
from trackline.plans.staging import typed_riders


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry rows missing each value the results depend on."""
    return quality.null_counts(RaceInputs(spark, tables_dir).raw.race)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric keys stored more than once within one snapshot version."""
    snaps = RaceInputs(spark, tables_dir).raw.result_snapshots
    return quality.repeated_keys(snaps, ["snapshot_id", "unique_key"]).select(
        "snapshot_id", "unique_key", "occurrences", "distinct_rows"
    )


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing columns, extra columns and bad values of the raw riders export."""
    return quality.contract_problems(spark, RaceInputs(spark, tables_dir).raw.riders, RIDERS)


def rider_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unique and not-null tests on the riders' bib."""
    return quality.unique_and_not_null(typed_riders(RaceInputs(spark, tables_dir).raw.riders), "bib")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five telemetry rows in the order of all columns."""
    return quality.preview(RaceInputs(spark, tables_dir).raw.race)


def duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry rows stored more than once."""
    return quality.duplicate_rows(RaceInputs(spark, tables_dir).raw.race)


def track_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording: counts, time span, load days and missing values."""
    return analysis.track_inventory(RaceInputs(spark, tables_dir).raw.race)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings loaded after the day of their stage."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.late_arrivals(inputs.raw.race, inputs.stages_info)


def unmatched_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry rider keys without a staged rider."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.unmatched_tracks(inputs.raw.race, inputs.riders)


def stage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: riders recorded, route present, results produced."""
    inputs = RaceInputs(spark, tables_dir)
    results = stage_results(spark, tables_dir)
    return analysis.stage_coverage(inputs.samples, inputs.route_lines, inputs.stages_info, results)


def results_with_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage results with the rider's identity, team and country."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.results_with_riders(stage_results(spark, tables_dir), inputs.riders).drop("matched")


def stage_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders ranked by duration within each stage."""
    return analysis.stage_rankings(stage_results(spark, tables_dir))


def cumulative_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rider: stages with a result, total time and mean speed."""
    return analysis.cumulative_times(stage_results(spark, tables_dir))


def team_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and stage: riders with a result, best and mean duration."""
    inputs = RaceInputs(spark, tables_dir)
    joined = analysis.results_with_riders(stage_results(spark, tables_dir), inputs.riders)
    return analysis.team_stage_summary(joined)


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected day and stage partition keys against the data."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.missing_partitions(spark, inputs.raw.race, inputs.raw.stage_routes)


def parse_birthday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders' birthdays parsed into dates."""
    return analysis.birthdays(RaceInputs(spark, tables_dir).raw.riders)


def route_elevation_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: ascent, descent, highest and lowest altitude."""
    return analysis.route_elevation_gain(RaceInputs(spark, tables_dir).points)


def checkpoint_passing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and checkpoint: when and how near the rider passed."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.checkpoint_passing_times(inputs.samples, inputs.points)


def sample_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording gaps longer than 30 seconds."""
    return analysis.sample_gaps(RaceInputs(spark, tables_dir).raw.race)


def gps_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive positions implying more than 30 m/s."""
    return analysis.gps_jumps(RaceInputs(spark, tables_dir).raw.race)


def stop_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of at least 60 seconds per recording."""
    return analysis.stop_periods(RaceInputs(spark, tables_dir).raw.race)


def power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best average power over 5 s, 1 min, 5 min and 20 min per recording."""
    return analysis.power_curve(RaceInputs(spark, tables_dir).raw.race)


def approx_distinct_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct riders per stage."""
    return analysis.approx_distinct_riders(RaceInputs(spark, tables_dir).raw.race)


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate heart-rate and speed quantiles per stage."""
    return analysis.approx_sensor_quantiles(RaceInputs(spark, tables_dir).raw.race)


def haversine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every telemetry sample with all haversine terms from its route start."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.haversine_from_route_start(inputs.raw.race, inputs.route_lines)


def heartrate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and heart-rate zone: timed-window samples."""
    inputs = RaceInputs(spark, tables_dir)
    return tracks.heartrate_zones(inputs.windows(["time", "heartrate"]))


def route_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample matched to its nearest route vertex: kilometre reached and offset."""
    from trackline.plans.matching import route_progress as match

    inputs = RaceInputs(spark, tables_dir)
    return match(inputs.samples, inputs.points)


def off_route_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples farther than 500 m from every vertex of their stage route."""
    from trackline.plans.matching import off_route

    return off_route(route_progress(spark, tables_dir))


def route_simplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route vertices kept by a 10 m tolerance simplification of every route line."""
    from trackline.plans.simplify import simplify_routes

    return simplify_routes(RaceInputs(spark, tables_dir).points)


def road_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of riders on the road at each minute of race time."""
    inputs = RaceInputs(spark, tables_dir)
    gates = inputs.stored_gates
    return analysis.road_groups(route_progress(spark, tables_dir), gates.frame, gate_rows=gates.rows)


def general_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall standings by total time after each stage."""
    return analysis.general_classification(stage_results(spark, tables_dir))


def sprint_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order of riders at each intermediate sprint by time since their start gate."""
    inputs = RaceInputs(spark, tables_dir)
    passings = analysis.checkpoint_passing_times(inputs.samples, inputs.points)
    return analysis.sprint_standings(passings, inputs.stored_gates.frame)


def climb_efforts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rider and categorized climb: time from foot to summit, height gained, vertical speed."""
    inputs = RaceInputs(spark, tables_dir)
    return analysis.climb_efforts(inputs.samples, inputs.points)
