"""Jobs of the six models and the track analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackline.jobs.inputs import RaceInputs
from trackline.plans import staging, tracks
from trackline.plans.staging import route_metrics as _route_metrics


def clean_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged telemetry: padded stage key, point, the original coordinate bounds."""
    return RaceInputs(spark, tables_dir).samples


def filter_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry samples inside the world's latitude and longitude bounds."""
    return staging.filter_coordinates(RaceInputs(spark, tables_dir).raw.race)


def clean_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders keyed by tracker id where there is one, else by the official slug."""
    return RaceInputs(spark, tables_dir).riders


def route_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed route vertices with a point each."""
    return RaceInputs(spark, tables_dir).points


def route_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered route line per stage of the stage list."""
    return RaceInputs(spark, tables_dir).paths


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route lines with their great-circle length in metres."""
    inputs = RaceInputs(spark, tables_dir)
    return _route_metrics(inputs.paths, inputs.lengths, inputs.stored_lengths.rows)


def route_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last vertex point of every route."""
    return staging.route_endpoints(RaceInputs(spark, tables_dir).points)


def gate_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: nearest approach in time and distance to the route start and finish."""
    return RaceInputs(spark, tables_dir).gates


def sample_gate_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged sample with its distance to its route's start and finish."""
    inputs = RaceInputs(spark, tables_dir)
    s = inputs.samples.select("rider_slug", "stage_id", "activity_id", "time", "point")
    return tracks.sample_gate_distances(s, inputs.endpoints).drop("point")


def stage_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per rider and stage, duration, heart rate, speed and thinned line between the gates."""
    return results_between_gates(RaceInputs(spark, tables_dir))


def results_between_gates(inputs: RaceInputs) -> DataFrame:
    """Stage results of the given inputs, whether raw tables or a lake."""
    inputs.prepare_results()
    summary = tracks.window_summary(inputs.windows(["time", "point", "heartrate"]))
    return tracks.stage_results(summary, inputs.dims, inputs.stored_dims.rows)


def metric_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage results in the stored metric form: unique_key, date and plain measures."""
    from trackline.plans.drift import result_metric

    return result_metric(stage_results(spark, tables_dir))


def track_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: the trimmed trace as (t, x, y) points."""
    inputs = RaceInputs(spark, tables_dir)
    return tracks.track_timeseries(inputs.windows(["time", "point"]))


def track_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: power, cadence, temperature, speed and moving share in the timed window."""
    inputs = RaceInputs(spark, tables_dir)
    cols = ["time", "watts", "cadence", "temp", "velocity_smooth", "moving"]
    return tracks.track_sensor_summary(inputs.windows(cols))


def odometer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: the device odometer over the timed window against the route length."""
    inputs = RaceInputs(spark, tables_dir)
    inputs.prepare_results()
    return tracks.odometer_check(inputs.windows(["time", "distance"]), inputs.dims).drop("date")


def heartrate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and heart-rate zone: timed-window sample counts."""
    inputs = RaceInputs(spark, tables_dir)
    return tracks.heartrate_zones(inputs.windows(["time", "heartrate"]))


def stage_results_table(spark: SparkSession, tables_dir: str, name: str = "stage_results") -> DataFrame:
    """Stage results rebuilt in full and stored as a catalog table; returns the stored table."""
    from trackline.session import scratch_dir
    from trackline.sources.lake import replace_named_table

    return replace_named_table(stage_results(spark, tables_dir), name, scratch_dir(spark, "warehouse"))


def result_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage result: how near both gates were passed, the share of the route ridden, and whether it was complete."""
    from trackline.plans.validation import validate_results

    inputs = RaceInputs(spark, tables_dir)
    windows = inputs.windows(["time", "point", "activity_id"])
    return validate_results(windows, inputs.stored_gates.frame, inputs.route_lines, inputs.stored_gates.rows)


def race_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rider's position each 10 seconds after the start, for replaying a stage on a map."""
    from trackline.plans.replay import race_replay as replay

    return replay(RaceInputs(spark, tables_dir).windows(["time", "point"]))


def route_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage's route line rebuilt from riders' recordings, without its route file."""
    from trackline.plans.reconstruction import route_lines

    inputs = RaceInputs(spark, tables_dir)
    return route_lines(inputs.raw.race, inputs.stages_info)
