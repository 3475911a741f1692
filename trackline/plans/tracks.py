"""Track models: gate times, the timed window between them, and per-track summaries.

A track is every sample of one rider on one stage (all recordings merged). Its start and
finish gate times are the times of the samples nearest the route's first and last vertex.
The timed window is the track's samples between those two times.

Plan shape, chosen so that no track - however many samples it holds - is processed by a
single task:

1. gate times are a grouped aggregate (``nearest``) that Spark combines map-side before
   the shuffle, so a track contributes one partial row per input split;
2. the gate table (one row per track) is written to the checkpoint folder, which cuts the
   lineage and gives an exact row count: it is broadcast when checked small, otherwise the
   samples are joined on the track and a salt, a hash of the sample's time, so that a hot
   track is dealt out over several tasks;
3. window summaries are again map-side-combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M, with_distance
from trackline.functions.keys import concat_key
from trackline.functions.numeric import round_half_away, safe_divide
from trackline.operators.joins import join_small
from trackline.operators.nearest import nearest

TRACK_KEYS = ["rider_slug", "stage_id"]
# Only samples whose elapsed whole seconds are a multiple of this stride go into a line.
LINE_STRIDE_S = 3


def sample_gate_distances(
    samples: DataFrame, endpoints: DataFrame, radius: float = EARTH_RADIUS_M, endpoint_rows: int | None = None
) -> DataFrame:
    """Every sample with its distance in metres to its stage's route start and finish."""
    joined = join_small(samples, endpoints, ["stage_id"], "left", rows_at_most=endpoint_rows)
    measured = with_distance(joined, "start_distance", "point.lat", "point.lon", "start_point.lat", "start_point.lon", radius)
    measured = with_distance(measured, "end_distance", "point.lat", "point.lon", "end_point.lat", "end_point.lon", radius)
    return measured.select(*samples.columns, "start_distance", "end_distance")


def gate_times(
    samples: DataFrame, endpoints: DataFrame, radius: float = EARTH_RADIUS_M, endpoint_rows: int | None = None
) -> DataFrame:
    """Per track: when it came nearest the route start and finish, and how near.

    One row per (rider_slug, stage_id) of the samples, NULL keys grouped like values. Ties go
    to the earliest time; samples without a time or point never count; tracks without a
    counting sample or a route get NULLs.
    """
    measured = sample_gate_distances(samples.select(*TRACK_KEYS, "time", "point"), endpoints, radius, endpoint_rows)
    t = F.col("time")
    gates = measured.groupBy(*TRACK_KEYS).agg(
        nearest(F.col("start_distance"), t).alias("s"),
        nearest(F.col("end_distance"), t).alias("e"),
    )
    return gates.select(
        *TRACK_KEYS,
        F.col("s.t").alias("start_time"),
        F.col("e.t").alias("end_time"),
        F.col("s.d").alias("start_distance"),
        F.col("e.d").alias("end_distance"),
    )


def qualifying_tracks(gates: DataFrame) -> DataFrame:
    """Tracks that have a result: keys and both gate times present, start not after finish."""
    ok = (
        F.col("rider_slug").isNotNull()
        & F.col("stage_id").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") <= F.col("end_time"))
    )
    return gates.where(ok).select(*TRACK_KEYS, "start_time", "end_time")


def timed_windows(samples: DataFrame, gates: DataFrame, columns: list[str], gate_rows: int | None = None) -> DataFrame:
    """Samples of qualifying tracks with start_time <= time <= end_time, with both gate times.

    ``gates`` should be a stored table whose row count ``gate_rows`` is known: that count
    decides between a broadcast and a shuffle join without another pass.
    """
    tracks = qualifying_tracks(gates)
    wanted = [c for c in columns if c not in TRACK_KEYS]
    picked = samples.select(*TRACK_KEYS, *wanted)
    joined = join_small(picked, tracks, TRACK_KEYS, "inner", rows_at_most=gate_rows, spread="time")
    return joined.where((F.col("time") >= F.col("start_time")) & (F.col("time") <= F.col("end_time")))


def _line_points(points_struct: Column) -> Column:
    """Sorted (e, lon, lat) structs to a line of (lon, lat) points."""
    return F.transform(
        F.array_sort(points_struct),
        lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")),
    )


def window_summary(windows: DataFrame, stride: int = LINE_STRIDE_S) -> DataFrame:
    """Per track: duration, heart-rate statistics and the thinned line of the timed window.

    The line keeps window points whose elapsed time, rounded half away from zero to whole
    seconds, is a multiple of ``stride``, ordered by exact elapsed time, then longitude and
    latitude; repeated samples are kept.
    """
    elapsed = F.col("time") - F.col("start_time")
    point = F.col("point")
    on_line = point.isNotNull() & (round_half_away(elapsed) % stride == 0)
    hr = F.col("heartrate")
    return windows.groupBy(*TRACK_KEYS).agg(
        F.max(F.col("end_time") - F.col("start_time")).alias("duration"),
        F.min(hr).alias("min_heartrate"),
        F.max(hr).alias("max_heartrate"),
        F.avg(hr).alias("avg_heartrate"),
        F.collect_list(
            F.when(on_line, F.struct(elapsed.alias("e"), point["lon"].alias("lon"), point["lat"].alias("lat")))
        ).alias("line_points"),
    )


def stage_results(summary: DataFrame, dims: DataFrame, dims_rows: int | None = None) -> DataFrame:
    """Per-rider stage results from window summaries and stage dimensions.

    ``dims`` holds (stage, date, route_length) per stage; a stage listed with several dates
    yields one row per date, as grouping by date does. ``dims_rows`` bounds its rows.
    """
    joined = join_small(summary, dims.withColumnRenamed("stage", "stage_id"), ["stage_id"], "left", rows_at_most=dims_rows)
    return joined.select(
        concat_key("rider_slug", "stage_id").alias("id"),
        "rider_slug",
        "stage_id",
        "date",
        "duration",
        "min_heartrate",
        "max_heartrate",
        "avg_heartrate",
        safe_divide(F.col("route_length"), F.col("duration")).alias("speed"),
        _line_points(F.col("line_points")).alias("line"),
    )


def track_timeseries(windows: DataFrame) -> DataFrame:
    """Per track: duration and every window point as (t since the start gate, x lon, y lat)."""
    t = F.col("time") - F.col("start_time")
    point = F.col("point")
    agg = windows.groupBy(*TRACK_KEYS).agg(
        F.max(F.col("end_time") - F.col("start_time")).alias("duration"),
        F.collect_list(
            F.when(point.isNotNull(), F.struct(t.alias("t"), point["lon"].alias("x"), point["lat"].alias("y")))
        ).alias("ts"),
    )
    return agg.select(*TRACK_KEYS, "duration", F.array_sort("ts").alias("timeseries"))


def track_sensor_summary(windows: DataFrame) -> DataFrame:
    """Per track: power, cadence, temperature, speed and moving share over the timed window."""
    return windows.groupBy(*TRACK_KEYS).agg(
        F.avg("watts").alias("avg_watts"),
        F.max("watts").alias("max_watts"),
        F.avg("cadence").alias("avg_cadence"),
        F.avg("temp").alias("avg_temp"),
        F.max("velocity_smooth").alias("max_velocity"),
        F.avg("moving").alias("moving_share"),
    )


def odometer_check(windows: DataFrame, dims: DataFrame) -> DataFrame:
    """Per track: the rider's odometer over the timed window against the official route length."""
    odo = windows.groupBy(*TRACK_KEYS).agg((F.max("distance") - F.min("distance")).alias("odometer_m"))
    lengths = dims.select(F.col("stage").alias("stage_id"), F.col("route_length").alias("route_m"), "date")
    joined = join_small(odo, lengths, ["stage_id"], "left")
    return joined.select(*TRACK_KEYS, "odometer_m", "route_m", safe_divide(F.col("odometer_m"), F.col("route_m")).alias("ratio"))


def heartrate_zone(h: Column) -> Column:
    """Zone 1 below 120 bpm, 2 to 140, 3 to 160, 4 to 175, 5 from 175."""
    return (
        F.when(h < 120, 1).when(h < 140, 2).when(h < 160, 3).when(h < 175, 4).otherwise(5).cast("int")
    )


def heartrate_zones(windows: DataFrame) -> DataFrame:
    """Per track and heart-rate zone: number of timed-window samples (NULL, NaN and 0 skipped)."""
    h = F.col("heartrate")
    return (
        windows.where(h.isNotNull() & ~F.isnan(h) & (h != 0))
        .groupBy(*TRACK_KEYS, heartrate_zone(h).alias("zone"))
        .agg(F.count(F.lit(1)).alias("samples"))
    )
