"""Analyses of telemetry, routes and results beyond the six models.

Recording-level sequences (gaps, jumps, stops, power) never run a window over all samples
of a recording: they pair neighbours exactly (``with_next``), merge runs found in time
buckets, or sum within time slices (``time_slices``), so a recording holding a large share
of the table is spread over many tasks. Everything else is grouped aggregates and joins
against checked-small dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M, haversine_m, haversine_terms, point_distance
from trackline.functions.keys import pad_key, stage_key_from_file
from trackline.functions.numeric import nan_to_null
from trackline.functions.partitions import day_keys, stage_keys
from trackline.functions.text import parse_birthday
from trackline.operators.joins import join_small, join_spread, materialize
from trackline.operators.nearest import nearest
from trackline.operators.ranking import standings
from trackline.operators.sequence import time_slices, with_next
from trackline.plans.staging import WORLD_LATITUDE_BOUNDS, WORLD_LONGITUDE_BOUNDS, in_box

RECORDING_KEYS = ["rider_slug", "stage_id", "activity_id"]
# Width, in seconds of recording time, of the buckets that split one recording across tasks.
RECORDING_BUCKET_S = 3600.0
# Range of times, in seconds, that one task ranks within a stage.
RANKING_BUCKET_S = 60.0
# Power-curve windows, in seconds.
POWER_WINDOWS_S = (5, 60, 300, 1200)


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- inventory and arrivals


def track_inventory(race: DataFrame) -> DataFrame:
    """Per recording (NULL keys grouped): sample counts, time span, load days, missing values."""
    t = nan_to_null("time")
    lat, lon, hr = F.col("latitude"), F.col("longitude"), F.col("heartrate")
    return race.groupBy(*RECORDING_KEYS).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(t).alias("distinct_times"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count_if(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)).alias("null_position_rows"),
        F.count_if(hr.isNull() | F.isnan(hr)).alias("null_heartrate_rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def stage_dates(stages_info: DataFrame) -> DataFrame:
    """(stage bigint, stage_date date) per distinct stage and parseable date of the stage list."""
    return (
        stages_info.select("stage", F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("stage_date"))
        .where(F.col("stage").isNotNull() & F.col("stage_date").isNotNull())
        .distinct()
    )


def late_arrivals(race: DataFrame, stages_info: DataFrame) -> DataFrame:
    """Recordings loaded after the day of their stage, with days late and row counts."""
    dates = stage_dates(stages_info).withColumnRenamed("stage", "stage_id")
    loaded = race.where(F.col("updated_at").isNotNull() & F.col("stage_id").isNotNull())
    joined = join_small(loaded, dates, ["stage_id"], "inner").where(F.col("updated_at") > F.col("stage_date"))
    return joined.groupBy(*RECORDING_KEYS, "updated_at", "stage_date").agg(F.count(F.lit(1)).alias("rows")).select(
        *RECORDING_KEYS,
        "updated_at",
        "stage_date",
        F.datediff("updated_at", "stage_date").alias("days_late"),
        "rows",
    )


def unmatched_tracks(race: DataFrame, riders: DataFrame) -> DataFrame:
    """Telemetry rider keys that match no staged rider slug exactly, with sample and stage counts."""
    slugs = riders.select(F.col("slug").alias("rider_slug")).where(F.col("rider_slug").isNotNull()).distinct()
    keyed = race.where(F.col("rider_slug").isNotNull()).select("rider_slug", "stage_id")
    unmatched = join_small(keyed, slugs, ["rider_slug"], "left_anti")
    return unmatched.groupBy("rider_slug").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("stage_id").alias("stages")
    )


def duplicate_samples(race: DataFrame) -> DataFrame:
    """Telemetry rows stored more than once, with ``copies``."""
    from trackline.plans.quality import duplicate_rows

    return duplicate_rows(race)


# ---------------------------------------------------------------- results views


def stage_coverage(samples: DataFrame, route_lines: DataFrame, stages_info: DataFrame, results: DataFrame) -> DataFrame:
    """Per stage key: distinct riders recorded, whether a route exists, results produced."""
    tracks = samples.groupBy("stage_id").agg(F.count_distinct("rider_slug").alias("tracks"))
    routes = route_lines.select("stage_id").distinct().withColumn("has_route", F.lit(True))
    listed = stages_info.select(pad_key("stage").alias("stage_id")).distinct()
    produced = results.groupBy("stage_id").agg(F.count(F.lit(1)).alias("results"))
    keys = (
        samples.select("stage_id").distinct()
        .unionByName(routes.select("stage_id"))
        .unionByName(listed)
        .where(F.col("stage_id").isNotNull())
        .distinct()
    )
    out = keys.join(tracks, "stage_id", "left").join(routes, "stage_id", "left").join(produced, "stage_id", "left")
    return out.select(
        "stage_id",
        F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
        F.coalesce("has_route", F.lit(False)).alias("has_route"),
        F.coalesce("results", F.lit(0)).cast("long").alias("results"),
    )


def results_with_riders(results: DataFrame, riders: DataFrame) -> DataFrame:
    """Stage results with rider name, bib, team and country through the staged rider key."""
    people = riders.select(
        F.col("slug").alias("rider_slug"), "name", "bib", "team", "country", F.lit(True).alias("matched")
    )
    joined = join_small(results.select("id", "rider_slug", "stage_id", "duration", "speed"), people, ["rider_slug"], "left")
    return joined.select("id", "rider_slug", "stage_id", "duration", "speed", "name", "bib", "team", "country", "matched")


def stage_rankings(results: DataFrame) -> DataFrame:
    """Riders ranked by duration within each stage (ties share a position) with the gap to the fastest."""
    timed = results.where(F.col("duration").isNotNull()).select("stage_id", "rider_slug", "duration")
    return standings(materialize(timed, "timed-results"), ["stage_id"], "duration", RANKING_BUCKET_S)


def cumulative_times(results: DataFrame) -> DataFrame:
    """Per rider: stages with a result, total duration and mean speed."""
    return results.groupBy("rider_slug").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum("duration").alias("total_duration"),
        F.avg("speed").alias("mean_speed"),
    )


def team_stage_summary(with_riders: DataFrame) -> DataFrame:
    """Per team and stage (NULL team grouped): riders with a result, best and mean duration."""
    matched = with_riders.where(F.col("matched"))
    return matched.groupBy("team", "stage_id").agg(
        F.count(F.lit(1)).alias("riders"),
        F.min("duration").alias("best_duration"),
        F.avg("duration").alias("mean_duration"),
    )


# ---------------------------------------------------------------- partitions and sheets


def missing_partitions(spark: SparkSession, race: DataFrame, route_lines: DataFrame) -> DataFrame:
    """Expected partition keys against the data: 'missing' and 'unexpected' keys per kind."""
    days_expected = day_keys(spark).select(F.date_format("day", "yyyy-MM-dd").alias("partition_key"))
    days_present = (
        race.where(F.col("updated_at").isNotNull())
        .select(F.date_format("updated_at", "yyyy-MM-dd").alias("partition_key"))
        .distinct()
    )
    stages_expected = stage_keys(spark).select(F.col("stage_id").alias("partition_key"))
    stages_present = route_lines.select(stage_key_from_file("file_name").alias("partition_key")).distinct()

    def compare(kind: str, expected: DataFrame, present: DataFrame) -> DataFrame:
        e = expected.withColumn("e", F.lit(True))
        p = present.withColumn("p", F.lit(True))
        both = e.join(p, "partition_key", "full")
        return both.where(F.col("e").isNull() | F.col("p").isNull()).select(
            F.lit(kind).alias("kind"),
            "partition_key",
            F.when(F.col("p").isNull(), "missing").otherwise("unexpected").alias("status"),
        )

    return compare("day", days_expected, days_present).unionByName(compare("stage", stages_expected, stages_present))


def birthdays(riders_text: DataFrame) -> DataFrame:
    """Riders' birthday text parsed into dates where the format is known."""
    return riders_text.select("slug", "birthday", parse_birthday("birthday").alias("birth_date"))


# ---------------------------------------------------------------- route geometry


def route_elevation_gain(points: DataFrame) -> DataFrame:
    """Per route: total ascent and descent between consecutive known altitudes, highest and lowest."""
    known = points.where(F.col("altitude").isNotNull()).select("stage_id", "index", "altitude")
    paired = with_next(known, ["stage_id"], "index", ["altitude"])
    step = F.col("next_altitude") - F.col("altitude")
    return paired.groupBy("stage_id").agg(
        F.coalesce(F.sum(F.when(step > 0, step)), F.lit(0.0)).alias("ascent_m"),
        F.coalesce(F.sum(F.when(step < 0, -step)), F.lit(0.0)).alias("descent_m"),
        F.max("altitude").alias("max_altitude"),
        F.min("altitude").alias("min_altitude"),
    )


def haversine_from_route_start(race: DataFrame, route_lines: DataFrame, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Every telemetry sample with all haversine terms measured from its stage's first route line."""
    starts = route_lines.groupBy("stage_id").agg(
        F.min_by("latitude", "line_no").alias("start_latitude"), F.min_by("longitude", "line_no").alias("start_longitude")
    )
    located = race.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "rider_slug", "stage_id", pad_key("stage_id").alias("stage_key"), "time", "latitude", "longitude"
    )
    joined = join_small(located, starts.withColumnRenamed("stage_id", "stage_key"), ["stage_key"], "inner").where(
        F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull()
    )
    terms = haversine_terms("latitude", "longitude", "start_latitude", "start_longitude", radius)
    return joined.select(
        "rider_slug", "stage_id", "time", "latitude", "longitude", "start_latitude", "start_longitude",
        *[c.alias(name) for name, c in terms.items()],
    )


def nearest_passings(samples: DataFrame, marks: DataFrame, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Per track and route mark: time and distance of the nearest sample (ties to the earliest).

    ``marks`` holds stage_id, a mark key ``mark`` and its ``mark_point``. Each sample meets
    only its own stage's marks (a handful per stage), and the nearest sample per
    (track, mark) is a map-side-combined aggregate. Tracks need non-NULL keys.
    """
    tracks = samples.where(F.col("rider_slug").isNotNull() & F.col("stage_id").isNotNull()).select(
        "rider_slug", "stage_id", "time", "point"
    )
    joined = join_small(tracks, marks, ["stage_id"], "inner")
    best = joined.groupBy("rider_slug", "stage_id", "mark").agg(
        nearest(point_distance("point", "mark_point", radius), F.col("time")).alias("n")
    )
    return best.where(F.col("n").isNotNull()).select(
        "rider_slug", "stage_id", "mark", F.col("n.t").alias("pass_time"), F.col("n.d").alias("pass_distance")
    )


def route_checkpoints(points: DataFrame) -> DataFrame:
    """One row per (stage_id, cpnumero): its first vertex's index, type, category, point, altitude."""
    return (
        points.where(F.col("cpnumero").isNotNull())
        .groupBy("stage_id", "cpnumero")
        .agg(F.min_by(F.struct("index", "cptype", "sumcategory", "point", "altitude"), "index").alias("cp"))
        .select("stage_id", "cpnumero", "cp.index", "cp.cptype", "cp.sumcategory", F.col("cp.point").alias("cp_point"), "cp.altitude")
    )


def checkpoint_passing_times(samples: DataFrame, points: DataFrame, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Per track and route checkpoint: time and distance of the nearest sample (ties to the earliest)."""
    marks = route_checkpoints(points)
    passed = nearest_passings(
        samples, marks.select("stage_id", F.col("cpnumero").alias("mark"), F.col("cp_point").alias("mark_point")), radius
    )
    described = passed.join(marks.select("stage_id", F.col("cpnumero").alias("mark"), "cpnumero", "cptype", "sumcategory"), ["stage_id", "mark"])
    return described.select("rider_slug", "stage_id", "cpnumero", "cptype", "sumcategory", "pass_time", "pass_distance")


def climb_feet(points: DataFrame) -> DataFrame:
    """Each categorized climb's summit and foot: the foot is the lowest known-altitude vertex
    after the previous checkpoint (or the route start) and up to the summit, the one nearest
    the summit on ties."""
    checkpoints = route_checkpoints(points)
    before = Window.partitionBy("stage_id").orderBy("index")
    bounded = checkpoints.select(
        "stage_id", "cpnumero", "cptype", "sumcategory", F.col("index").alias("summit_index"),
        F.col("cp_point").alias("summit_point"), F.col("altitude").alias("summit_altitude"),
        F.coalesce(F.lag("index").over(before), F.lit(-1)).alias("after_index"),
    ).where(F.col("cptype") == "climb")
    slopes = points.where(F.col("altitude").isNotNull() & F.col("point").isNotNull()).select(
        "stage_id", "index", "altitude", "point"
    )
    joined = join_small(slopes, bounded, ["stage_id"], "inner").where(
        (F.col("index") > F.col("after_index")) & (F.col("index") <= F.col("summit_index"))
    )
    foot = joined.groupBy("stage_id", "cpnumero").agg(
        F.min(F.struct("altitude", (-F.col("index")).alias("neg_index"), "point")).alias("f")
    )
    return bounded.join(foot, ["stage_id", "cpnumero"]).select(
        "stage_id", "cpnumero", "sumcategory", "summit_index", "summit_point", "summit_altitude",
        (-F.col("f.neg_index")).alias("foot_index"), F.col("f.point").alias("foot_point"), F.col("f.altitude").alias("foot_altitude"),
    )


def climb_efforts(samples: DataFrame, points: DataFrame, radius: float = EARTH_RADIUS_M, max_offset_m: float = 200.0) -> DataFrame:
    """Per rider and categorized climb: time from the foot to the summit, height gained and
    mean vertical speed (m/h), for riders who passed within ``max_offset_m`` of both."""
    feet = climb_feet(points)
    def mark(end: str):
        return F.struct(F.col("cpnumero").alias("cpnumero"), F.lit(end).alias("end")).alias("mark")

    marks = feet.select("stage_id", mark("foot"), F.col("foot_point").alias("mark_point")).unionByName(
        feet.select("stage_id", mark("summit"), F.col("summit_point").alias("mark_point"))
    )
    passed = nearest_passings(samples, marks, radius).where(F.col("pass_distance") <= max_offset_m)
    both = passed.groupBy("rider_slug", "stage_id", F.col("mark.cpnumero").alias("cpnumero")).agg(
        F.max(F.when(F.col("mark.end") == "foot", F.col("pass_time"))).alias("foot_time"),
        F.max(F.when(F.col("mark.end") == "summit", F.col("pass_time"))).alias("summit_time"),
    )
    efforts = both.join(feet, ["stage_id", "cpnumero"]).where(F.col("summit_time") > F.col("foot_time"))
    climb_s = F.col("summit_time") - F.col("foot_time")
    gain = F.col("summit_altitude") - F.col("foot_altitude")
    return efforts.select(
        "rider_slug", "stage_id", "cpnumero", "sumcategory", "foot_time", "summit_time",
        climb_s.alias("climb_s"), gain.alias("gain_m"), (gain / climb_s * 3600.0).alias("vam_m_per_h"),
    )


# ---------------------------------------------------------------- recording sequences


def sample_gaps(race: DataFrame, threshold_s: float = 30.0) -> DataFrame:
    """Consecutive distinct sample times of one recording more than ``threshold_s`` apart."""
    t = nan_to_null("time")
    times = race.select(*RECORDING_KEYS, t.alias("time")).where(F.col("time").isNotNull()).distinct()
    paired = with_next(times, RECORDING_KEYS, "time", ["time"], bucket_width=RECORDING_BUCKET_S)
    gap = F.col("next_time") - F.col("time")
    return paired.where(gap > threshold_s).select(
        *RECORDING_KEYS, F.col("time").alias("gap_start"), F.col("next_time").alias("gap_end"), gap.alias("gap_seconds")
    )


def gps_jumps(race: DataFrame, limit_ms: float = 30.0, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Consecutive positions of one recording implying a speed above ``limit_ms`` (m/s).

    Valid samples have a time and in-bounds coordinates; per time the smallest
    (latitude, longitude) is kept.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = F.col("time").isNotNull() & ~F.isnan("time") & in_box(lat, lon, WORLD_LATITUDE_BOUNDS, WORLD_LONGITUDE_BOUNDS)
    per_time = race.where(valid).groupBy(*RECORDING_KEYS, "time").agg(F.min(F.struct(lat.alias("la"), lon.alias("lo"))).alias("p"))
    located = per_time.select(*RECORDING_KEYS, "time", F.col("p.la").alias("latitude"), F.col("p.lo").alias("longitude"))
    paired = with_next(located, RECORDING_KEYS, "time", ["time", "latitude", "longitude"], bucket_width=RECORDING_BUCKET_S)
    jump = haversine_m("latitude", "longitude", "next_latitude", "next_longitude", radius)
    speed = jump / (F.col("next_time") - F.col("time"))
    return (
        paired.where(F.col("next_time").isNotNull())
        .select(
            *RECORDING_KEYS,
            F.col("time").alias("prev_time"),
            F.col("next_time").alias("time"),
            jump.alias("jump_m"),
            speed.alias("speed_ms"),
        )
        .where(F.col("speed_ms") > limit_ms)
    )


def stop_periods(race: DataFrame, min_duration_s: float = 60.0) -> DataFrame:
    """Runs of consecutive samples marked not moving lasting at least ``min_duration_s``.

    Samples need a time and a moving flag; repeated rows count once; equal times put
    moving samples first. Runs are found within fixed time buckets of a recording. Only runs
    that touch the edge of their bucket, at most two a bucket, are then put together.
    """
    bucket = [*RECORDING_KEYS, "__bucket"]
    samples = (
        race.where(F.col("time").isNotNull() & F.col("moving").isNotNull())
        .withColumn("__bucket", F.floor(F.col("time") / F.lit(RECORDING_BUCKET_S)))
        .repartition(*bucket)
        .distinct()
        .withColumn("still", F.col("moving") == 0)
    )
    tie_break = [F.col("moving").desc()] + [
        F.col(c).asc_nulls_first()
        for c in ("latitude", "longitude", "altitude", "temp", "watts", "velocity_smooth", "grade_smooth", "cadence", "distance", "heartrate", "updated_at")
    ]
    in_bucket = Window.partitionBy(*bucket).orderBy("time", *tie_break)
    turns = samples.select(
        *bucket, "time", "latitude", "longitude", "still",
        F.row_number().over(in_bucket).alias("pos"),
        (~F.col("still").eqNullSafe(F.lag("still").over(in_bucket))).cast("int").alias("turn"),
    )
    runs = (
        turns.withColumn("run", F.sum("turn").over(Window.partitionBy(*bucket).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*bucket, "run", "still")
        .agg(
            F.min("time").alias("stop_start"), F.max("time").alias("stop_end"), F.count(F.lit(1)).alias("samples"),
            F.min_by("latitude", "pos").alias("latitude"), F.min_by("longitude", "pos").alias("longitude"),
        )
        .withColumn("last_run", F.max("run").over(Window.partitionBy(*bucket)))
    )
    long_enough = F.col("stop_end") - F.col("stop_start") >= min_duration_s
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    pieces = runs.where(at_edge | (F.col("still") & long_enough)).withColumn("whole", F.when(~at_edge, F.struct("__bucket", "run")))
    in_recording = Window.partitionBy(*RECORDING_KEYS, "whole").orderBy("__bucket", "run")
    starts = (F.col("run") > 1) | ~F.col("still").eqNullSafe(F.lag("still").over(in_recording))
    return (
        pieces.withColumn("starts", starts.cast("int"))
        .withColumn("stop", F.sum("starts").over(in_recording.rowsBetween(Window.unboundedPreceding, 0)))
        .where("still")
        .groupBy(*RECORDING_KEYS, "whole", "stop")
        .agg(
            F.min_by("latitude", "__bucket").alias("latitude"), F.min_by("longitude", "__bucket").alias("longitude"),
            F.min("stop_start").alias("stop_start"), F.max("stop_end").alias("stop_end"), F.sum("samples").alias("samples"),
        )
        .where(long_enough)
        .select(*RECORDING_KEYS, "stop_start", "stop_end", "samples", "latitude", "longitude")
    )


def power_curve(race: DataFrame, windows_s=POWER_WINDOWS_S) -> DataFrame:
    """Best average power per recording over each window length (seconds).

    A window starting at a sample's time t covers samples with t <= time < t + w and counts
    only when the recording has a sample at or after t + w. Its sum is the running sum at
    its end less that at its start, so the work per sample does not grow with the window.
    Running sums start anew in every (recording, time slice), which also holds a look-ahead
    copy of the next slice: no task holds more than two slices of one recording.
    """
    keys_ok = _all_present(RECORDING_KEYS)
    w_ok = F.col("watts").isNotNull() & ~F.isnan("watts") & nan_to_null("time").isNotNull()
    base = race.where(keys_ok & w_ok).distinct()
    infinite = F.abs("watts") == float("inf")
    # Infinite readings are counted apart: within a running sum they would spoil all later windows.
    sums = {
        "watts": F.sum(F.when(infinite, 0.0).otherwise(F.col("watts"))), "n": F.count(F.lit(1)),
        "high": F.count_if(infinite & (F.col("watts") > 0)), "low": F.count_if(infinite & (F.col("watts") < 0)),
    }
    per_time = base.groupBy(*RECORDING_KEYS, "time").agg(*[total.alias(c) for c, total in sums.items()])
    last = base.groupBy(*RECORDING_KEYS).agg(F.max("time").alias("last_time"))
    part = [*RECORDING_KEYS, "__slice"]
    before = Window.partitionBy(*part).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    running = time_slices(per_time, "time", float(max(windows_s))).select(
        "*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums]
    )
    # Each sample (window_s = 0), and after it the ends of the windows that start there.
    ends = F.when(F.col("__home"), F.array(*[F.lit(w) for w in (0, *windows_s)])).otherwise(F.array(F.lit(0)))
    marks = running.withColumn("window_s", F.explode(ends)).withColumn("end", F.col("time") + F.col("window_s"))
    is_sample = F.col("window_s") == 0
    upto = Window.partitionBy(*part).orderBy("end", is_sample).rowsBetween(Window.unboundedPreceding, 0)
    inside = {c: F.sum(F.when(is_sample, F.col(c)).otherwise(F.lit(0))).over(upto) - F.col(f"{c}_before") for c in sums}
    windows = marks.select(*RECORDING_KEYS, "end", "window_s", *[total.alias(c) for c, total in inside.items()]).where(~is_sample)
    total = F.col("watts") + F.when(F.col("high") > 0, float("inf")).otherwise(0.0) - F.when(F.col("low") > 0, float("inf")).otherwise(0.0)
    means = windows.select(*RECORDING_KEYS, "window_s", "end", (total / F.col("n")).alias("mean"))
    return (
        join_spread(means, last, RECORDING_KEYS, "end")
        .where(F.col("end") <= F.col("last_time"))
        .groupBy(*RECORDING_KEYS, "window_s")
        .agg(F.max("mean").alias("best_watts"))
    )


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_riders(race: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct riders per stage from a mergeable HLL sketch with 2^lg_k buckets.

    The sketch keeps exact coupon lists while a stage has few riders, so small counts are
    exact; lg_k = 14 bounds the relative standard error near 0.8% beyond that. The sketch
    skips empty text, so keys enter it with a prefix: an empty key counts, NULL does not.
    """
    return (
        race.where(F.col("stage_id").isNotNull())
        .groupBy("stage_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("rider:"), "rider_slug"), lg_k)).cast("double").alias("riders_estimate"))
    )


def approx_sensor_quantiles(race: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of heart rate and smoothed speed per stage (GK sketches)."""
    long = race.where(F.col("stage_id").isNotNull()).select(
        "stage_id",
        F.explode(
            F.array(
                F.struct(F.lit("heartrate").alias("metric"), F.col("heartrate").alias("v")),
                F.struct(F.lit("velocity_smooth").alias("metric"), F.col("velocity_smooth").alias("v")),
            )
        ).alias("m"),
    ).select("stage_id", "m.metric", "m.v")
    valued = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("stage_id", "metric").agg(q.alias("q")).select(
        "stage_id", "metric", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---------------------------------------------------------------- groups on the road


def road_groups(
    progress: DataFrame, gates: DataFrame, gap_km: float = 0.1, minute_s: float = 60.0, gate_rows: int | None = None
) -> DataFrame:
    """Groups on the road: at each minute of race time, riders within ``gap_km`` of the rider
    ahead along the route share a group.

    Race time is time since the rider's start gate; a rider's position in a minute is the
    route kilometre of their last matched sample in it. Groups are numbered from the front.
    """
    g = gates.where(F.col("start_time").isNotNull()).select("rider_slug", "stage_id", "start_time", "end_time")
    located = progress.where(F.col("rider_slug").isNotNull() & F.col("kmdone").isNotNull())
    timed = join_small(located, g, ["rider_slug", "stage_id"], "inner", rows_at_most=gate_rows).where(
        (F.col("time") >= F.col("start_time")) & (F.col("time") <= F.col("end_time"))
    )
    minute = F.floor((F.col("time") - F.col("start_time")) / minute_s).cast("long")
    placed = timed.groupBy("stage_id", minute.alias("minute"), "rider_slug").agg(
        F.max_by("kmdone", F.struct("time", "kmdone")).alias("km")
    )
    order = Window.partitionBy("stage_id", "minute").orderBy(F.desc("km"), "rider_slug")
    gap = F.lag("km").over(order) - F.col("km")
    starts = placed.withColumn("__new", F.when(gap.isNull() | (gap > gap_km), 1).otherwise(0))
    numbered = starts.withColumn("group_no", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    size = Window.partitionBy("stage_id", "minute", "group_no")
    return numbered.select(
        "stage_id", "minute", "rider_slug", "km", F.col("group_no").cast("int"), F.count(F.lit(1)).over(size).alias("group_riders")
    )


def general_classification(results: DataFrame) -> DataFrame:
    """Overall standings after each stage: riders with a result on every stage held so far,
    ranked by their total time, with the gap to the leader.

    A stage counts once it has any result. Per rider the running total spans at most one
    row per stage.
    """
    best = results.where(F.col("duration").isNotNull()).groupBy("rider_slug", "stage_id").agg(F.min("duration").alias("duration"))
    timed = materialize(best, "timed-results")
    held = timed.select("stage_id").distinct().withColumn(
        "stage_no", F.row_number().over(Window.orderBy("stage_id"))
    )
    numbered = join_small(timed, held, ["stage_id"], "inner")
    so_far = Window.partitionBy("rider_slug").orderBy("stage_no").rowsBetween(Window.unboundedPreceding, 0)
    running = numbered.select(
        "rider_slug", "stage_id", "stage_no",
        F.count(F.lit(1)).over(so_far).alias("stages_done"),
        F.sum("duration").over(so_far).alias("total_duration"),
    ).where(F.col("stages_done") == F.col("stage_no"))
    totals = running.select("stage_id", "rider_slug", F.col("stages_done").cast("long").alias("stages_done"), "total_duration")
    return standings(materialize(totals, "running-totals"), ["stage_id"], "total_duration", RANKING_BUCKET_S)


def sprint_standings(passings: DataFrame, gates: DataFrame, max_offset_m: float = 200.0) -> DataFrame:
    """Order of riders at each intermediate sprint: elapsed time from the rider's start gate to
    the sample nearest the sprint line, for riders who passed within ``max_offset_m`` of it.

    ``passings`` is ``checkpoint_passing_times``.
    """
    sprints = passings.where((F.col("cptype") == "sprint") & (F.col("pass_distance") <= max_offset_m))
    starts = gates.where(F.col("start_time").isNotNull()).select("rider_slug", "stage_id", "start_time")
    timed = sprints.join(starts, ["rider_slug", "stage_id"]).select(
        "stage_id", "cpnumero", "rider_slug", (F.col("pass_time") - F.col("start_time")).alias("elapsed_s")
    ).where(F.col("elapsed_s") >= 0)
    return standings(materialize(timed, "sprint-times"), ["stage_id", "cpnumero"], "elapsed_s", RANKING_BUCKET_S).withColumnRenamed("gap", "gap_s")
