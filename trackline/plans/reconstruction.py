"""A stage's route line from riders' recordings alone, for stages without a route file.

One recording that runs from start to finish serves as the first draft of the line. Every other
complete recording is laid along the draft, and the line's vertices are the mean positions of all
riders in each stretch of the draft: position noise averages out, and riders recorded at long
intervals fill in each other's corners.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M, haversine_m
from trackline.functions.keys import pad_key
from trackline.operators.joins import join_small, materialize
from trackline.plans.staging import filter_coordinates

RECORDING = ["stage_id", "recording"]
# A recording is complete when it passes both given gates this near and leaves no longer gap between them.
GATE_M, GAP_M = 1500.0, 2000.0
# Positions this far from the middle of their neighbours are faults of the device.
FAULT_M, NEIGHBOURS = 10_000.0, 3
# Length of the stretches that are averaged, and how far aside of the draft a position may lie.
STRETCH_M, ASIDE_M = 100.0, 250.0
# Positions look for their place on the draft this far ahead and behind.
REACH_M = 1000.0
# A metre nearer to a gate outweighs ten metres of riding; a whole lap outweighs the gates' inaccuracy.
GATE_WEIGHT = 10.0
DEGREE_M = math.radians(EARTH_RADIUS_M)


def given_gates(stages_info: DataFrame) -> DataFrame:
    """Start and finish positions of every stage as picked by hand, one row per stage."""
    places = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]
    keyed = stages_info.select(pad_key("stage", 2).alias("stage_id"), *places).where("stage_id is not null")
    return keyed.groupBy("stage_id").agg(F.min(F.struct(*places)).alias("gates")).select("stage_id", "gates.*")


def _gate_distance(gate: str) -> Column:
    """Metres from a position to a gate whose latitude and longitude may be swapped; NULL without a gate."""
    lat, lon = F.col(f"{gate}_latitude"), F.col(f"{gate}_longitude")
    here = F.col("latitude"), F.col("longitude")
    as_given = F.when(F.abs(lat) <= 90, haversine_m(*here, lat, lon))
    return F.least(as_given, F.when(F.abs(lon) <= 90, haversine_m(*here, lon, lat)))


def _middle(column: str, window) -> Column:
    values = F.collect_list(column).over(window)
    return F.element_at(F.sort_array(values), (F.size(values) / 2).cast("int") + 1)


def recorded_lines(race: DataFrame) -> DataFrame:
    """Distinct plausible positions of every recording with ``step``, metres from the one before, and ``path``, their sum."""
    recording = F.coalesce("activity_id", F.concat(F.lit("of "), "rider_slug"))
    placed = filter_coordinates(race).where("stage_id is not null and time is not null and not isnan(time)")
    points = placed.select(pad_key("stage_id", 2).alias("stage_id"), recording.alias("recording"), "time", "latitude", "longitude")
    in_order = Window.partitionBy(*RECORDING).orderBy("time", "latitude", "longitude")
    around = in_order.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    points = points.where("recording is not null").distinct().repartition(*RECORDING)
    middle = points.withColumns({"mid_lat": _middle("latitude", around), "mid_lon": _middle("longitude", around)})
    plausible = middle.where(haversine_m("latitude", "longitude", "mid_lat", "mid_lon") <= FAULT_M).drop("mid_lat", "mid_lon")
    before = F.lag("latitude").over(in_order), F.lag("longitude").over(in_order)
    stepped = plausible.withColumns({"lat_before": before[0], "lon_before": before[1]})
    step = F.coalesce(haversine_m("lat_before", "lon_before", "latitude", "longitude"), F.lit(0.0))
    return stepped.withColumn("step", step).withColumn("path", F.sum("step").over(in_order)).drop("lat_before", "lon_before")


def between_gates(lines: DataFrame, gates: DataFrame) -> DataFrame:
    """Positions of complete recordings from start to finish, with ``ridden``, the share of that ride behind them.

    A gate passed several times counts at the start's first and the finish's last pass. Without a
    given gate, the recording's own end takes its place.
    """
    whole = Window.partitionBy(*RECORDING)
    near = join_small(lines, gates, ["stage_id"]).withColumns(
        {f"to_{g}": F.coalesce(_gate_distance(g), F.lit(0.0)) for g in ("start", "end")}
    )
    passed = near.withColumns({
        "first": F.min(F.struct(F.col("path") + GATE_WEIGHT * F.col("to_start"), "path", "to_start")).over(whole),
        "last": F.max(F.struct(F.col("path") - GATE_WEIGHT * F.col("to_end"), "path", "to_end")).over(whole),
    })
    ridden = passed.where(F.col("path").between(F.col("first.path"), F.col("last.path")))
    gap = F.max(F.when(F.col("path") > F.col("first.path"), F.col("step"))).over(whole)
    complete = (F.col("first.to_start") <= GATE_M) & (F.col("last.to_end") <= GATE_M) & (F.col("gap") <= GAP_M)
    length = F.col("last.path") - F.col("first.path")
    return ridden.withColumn("gap", gap).where(complete).select(
        *RECORDING, "latitude", "longitude", "gap", length.alias("length"), ((F.col("path") - F.col("first.path")) / length).alias("ridden")
    )


def draft_lines(rides: DataFrame) -> DataFrame:
    """Per stage, the finest of the recordings of usual length, as segments with their place along it.

    Columns: stage_id, at (metres to the segment's start), both ends, total (the draft's length).
    """
    recordings = rides.groupBy(*RECORDING).agg(F.first("length").alias("length"), F.first("gap").alias("gap"))
    usual = recordings.groupBy("stage_id").agg(F.percentile("length", F.lit(0.5)).alias("usual"))
    unusual = F.floor(F.abs(F.col("length") / F.col("usual") - 1) / 0.03)
    chosen = recordings.join(usual, "stage_id").groupBy("stage_id").agg(F.min_by("recording", F.struct(unusual, "gap", "recording")).alias("recording"))
    stretch = F.floor(F.col("ridden") * F.col("length") / STRETCH_M)
    thinned = join_small(rides, chosen, RECORDING).groupBy("stage_id", stretch.alias("k")).agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    along = Window.partitionBy("stage_id").orderBy("k")
    ends = thinned.withColumns({"next_lat": F.lead("lat").over(along), "next_lon": F.lead("lon").over(along)}).where("next_lat is not null")
    measured = ends.withColumn("metres", haversine_m("lat", "lon", "next_lat", "next_lon"))
    at = F.sum("metres").over(along) - F.col("metres")
    return measured.withColumns({"at": at, "total": F.sum("metres").over(Window.partitionBy("stage_id"))}).drop("k")


def _from_start(segment: Column) -> tuple[Column, Column]:
    """Metres east and north from a segment's start to a position."""
    return (F.col("longitude") - segment["lon"]) * segment["east"], (F.col("latitude") - segment["lat"]) * DEGREE_M


def _place(segment: Column) -> Column:
    """(aside, along): metres from a position to a segment of the draft, and along the draft to the nearest point."""
    x, y = _from_start(segment)
    dx, dy = segment["dx"], segment["dy"]
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x * dx + y * dy) / F.greatest(dx * dx + dy * dy, F.lit(1e-6))))
    aside = F.sqrt(F.pow(x - share * dx, 2) + F.pow(y - share * dy, 2))
    return F.struct(aside.alias("aside"), (segment["at"] + share * segment["metres"]).alias("along"))


def _nearest_place(segments: str) -> Column:
    """The smallest ``_place``, worked out only for segments that may hold it: no point of a
    segment is nearer than its start by more than the segment's length."""

    def to_start(segment: Column) -> Column:
        x, y = _from_start(segment)
        return F.sqrt(x * x + y * y)

    # The one-element array has the least distance computed once, not once per segment.
    least = F.array(F.array_min(F.transform(segments, to_start)))
    return F.transform(
        least, lambda m: F.array_min(F.transform(F.filter(segments, lambda s: to_start(s) - s["reach"] <= m), _place))
    )[0]


def route_lines(race: DataFrame, stages_info: DataFrame) -> DataFrame:
    """One line per stage that some recording covers: stage_id, index, latitude, longitude, kmdone.

    Repeated rows make no difference; stages without a complete recording have no rows.
    """
    rides = materialize(between_gates(recorded_lines(race), given_gates(stages_info)), "complete-rides")
    draft = materialize(draft_lines(rides), "draft-lines")
    # Every kilometre of the draft carries the segments within reach, a number bounded by their length.
    first, last = (F.floor((F.col(c) + s) / REACH_M) for c, s in (("at", -REACH_M), ("at", REACH_M)))
    east = DEGREE_M * F.cos(F.radians("lat"))
    dx, dy = (F.col("next_lon") - F.col("lon")) * east, (F.col("next_lat") - F.col("lat")) * DEGREE_M
    # A metre more than the length leaves room for rounding.
    reach = F.sqrt(dx * dx + dy * dy) + 1
    segment = F.struct("lat", "lon", "at", "metres", east.alias("east"), dx.alias("dx"), dy.alias("dy"), reach.alias("reach"))
    reached = draft.withColumn("part", F.explode(F.sequence(first, last))).groupBy("stage_id", "part").agg(F.collect_list(segment).alias("segments"))
    totals = draft.groupBy("stage_id").agg(F.first("total").alias("total"))
    parted = join_small(rides, totals, ["stage_id"]).withColumn("part", F.floor(F.col("ridden") * F.col("total") / REACH_M))
    placed = join_small(parted, reached, ["stage_id", "part"]).withColumn("place", _nearest_place("segments"))
    stretches = (
        placed.where(F.col("place.aside") <= ASIDE_M)
        .groupBy("stage_id", F.floor(F.col("place.along") / STRETCH_M).alias("k"))
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    along = Window.partitionBy("stage_id").orderBy("k")
    stepped = stretches.withColumns({"lat_before": F.lag("latitude").over(along), "lon_before": F.lag("longitude").over(along)})
    metres = F.coalesce(haversine_m("lat_before", "lon_before", "latitude", "longitude"), F.lit(0.0))
    return stepped.withColumn("metres", metres).select(
        "stage_id",
        (F.row_number().over(along) - 1).cast("long").alias("index"),
        "latitude",
        "longitude",
        (F.sum("metres").over(along) / 1000).alias("kmdone"),
    )
