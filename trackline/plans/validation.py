"""Did a rider ride the whole route? Route vertices covered by the rider's line.

A rider's line joins the points of the timed window by great-circle segments, each recording
for itself. A vertex is covered when it lies near any of the segments. Segments and vertices
meet through grids of growing cell size: a segment uses the finest grid in which it touches at
most four cells, so ordinary segments meet a few vertices each and one that jumps across a
country (a position fault) meets the route once, in a large cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M
from trackline.operators.joins import join_small
from trackline.operators.sequence import with_next
from trackline.plans.tracks import TRACK_KEYS

NEAR_M = 200.0
COMPLETE_SHARE = 0.95
# Cell height and width of the finest grid in degrees; each next grid's are four times as large.
CELL_DEGREES = 0.008
GRIDS = 8
# The last grid is one cell for the whole world. Segments longer than this use it: there a
# great circle leaves the box around its ends too far.
WORLD, LONG_M = GRIDS, 100_000.0


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """A position as a point of the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _dot(a: str, b: str) -> Column:
    return F.col(f"{a}x") * F.col(f"{b}x") + F.col(f"{a}y") * F.col(f"{b}y") + F.col(f"{a}z") * F.col(f"{b}z")


def _cross(a: str, b: str) -> list[Column]:
    def part(i: str, j: str) -> Column:
        return F.col(a + i) * F.col(b + j) - F.col(a + j) * F.col(b + i)

    return [part("y", "z"), part("z", "x"), part("x", "y")]


def _with_vector(df: DataFrame, name: str, parts) -> DataFrame:
    return df.withColumns({f"{name}{axis}": part for axis, part in zip("xyz", parts)})


def line_segments(windows: DataFrame) -> DataFrame:
    """The segments of every track's line: track keys and both ends (lat, lon, next_lat, next_lon).

    Points follow each other by time, then longitude and latitude, within one activity_id (NULL
    being one). The last point of a recording is a segment without length, so a single point counts.
    """
    points = windows.where("point is not null").select(*TRACK_KEYS, "activity_id", "time", F.col("point.lat").alias("lat"), F.col("point.lon").alias("lon"))
    paired = with_next(points.distinct(), [*TRACK_KEYS, "activity_id"], "time", ["lat", "lon"], then_by=["lon", "lat"])
    return paired.select(*TRACK_KEYS, "lat", "lon", F.coalesce("next_lat", "lat").alias("next_lat"), F.coalesce("next_lon", "lon").alias("next_lon"))


def _grid_cells(segments: DataFrame, near_m: float) -> DataFrame:
    """Segments repeated for every cell (grid, row, column) that may hold a vertex near them."""
    degree_m = math.radians(EARTH_RADIUS_M)
    length = F.sqrt(F.pow(F.col("next_lat") - F.col("lat"), 2) + F.pow((F.col("next_lon") - F.col("lon")) * F.cos(F.radians("lat")), 2)) * degree_m
    measured = segments.withColumn("length", length)
    # A great circle bulges from the box around its ends by at most length**2 / 4R below 60 degrees of latitude.
    margin = (F.lit(near_m * 1.1) + F.col("length") * F.col("length") / (4 * EARTH_RADIUS_M)) / degree_m
    lat_margin, lon_margin = margin, margin / F.cos(F.radians(F.greatest(F.abs("lat"), F.abs("next_lat")) + 0.5))
    boxed = measured.withColumns({
        "south": F.least("lat", "next_lat") - lat_margin, "north": F.greatest("lat", "next_lat") + lat_margin,
        "west": F.least("lon", "next_lon") - lon_margin, "east": F.greatest("lon", "next_lon") + lon_margin,
    })
    extent = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"))
    fitting = F.greatest(F.lit(0), F.ceil(F.log(extent / CELL_DEGREES) / math.log(4))).cast("int")
    ordinary = (F.col("length") <= LONG_M) & (F.abs("lat") < 60) & (F.abs("next_lat") < 60) & (F.col("west") > -180) & (F.col("east") < 180) & (fitting < WORLD)
    placed = boxed.withColumn("grid", F.when(ordinary, fitting).otherwise(WORLD))
    size = F.lit(CELL_DEGREES) * F.pow(F.lit(4.0), F.col("grid"))

    def cells(low: str, high: str) -> Column:
        return F.when(F.col("grid") == WORLD, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    spread = placed.withColumn("cell_row", F.explode(cells("south", "north"))).withColumn("cell_column", F.explode(cells("west", "east")))
    return spread.drop("length", "south", "north", "west", "east")


def _vertex_cells(route_lines: DataFrame) -> DataFrame:
    """Distinct route positions with how many vertices lie there, once for every grid."""
    valid = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.abs("latitude") <= 90)
    vertices = route_lines.where(valid).groupBy("stage_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("vertices"))
    size = F.lit(CELL_DEGREES) * F.pow(F.lit(4.0), F.col("grid"))
    placed = vertices.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(WORLD))))
    cell = {f"cell_{name}": F.when(F.col("grid") == WORLD, 0).otherwise(F.floor(F.col(c) / size)).cast("long") for name, c in (("row", "latitude"), ("column", "longitude"))}
    return _with_vector(placed.withColumns(cell), "v", _unit(F.col("latitude"), F.col("longitude")))


def covered_vertices(windows: DataFrame, route_lines: DataFrame, near_m: float = NEAR_M) -> DataFrame:
    """Per track: how many vertices of its route lie within ``near_m`` of the rider's line (rider_slug, stage_id, covered)."""
    segments = _grid_cells(line_segments(windows), near_m)
    segments = _with_vector(_with_vector(segments, "a", _unit(F.col("lat"), F.col("lon"))), "b", _unit(F.col("next_lat"), F.col("next_lon")))
    segments = _with_vector(segments, "n", _cross("a", "b"))  # normal of the great circle through both ends
    segments = _with_vector(_with_vector(segments, "f", _cross("n", "a")), "t", _cross("b", "n"))  # point along it, from either end
    carried = [f"{v}{axis}" for v in "abnft" for axis in "xyz"]
    cells = ["stage_id", "grid", "cell_row", "cell_column"]
    met = join_small(segments.select("rider_slug", *cells, *carried), _vertex_cells(route_lines), cells, spread="ax")
    reach = near_m / EARTH_RADIUS_M
    beside = (_dot("f", "v") >= 0) & (_dot("t", "v") >= 0) & (F.abs(_dot("n", "v")) <= math.sin(reach) * F.sqrt(_dot("n", "n"))) & (_dot("n", "n") > 0)

    def at_end(end: str) -> Column:
        return sum(F.pow(F.col(f"{end}{axis}") - F.col(f"v{axis}"), 2) for axis in "xyz") <= (2 * math.sin(reach / 2)) ** 2

    near = met.where(beside | at_end("a") | at_end("b"))
    once = near.groupBy(*TRACK_KEYS, "latitude", "longitude").agg(F.first("vertices").alias("vertices"))
    return once.groupBy(*TRACK_KEYS).agg(F.sum("vertices").alias("covered"))


def validate_results(windows: DataFrame, gates: DataFrame, route_lines: DataFrame, gate_rows: int | None = None, near_m: float = NEAR_M) -> DataFrame:
    """One row per track with a timed window: whether the rider rode the whole route.

    ``recordings`` counts the window's recordings with an id. ``covered_share`` is the share of
    the route's vertices near the rider's line (0 without one, NULL for a route without
    positions). ``complete`` asks that both gates were passed within ``near_m`` and 95 % of the
    vertices are covered. Repeated samples make no difference.
    """
    tracks = windows.groupBy(*TRACK_KEYS).agg(F.count_distinct("activity_id").alias("recordings"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.abs("latitude") <= 90)
    totals = route_lines.groupBy("stage_id").agg(F.count_if(located).alias("vertices"))
    distances = gates.select(*TRACK_KEYS, "start_distance", "end_distance")
    joined = join_small(tracks, distances, TRACK_KEYS, "left", rows_at_most=gate_rows).join(covered_vertices(windows, route_lines, near_m), TRACK_KEYS, "left")
    share = F.when(F.col("vertices") > 0, F.coalesce("covered", F.lit(0)) / F.col("vertices"))
    complete = (F.col("start_distance") <= near_m) & (F.col("end_distance") <= near_m) & (F.col("covered_share") >= COMPLETE_SHARE)
    return (
        join_small(joined, totals, ["stage_id"], "left")
        .withColumn("covered_share", share)
        .select(*TRACK_KEYS, "start_distance", "end_distance", "recordings", "covered_share", F.coalesce(complete, F.lit(False)).alias("complete"))
    )
