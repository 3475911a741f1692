"""Exact nearest route vertex for every telemetry sample, without comparing samples with whole routes.

1. Samples fall into small grid cells, sized per stage by how densely its route is drawn. Only
   the distinct cells are matched with the route: each gets the list of vertices that may be
   nearest to some place in it. Lists are narrowed from large cells to small ones, so a cell
   looks at its parent's list instead of the route.
2. Every sample is joined with its cell's list and takes the nearest vertex in it. No pairs of
   samples and vertices are shuffled, sorted or stored.

Nearness in lists is that of directions from the Earth's centre, which needs no trigonometry per
pair; distances in metres are haversine. Ties go to the lowest vertex index throughout, so the
result equals a brute-force scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M, haversine_m
from trackline.operators.joins import join_small, store

# Width of a cell: the middle half of a route's extent, divided by its vertices, times this factor.
CELL_FACTOR = 4.0
# Bounds of that width, in degrees.
CELL_BOUNDS = (0.0001, 0.02)
# Each level has cells 2**LEVEL_BITS times as wide as the level below.
LEVELS, LEVEL_BITS = 4, 3
# Vertices of a route, evenly spaced, that tell the largest cells how far away it is at most.
LANDMARKS = 256
# Listed vertices up to which the lists are shipped whole to every task.
LISTED_MAX = 250_000
# By how much rounding may change ``_away``, with room to spare.
ROUNDING = 4e-15
# Room for rounding at the edges of cells: about a metre, in Earth radii.
EDGE = 1.6e-7
CELL = ["stage_id", "ci", "cj"]


def _direction(lat: Column, lon: Column) -> dict[str, Column]:
    """Unit vector from the Earth's centre to a position in degrees."""
    phi, theta = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}


def _away(v: Column) -> Column:
    """Half the squared straight distance, in Earth radii, from the row's direction to that of ``v``."""
    return F.lit(1.0) - (F.col("x") * v["x"] + F.col("y") * v["y"] + F.col("z") * v["z"])


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` needs it for every list entry."""
    return F.transform(F.array(value), use)[0]


def _reach(vertices: str, width: Column) -> Column:
    """How far ``_away`` a vertex nearest to some place in a cell ``width`` degrees wide around the row's direction may be.

    No place in the cell is farther than r from its middle, so the vertex nearest to a place is
    at most 2 r farther from the middle than the vertex nearest to the middle. Any of the route's
    ``vertices`` bound that distance from above.
    """
    across = F.radians(width) * math.sqrt(2) + EDGE
    return _with(
        F.array_min(F.transform(vertices, _away)),
        lambda least: F.pow(F.sqrt(F.greatest(least, F.lit(0.0)) * 2) + across, F.lit(2.0)) / 2 + ROUNDING,
    )


def _may_be_nearest(width: Column) -> Column:
    """The listed vertices that may be nearest to some place in a cell ``width`` degrees wide around the row's direction."""
    return _with(_reach("vertices", width), lambda most: F.filter("vertices", lambda v: _away(v) <= most))


def _cell_widths(vertices: DataFrame) -> DataFrame:
    """Per stage with a route, the width of its smallest cells in degrees."""
    quarters = {c: F.percentile_approx(c, [0.25, 0.75]) for c in ("latitude", "longitude")}
    middle = F.greatest(*[q[1] - q[0] for q in quarters.values()])
    least, most = (F.lit(b) for b in CELL_BOUNDS)
    return vertices.groupBy("stage_id").agg(F.greatest(least, F.least(most, middle * CELL_FACTOR / F.count(F.lit(1)))).alias("width"))


def _wide_cells(cells: DataFrame, level: int) -> tuple[DataFrame, Column]:
    """The distinct cells of a level that hold ``cells``, with the direction of their middles; and their width."""
    bits = level * LEVEL_BITS
    width = F.col("width") * (1 << bits)
    wide = cells.select("stage_id", "width", *[F.shiftright(c, bits).alias(c) for c in ("ci", "cj")]).distinct()
    return wide.withColumns(_direction((F.col("ci") + 0.5) * width, (F.col("cj") + 0.5) * width)), width


def _largest_lists(cells: DataFrame, vertices: DataFrame) -> DataFrame:
    """The largest cells with their lists. Landmarks bound the reach of each cell first, so only listed vertices are shuffled."""
    vertex = F.struct(*[c.alias(n) for n, c in _direction(F.col("latitude"), F.col("longitude")).items()], "index", "latitude", "longitude", "kmdone")
    listed = vertices.select("stage_id", vertex.alias("v"))
    step = vertices.groupBy("stage_id").agg(F.min("index").alias("first"), F.ceil(F.count(F.lit(1)) / LANDMARKS).alias("step"))
    spaced = join_small(listed, step, ["stage_id"]).where((F.col("v.index") - F.col("first")) % F.col("step") == 0)
    landmarks = spaced.groupBy("stage_id").agg(F.collect_list("v").alias("landmarks"))
    placed, width = _wide_cells(cells, LEVELS - 1)
    reaching = store(placed.join(landmarks, "stage_id").withColumn("reach", _reach("landmarks", width)).drop("landmarks"), "largest-cells")
    met = join_small(listed, reaching.frame, ["stage_id"], rows_at_most=reaching.rows).where(_away(F.col("v")) <= F.col("reach"))
    return met.groupBy(*CELL).agg(F.collect_list("v").alias("vertices"))


def _listed_vertices(cells: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every cell of ``cells`` (stage_id, ci, cj, width) with ``vertices``, those that may be nearest to a place in it."""
    lists = _largest_lists(cells, vertices)
    for level in reversed(range(LEVELS - 1)):
        placed, width = _wide_cells(cells, level)
        placed = placed.withColumns({f"parent_{c}": F.shiftright(c, LEVEL_BITS) for c in ("ci", "cj")})
        parents = lists.select("stage_id", F.col("ci").alias("parent_ci"), F.col("cj").alias("parent_cj"), "vertices")
        lists = placed.join(parents, ["stage_id", "parent_ci", "parent_cj"]).select(*CELL, _may_be_nearest(width).alias("vertices"))
    return lists


def _nearest(radius: float) -> Column:
    """The listed vertex nearest to the row's position as struct<d, index, kmdone>, ties going to the lowest index."""

    def measured(v: Column) -> Column:
        d = haversine_m(F.col("latitude"), F.col("longitude"), v["latitude"], v["longitude"], radius)
        return F.struct(d.alias("d"), v["index"].alias("index"), v["kmdone"].alias("kmdone"))

    return _with(
        F.array_min(F.transform("vertices", _away)),
        lambda least: F.array_min(F.transform(F.filter("vertices", lambda v: _away(v) <= least + ROUNDING), measured)),
    )


def route_progress(samples: DataFrame, points: DataFrame, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Every sample with a point on a stage with a route, matched to its nearest route vertex."""
    vertices = points.where(F.col("point").isNotNull()).select("stage_id", "index", "latitude", "longitude", "kmdone")
    widths = store(_cell_widths(vertices), "cell-widths")
    located = samples.where(F.col("point").isNotNull() & F.col("stage_id").isNotNull()).select(
        "rider_slug", "stage_id", "activity_id", "time", "latitude", "longitude"
    )
    placed = join_small(located, widths.frame, ["stage_id"], rows_at_most=widths.rows).withColumns(
        {"ci": F.floor(F.col("latitude") / F.col("width")), "cj": F.floor(F.col("longitude") / F.col("width"))}
    )
    cells = store(placed.select(*CELL, "width").distinct(), "sample-cells").frame
    lists = store(_listed_vertices(cells, vertices), "near-vertices").frame
    listed = lists.agg(F.sum(F.size("vertices"))).first()[0] or 0
    met = join_small(placed.drop("width"), lists, CELL, max_rows=LISTED_MAX, rows_at_most=listed)
    matched = met.withColumns(_direction(F.col("latitude"), F.col("longitude"))).withColumn("best", _nearest(radius))
    return matched.select(
        "rider_slug", "stage_id", "activity_id", "time",
        F.col("best.index").alias("vertex_index"), F.col("best.kmdone").alias("kmdone"), F.col("best.d").alias("offset_m"),
    )


def off_route(progress: DataFrame, threshold_m: float = 500.0) -> DataFrame:
    """Matched samples farther than ``threshold_m`` from every vertex of their route."""
    return progress.where(F.col("offset_m") > threshold_m)
