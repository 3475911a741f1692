"""Staging models: typed, cleaned versions of the raw tables, and the route geometry.

* ``clean_telemetry``  - telemetry with a text stage key, a point, and the coordinate filter.
* ``typed_riders`` / ``typed_stages_info`` / ``route_vertices`` - sheet and route text typed
  by their contracts.
* ``clean_riders``     - the rider key that telemetry uses (tracker id, else official slug).
* ``route_points``     - route vertices with a point.
* ``route_paths``      - one ordered route line per stage of the stage list.
* ``route_lengths`` / ``route_metrics`` - great-circle length of every route.
* ``route_endpoints``  - first and last vertex of every route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.contracts import RACE, RIDERS, STAGES, STAGES_INFO, Contract
from trackline.functions.geo import EARTH_RADIUS_M, geo_point, with_distance
from trackline.functions.keys import coalesce_key, pad_key, stage_key_from_file
from trackline.functions.numeric import nan_to_null
from trackline.functions.text import typed_column
from trackline.operators.joins import join_small
from trackline.operators.ranking import position_in_group
from trackline.operators.sequence import with_next

# The bounds the original staging model applied: latitude within ±180 and longitude within
# ±90. They are swapped (valid points beyond 90° east or west are lost), and kept as the
# default of ``clean_telemetry`` so results stay comparable with that model.
SWAPPED_LATITUDE_BOUNDS = (-180.0, 180.0)
SWAPPED_LONGITUDE_BOUNDS = (-90.0, 90.0)
# The world's bounds, the default everywhere else.
WORLD_LATITUDE_BOUNDS = (-90.0, 90.0)
WORLD_LONGITUDE_BOUNDS = (-180.0, 180.0)

# Telemetry readings whose NaN values are turned into NULL by ``clean_telemetry``.
READING_COLUMNS = (
    "time",
    "altitude",
    "temp",
    "watts",
    "moving",
    "velocity_smooth",
    "grade_smooth",
    "cadence",
    "distance",
    "heartrate",
)


def in_box(lat: Column, lon: Column, lat_bounds, lon_bounds) -> Column:
    """Inclusive bounding-box test; NULL and NaN coordinates fail."""
    return (
        lat.between(float(lat_bounds[0]), float(lat_bounds[1]))
        & lon.between(float(lon_bounds[0]), float(lon_bounds[1]))
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def filter_coordinates(
    race: DataFrame, lat_bounds=WORLD_LATITUDE_BOUNDS, lon_bounds=WORLD_LONGITUDE_BOUNDS
) -> DataFrame:
    """Telemetry rows inside a latitude/longitude box (world bounds by default), unchanged."""
    return race.where(in_box(F.col("latitude"), F.col("longitude"), lat_bounds, lon_bounds))


def clean_telemetry(
    race: DataFrame,
    lat_bounds=SWAPPED_LATITUDE_BOUNDS,
    lon_bounds=SWAPPED_LONGITUDE_BOUNDS,
    key_width: int = 2,
) -> DataFrame:
    """Staged telemetry: stage key as padded text, a point, NaN readings as NULL.

    Rows outside the coordinate bounds (NULL coordinates included) are dropped; the point is
    NULL when |latitude| > 90, which the swapped default bounds let through.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    readings = {c: nan_to_null(c) for c in READING_COLUMNS}
    return race.where(in_box(lat, lon, lat_bounds, lon_bounds)).select(
        "rider_slug",
        pad_key("stage_id", key_width).alias("stage_id"),
        "activity_id",
        "updated_at",
        readings["time"].alias("time"),
        "latitude",
        "longitude",
        geo_point(lon, lat).alias("point"),
        *[readings[c].alias(c) for c in READING_COLUMNS if c != "time"],
    )


def typed_columns(raw: DataFrame, contract: Contract) -> list[Column]:
    """The contract's columns typed from text by name, in contract order."""
    cols = []
    for f in contract.schema.fields:
        rule = contract.text_rules.get(f.name, "text")
        cols.append(typed_column(f.name, rule).cast(f.dataType).alias(f.name))
    return cols


def typed_riders(riders_text: DataFrame) -> DataFrame:
    """The riders sheet typed by its contract; bad values become NULL."""
    return riders_text.select(*typed_columns(riders_text, RIDERS))


def typed_stages_info(stages_info_text: DataFrame) -> DataFrame:
    """The stages_info sheet typed by its contract; bad values become NULL."""
    return stages_info_text.select(*typed_columns(stages_info_text, STAGES_INFO))


def route_lines_typed(route_lines: DataFrame) -> DataFrame:
    """Route lines with the stage key from the file name and typed values, keeping line_no."""
    value_cols = [c for c in typed_columns(route_lines, STAGES)[2:]]
    return route_lines.select(stage_key_from_file("file_name").alias("stage_id"), "line_no", *value_cols)


def route_vertices(route_lines: DataFrame) -> DataFrame:
    """The stages table: typed route vertices with ``index``, the 0-based rank of line_no per file."""
    typed = route_lines_typed(route_lines)
    ranked = position_in_group(typed, ["stage_id"], "line_no", out="index")
    return ranked.select(*STAGES.column_names)


def route_points(stages: DataFrame) -> DataFrame:
    """Route vertices with a point per vertex; nothing filtered."""
    cols = STAGES.column_names
    at = cols.index("longitude") + 1
    return stages.select(*cols[:at], geo_point("longitude", "latitude").alias("point"), *cols[at:])


def clean_riders(riders: DataFrame) -> DataFrame:
    """Riders keyed like telemetry: ``slug`` is the tracker id where there is one, else the slug."""
    return riders.select(
        coalesce_key("strava", "slug").alias("slug"),
        "name",
        "bib",
        "team",
        "country",
        "strava",
        "height",
        "weight",
        "birthday",
    )


def route_paths(
    stages_info: DataFrame,
    points: DataFrame,
    key_width: int = 2,
    order_col: str = "index",
) -> DataFrame:
    """One row per stages_info row: padded stage, date, labels and the ordered route line.

    The line holds the stage's non-NULL vertex points ordered by ``order_col`` (index, or
    line_no which orders alike; repeats kept). It is NULL when the stage has no vertices and
    empty when none of them has a point.
    Lines can be long, so they are joined by a shuffle on the stage, never broadcast.
    """
    paths = points.groupBy("stage_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("point").isNotNull(), F.struct(order_col, "point")))).alias("v")
    )
    paths = paths.select(F.col("stage_id").alias("stage"), F.transform("v", lambda x: x["point"]).alias("path"))
    info = stages_info.select(
        pad_key("stage", key_width).alias("stage"), "date", "start_label", "end_label"
    )
    return info.join(paths.hint("shuffle_hash"), "stage", "left").select(
        "stage", "date", "start_label", "end_label", "path"
    )


def route_lengths(points: DataFrame, order_col: str = "index", radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Great-circle length of every route with at least one vertex: (stage_id, distance).

    ``points`` needs stage_id, ``order_col`` (index, or line_no which orders alike) and
    latitude/longitude. Each valid point is paired with the next valid point of its route
    (``with_next``, bucketed, so a long route is spread over many tasks). A route with fewer
    than two points has length 0; repeated vertices add 0.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90)
    located = points.where(valid).select("stage_id", order_col, "latitude", "longitude")
    paired = with_next(located, ["stage_id"], order_col, ["latitude", "longitude"])
    measured = with_distance(paired, "d", "latitude", "longitude", "next_latitude", "next_longitude", radius)
    seg_total = measured.groupBy("stage_id").agg(F.sum("d").alias("seg_total"))
    stages = points.select("stage_id").distinct()
    return stages.join(seg_total, "stage_id", "left").select(
        "stage_id", F.coalesce("seg_total", F.lit(0.0)).alias("distance")
    )


def route_metrics(paths: DataFrame, lengths: DataFrame, rows_at_most: int | None = None) -> DataFrame:
    """Route lines with their length in metres (NULL when the stage has no route)."""
    lengths = lengths.select(F.col("stage_id").alias("stage"), "distance")
    return join_small(paths, lengths, ["stage"], "left", rows_at_most=rows_at_most).select(
        "stage", "date", "start_label", "end_label", "path", F.when(F.col("path").isNotNull(), F.col("distance")).alias("distance")
    )


def stage_dimensions(
    stages_info: DataFrame, lengths: DataFrame, length_rows: int | None = None, key_width: int = 2
) -> DataFrame:
    """(stage, date, route_length) per distinct stage and date of the stage list, without lines."""
    info = stages_info.select(pad_key("stage", key_width).alias("stage"), "date").where(
        F.col("stage").isNotNull()
    ).distinct()
    lengths = lengths.select(F.col("stage_id").alias("stage"), F.col("distance").alias("route_length"))
    return join_small(info, lengths, ["stage"], "left", rows_at_most=length_rows)


def route_endpoints(route_lines_or_points: DataFrame, order_col: str = "index") -> DataFrame:
    """First and last vertex point of every route: (stage_id, start_point, end_point).

    The start is the vertex with the lowest ``order_col`` (index 0), the end the one with the
    highest, even when its point is NULL. Plain min_by / max_by aggregates, combined map-side.
    """
    o = F.col(order_col)
    agg = route_lines_or_points.groupBy("stage_id").agg(
        F.min_by("longitude", o).alias("s_lon"),
        F.min_by("latitude", o).alias("s_lat"),
        F.max_by("longitude", o).alias("e_lon"),
        F.max_by("latitude", o).alias("e_lat"),
    )
    return agg.select(
        "stage_id",
        geo_point("s_lon", "s_lat").alias("start_point"),
        geo_point("e_lon", "e_lat").alias("end_point"),
    )


def telemetry_typed(race: DataFrame) -> DataFrame:
    """Telemetry conformed to the race contract: contract columns, types, NaN readings as NULL."""
    cols = []
    for f in RACE.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.typeName() == "double":
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return race.select(*cols)
