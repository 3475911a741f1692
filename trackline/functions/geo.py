"""Spherical geometry as Column expressions: points, haversine distances, line lengths.

A point is ``struct<lon:double,lat:double>`` (longitude first) and a line is an array of
points. Distances are metres on a sphere whose radius is a parameter (default 6,371,000 m).
Everything here is a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geo_point(lon, lat) -> Column:
    """Point (lon, lat); NULL when either coordinate is NULL or |latitude| > 90."""
    lon, lat = _c(lon), _c(lat)
    valid = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) <= 90)
    return F.when(valid, F.struct(lon.alias("lon"), lat.alias("lat")))


def _sin_sq_half(delta_rad: Column) -> Column:
    s = F.sin(delta_rad / 2)
    return s * s


def haversine_a(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), capped at 1."""
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    a = _sin_sq_half(F.radians(lat2 - lat1)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * _sin_sq_half(
        F.radians(lon2 - lon1)
    )
    # when() rather than least(): least() would turn a NULL into 1.
    return F.when(a > 1, F.lit(1.0)).otherwise(a)


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (lat, lon) positions in degrees."""
    a = haversine_a(lat1, lon1, lat2, lon2)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def with_distance(df, out: str, lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_M):
    """``df`` with column ``out``: the haversine distance between two positions.

    The term ``a`` is projected as its own column first, so each row evaluates the
    trigonometry once instead of once per use of ``a``.
    """
    tmp = f"__a_{out}"
    staged = df.withColumn(tmp, haversine_a(lat1, lon1, lat2, lon2))
    a = F.col(tmp)
    return staged.withColumn(out, F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))).drop(tmp)


def point_distance(p, q, radius: float = EARTH_RADIUS_M) -> Column:
    """Distance in metres between two points; NULL when either is NULL."""
    p, q = _c(p), _c(q)
    return haversine_m(p["lat"], p["lon"], q["lat"], q["lon"], radius)


def line_length(path, radius: float = EARTH_RADIUS_M) -> Column:
    """Sum of segment lengths of a line: NULL for a NULL line, 0 below two points."""
    path = _c(path)
    n = F.size(path)
    segments = F.zip_with(
        F.slice(path, 1, n - 1), F.slice(path, 2, n - 1), lambda a, b: point_distance(a, b, radius)
    )
    total = F.aggregate(segments, F.lit(0.0), lambda acc, d: acc + d)
    return F.when(path.isNull(), F.lit(None).cast("double")).when(n < 2, F.lit(0.0)).otherwise(total)


def line_wkt(path) -> Column:
    """A line as well-known text, 'LINESTRING (lon lat, ...)'; NULL for a NULL line."""
    path = _c(path)
    coords = F.array_join(
        F.transform(path, lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string"))), ", "
    )
    return F.when(path.isNotNull(), F.concat(F.lit("LINESTRING ("), coords, F.lit(")")))


def haversine_terms(lat, lon, start_lat, start_lon, radius: float = EARTH_RADIUS_M) -> dict[str, Column]:
    """Every intermediate term of the haversine formula, measured from a start position.

    Returns R, phi1, phi2, deltaphi, deltalambda, a, c and d (the distance), in that order.
    """
    lat, lon, start_lat, start_lon = _c(lat), _c(lon), _c(start_lat), _c(start_lon)
    phi1 = F.radians(lat)
    phi2 = F.radians(start_lat)
    deltaphi = F.radians(start_lat - lat)
    deltalambda = F.radians(start_lon - lon)
    a_raw = _sin_sq_half(deltaphi) + F.cos(phi1) * F.cos(phi2) * _sin_sq_half(deltalambda)
    a = F.when(a_raw > 1, F.lit(1.0)).otherwise(a_raw)
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return {
        "R": F.lit(float(radius)),
        "phi1": phi1,
        "phi2": phi2,
        "deltaphi": deltaphi,
        "deltalambda": deltalambda,
        "a": a,
        "c": c,
        "d": F.lit(float(radius)) * c,
    }


def max_distance_m(radius: float = EARTH_RADIUS_M) -> float:
    """Half the circumference: no two points are farther apart."""
    return math.pi * radius
