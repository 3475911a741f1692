"""Geometry: haversine cases, line lengths, simplification tolerance, road groups."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trackline.functions.geo import geo_point, haversine_m, line_length, line_wkt, point_distance
from trackline.jobs import analyses
from trackline.jobs.inputs import RaceInputs
from trackline.plans import matching
from trackline.plans.simplify import simplify_routes

R = 6371000.0


def _distance(spark, lat1, lon1, lat2, lon2):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    return df.select(haversine_m("a", "b", "c", "d")).first()[0]


@pytest.mark.parametrize(
    "p, q, expected",
    [
        ((0.0, 0.0), (0.0, 1.0), 111194.926645),
        ((0.0, 179.5), (0.0, -179.5), 111194.926645),
        ((0.0, 0.0), (90.0, 0.0), 10007543.398),
        ((0.0, 0.0), (0.0, 180.0), 20015086.796),
    ],
)
def test_known_distances(spark, p, q, expected):
    assert _distance(spark, *p, *q) == pytest.approx(expected, rel=1e-9)
    assert _distance(spark, *q, *p) == pytest.approx(expected, rel=1e-9)


def test_null_points_give_null_distance_and_lengths(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    p = geo_point("lon", "lat")
    assert df.select(p.isNull()).first()[0]
    assert df.select(point_distance(p, p)).first()[0] is None
    lines = spark.sql(
        "SELECT CAST(NULL AS array<struct<lon:double,lat:double>>) AS l UNION ALL "
        "SELECT CAST(array() AS array<struct<lon:double,lat:double>>) UNION ALL "
        "SELECT array(named_struct('lon', 1d, 'lat', 2d))"
    )
    got = [r[0] for r in lines.select(line_length("l")).collect()]
    assert sorted(got, key=lambda v: -1 if v is None else v) == [None, 0.0, 0.0]


def test_equator_route_length(spark):
    df = spark.sql(
        "SELECT array(named_struct('lon', 0d, 'lat', 0d), named_struct('lon', 0.01d, 'lat', 0d),"
        " named_struct('lon', 0.02d, 'lat', 0d)) AS l"
    )
    assert df.select(line_length("l")).first()[0] == pytest.approx(R * math.radians(0.02), rel=1e-12)


def _planar_distance(p, a, b):
    lat0 = math.radians((a[0] + b[0]) / 2)
    def xy(v):
        return (R * math.radians(v[1]) * math.cos(lat0), R * math.radians(v[0]))
    (px, py), (ax, ay), (bx, by) = xy(p), xy(a), xy(b)
    dx, dy = bx - ax, by - ay
    seg = dx * dx + dy * dy
    t = 0.0 if seg == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / seg))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def test_simplified_routes_stay_within_tolerance(spark, sf001):
    points = RaceInputs(spark, sf001).points.where(F.col("point").isNotNull())
    kept = analyses.route_simplification(spark, sf001).collect()
    full = points.select("stage_id", "index", "latitude", "longitude").collect()
    by_stage = {}
    for r in full:
        by_stage.setdefault(r.stage_id, []).append(r)
    kept_by_stage = {}
    for r in kept:
        kept_by_stage.setdefault(r.stage_id, []).append(r)
    assert set(by_stage) == set(kept_by_stage)
    for stage, rows in by_stage.items():
        rows.sort(key=lambda r: r["index"])
        line = sorted(kept_by_stage[stage], key=lambda r: r["index"])
        assert line[0]["index"] == rows[0]["index"] and line[-1]["index"] == rows[-1]["index"]
        assert len(line) <= len(rows)
        for r in rows:
            seg = max(i for i, k in enumerate(line) if k["index"] <= r["index"])
            a = line[seg]
            b = line[min(seg + 1, len(line) - 1)]
            d = _planar_distance((r.latitude, r.longitude), (a.latitude, a.longitude), (b.latitude, b.longitude))
            assert d <= 10.0 + 1e-6


def _kept(spark, vertices, task_vertices):
    points = spark.createDataFrame(vertices, "stage_id string, index long, latitude double, longitude double").withColumn(
        "point", geo_point("longitude", "latitude")
    )
    return sorted(tuple(r)[:2] for r in simplify_routes(points, task_vertices=task_vertices).collect())


def test_kept_vertices_do_not_depend_on_the_vertices_per_task(spark):
    winding = [("w", k, 45 + 0.002 * math.sin(k / 9) + 0.0003 * math.sin(k * k), 5 + k * 0.0004) for k in range(400)]
    straight = [("s", k, 0.0, k * 0.001) for k in range(300)]
    single = [("one", 0, 1.0, 1.0)]
    whole = _kept(spark, winding + straight + single, 4096)
    assert [v for v in whole if v[0] != "w"] == [("one", 0), ("s", 0), ("s", 299)]
    assert 20 < len(whole) < 400
    assert _kept(spark, winding + straight + single, 60) == whole


def test_road_groups_partition_riders_of_each_minute(spark, sf001):
    groups = analyses.road_groups(spark, sf001)
    dupes = groups.groupBy("stage_id", "minute", "rider_slug").count().where("count > 1").count()
    assert dupes == 0
    sizes = groups.groupBy("stage_id", "minute", "group_no").agg(F.count("*").alias("n"), F.max("group_riders").alias("m"))
    assert sizes.where("n != m").count() == 0


def test_line_as_well_known_text(spark):
    df = spark.sql("SELECT array(named_struct('lon', 1.5d, 'lat', 2d), named_struct('lon', -3d, 'lat', 4.25d)) AS l")
    assert df.select(line_wkt("l")).first()[0] == "LINESTRING (1.5 2.0, -3.0 4.25)"


def test_route_matching_does_not_compare_samples_with_all_vertices_around_them(spark):
    """A route drawn every metre: samples meet a few vertices each, however many lie within kilometres."""
    vertices = spark.range(20_000).selectExpr("'01' stage_id", "id index", "45 + id * 1e-5 latitude", "5D longitude", "id / 1000 kmdone")
    samples = spark.range(300).selectExpr(
        "'r' rider_slug", "'01' stage_id", "'a' activity_id", "double(id) time", "45.00002 + id * 6e-4 latitude", "5 + id % 3 * 1e-5 longitude"
    )
    points, located = (df.withColumn("point", geo_point("longitude", "latitude")) for df in (vertices, samples))
    matched = matching.route_progress(located, points)
    assert [r[0] for r in matched.orderBy("time").select("vertex_index").collect()] == [2 + 60 * k for k in range(300)]
    width = matching._cell_widths(vertices).first()["width"]
    cells = samples.selectExpr("stage_id", f"floor(latitude / {width}) ci", f"floor(longitude / {width}) cj", f"{width} width").distinct()
    assert matching._listed_vertices(cells, vertices).agg(F.max(F.size("vertices"))).first()[0] < 100


def test_largest_cells_list_only_the_near_part_of_a_long_route(spark):
    """A route of 200 km in 20,000 vertices: a cell of about 5 km lists a part of it, which holds the nearest vertex."""
    vertices = spark.range(20_000).selectExpr("'01' stage_id", "id index", "45 + id * 1e-4 latitude", "5D longitude", "id / 100 kmdone")
    cells = spark.range(20).selectExpr("'01' stage_id", "floor((45.05 + id / 10) / 1e-4) ci", "floor(5.02 / 1e-4) cj", "1e-4D width")
    lists = matching._largest_lists(cells, vertices).select("ci", F.size("vertices").alias("n"), F.expr("transform(vertices, v -> v.index)").alias("ids")).collect()
    assert len(lists) == 20
    size = 1e-4 * (1 << matching.LEVEL_BITS * (matching.LEVELS - 1))
    for r in lists:
        assert r["n"] < 4000
        assert round(((r["ci"] + 0.5) * size - 45) / 1e-4) in r["ids"]
