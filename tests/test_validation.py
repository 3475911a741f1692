"""Result validation against every vertex measured to every segment of a rider's line."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trackline.jobs import models
from trackline.jobs.inputs import RaceInputs
from trackline.plans.validation import covered_vertices

R = 6371000.0


def distance(p, q) -> float:
    a = math.sin(math.radians(q[0] - p[0]) / 2) ** 2 + math.cos(math.radians(p[0])) * math.cos(math.radians(q[0])) * math.sin(math.radians(q[1] - p[1]) / 2) ** 2
    return 2 * R * math.asin(min(1, math.sqrt(a)))


def bearing(p, q) -> float:
    lat1, lat2, turn = math.radians(p[0]), math.radians(q[0]), math.radians(q[1] - p[1])
    return math.atan2(math.sin(turn) * math.cos(lat2), math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(lat2) * math.cos(turn))


def to_segment(v, p, q) -> float:
    """Metres from (lat, lon) ``v`` to the great-circle segment from ``p`` to ``q``."""
    ends = min(distance(v, p), distance(v, q))
    length = distance(p, q)
    if not length:
        return ends
    to_v, turn = distance(p, v) / R, bearing(p, v) - bearing(p, q)
    if math.cos(turn) < 0:
        return ends
    aside = math.asin(math.sin(to_v) * math.sin(turn))
    along = R * math.acos(min(1, math.cos(to_v) / math.cos(aside)))
    return R * abs(aside) if along <= length else ends


def covered(points: list[tuple], vertices: list[tuple]) -> int:
    """``points`` are (activity_id, time, lon, lat)."""
    recordings: dict = {}
    for activity, time, lon, lat in points:
        recordings.setdefault(activity, []).append((time, lon, lat))
    segments = []
    for line in recordings.values():
        line = [(lat, lon) for _, lon, lat in sorted(line)]
        segments += list(zip(line, line[1:])) or [(line[0], line[0])]
    return sum(any(to_segment(v, p, q) <= 200 for p, q in segments) for v in vertices)


@pytest.fixture(scope="module")
def vertices() -> list[tuple]:
    """A made-up route of 60 vertices, one repeated, another without a position."""
    route = [(45 + 0.004 * k, 6 + 0.003 * math.sin(k)) for k in range(60)]
    return route + [route[5], (None, 6.0)]


def test_coverage_matches_all_pairs_on_made_up_lines(spark, vertices):
    """Lines with a long gap, two recordings, a jump to (0, 0), repeated rows and a lone point."""
    route = [v for v in vertices if v[0] is not None]
    tracks = {
        "whole": [("a", float(k), lon + 0.001, lat) for k, (lat, lon) in enumerate(route[:60])],
        "gap": [("a", float(k), lon, lat) for k, (lat, lon) in enumerate(route[:60]) if not 10 < k < 40],
        "two": [(None if k < 30 else "b", float(k), lon, lat) for k, (lat, lon) in enumerate(route[:60]) if k % 9 == 0],
        "fault": [("a", 0.0, route[0][1], route[0][0]), ("a", 1.0, 0.0, 0.0), ("a", 2.0, route[20][1], route[20][0]), ("a", 2.0, route[20][1], route[20][0])],
        "point": [("a", 0.0, route[3][1], route[3][0])],
        "away": [("a", 0.0, 9.0, 48.0), ("a", 9.0, 9.1, 48.0)],
    }
    rows = [(rider, "01", activity, time, (lon, lat)) for rider, points in tracks.items() for activity, time, lon, lat in points]
    windows = spark.createDataFrame(rows, "rider_slug string, stage_id string, activity_id string, time double, point struct<lon: double, lat: double>")
    lines = spark.createDataFrame([("01", *v) for v in vertices], "stage_id string, latitude double, longitude double")
    got = {r["rider_slug"]: r["covered"] for r in covered_vertices(windows, lines).collect()}
    want = {rider: covered(points, route) for rider, points in tracks.items()}
    assert {k: got.get(k, 0) for k in want} == want
    assert want["whole"] == 61 and 0 < want["point"] < 5 and want["away"] == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_validation_matches_all_pairs(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    inputs = RaceInputs(spark, tables_dir)
    located = inputs.route_lines.where("latitude is not null and longitude is not null").select("stage_id", "latitude", "longitude").collect()
    routes: dict = {}
    for stage, lat, lon in located:
        routes.setdefault(stage, []).append((lat, lon))
    windows = inputs.windows(["time", "point", "activity_id"]).select("rider_slug", "stage_id", "activity_id", "time", "point.lon", "point.lat")
    tracks: dict = {}
    for rider, stage, *sample in windows.collect():
        tracks.setdefault((rider, stage), []).append(tuple(sample))
    got = {(r["rider_slug"], r["stage_id"]): r for r in models.result_validation(spark, tables_dir).collect()}
    assert set(got) == set(tracks) and tracks
    for key in sorted(tracks)[::7]:
        points = [p for p in tracks[key] if p[2] is not None]
        share = covered(points, routes[key[1]]) / len(routes[key[1]])
        row = got[key]
        assert abs(row["covered_share"] - share) < 1e-9
        assert row["recordings"] == len({a for a, *_ in tracks[key]} - {None})
        assert row["complete"] == (row["start_distance"] <= 200 and row["end_distance"] <= 200 and share >= 0.95)


def test_repeated_rows_make_no_difference(spark, sf001):
    from trackline.plans.validation import validate_results

    inputs = RaceInputs(spark, sf001)
    windows = inputs.windows(["time", "point", "activity_id"]).where(F.col("stage_id") == "05")
    once = validate_results(windows, inputs.stored_gates.frame, inputs.route_lines)
    twice = validate_results(windows.unionByName(windows), inputs.stored_gates.frame, inputs.route_lines)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
