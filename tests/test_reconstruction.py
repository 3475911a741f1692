"""Route lines rebuilt from recordings, held against the route files and against made-up circuits."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.test_validation import distance, to_segment
from trackline.jobs import models
from trackline.jobs.inputs import RaceInputs
from trackline.plans import reconstruction
from trackline.plans.reconstruction import route_lines

RACE = "rider_slug string, stage_id bigint, activity_id string, time double, latitude double, longitude double"
INFO = "stage bigint, start_latitude double, start_longitude double, end_latitude double, end_longitude double"


def lines_of(rows) -> dict[str, list]:
    lines: dict = {}
    for r in sorted(rows, key=lambda r: (r["stage_id"], r["index"])):
        lines.setdefault(r["stage_id"], []).append(r)
    return lines


def away(vertex, line) -> float:
    """Metres from a vertex to the nearest segment; segments far off are skipped by latitude."""
    near = [(p, q) for p, q in zip(line, line[1:]) if min(abs(p[0] - vertex[0]), abs(q[0] - vertex[0])) < 0.02]
    return min((to_segment(vertex, p, q) for p, q in near), default=math.inf)


def test_lines_follow_the_route_files(spark, sf01):
    lines = lines_of(models.route_reconstruction(spark, sf01).collect())
    routes: dict = {}
    known = RaceInputs(spark, sf01).route_lines.where("latitude is not null and longitude is not null")
    for r in known.collect():
        routes.setdefault(r["stage_id"], []).append(r)
    good = []
    for stage, route in routes.items():
        line = lines.get(stage, [])
        assert [r["index"] for r in line] == list(range(len(line)))
        at = [(r["latitude"], r["longitude"]) for r in line]
        near = sum(away((v["latitude"], v["longitude"]), at) <= 50 for v in route) / len(route)
        length = max(v["kmdone"] for v in route)
        good.append(bool(line) and near >= 0.95 and abs(line[-1]["kmdone"] / length - 1) <= 0.03)
    assert sum(good) >= 0.9 * len(good) and len(good) == 20


def circuit(share: float) -> tuple[float, float]:
    """A made-up course: 10 km north to a circle of 12 km, ridden three times."""
    km = share * 46
    if km < 10:
        return 45 + km / 111.195, 6.0
    angle = (km - 10) / 12 * 2 * math.pi
    radius = 12 / (2 * math.pi) / 111.195
    north = 45 + 10 / 111.195
    return north + radius * math.sin(angle), 6 + radius * (1 - math.cos(angle)) / math.cos(math.radians(north))


@pytest.fixture(scope="module")
def recordings() -> list[tuple]:
    """Made-up riders with position noise: they roll in before the start and some devices report faults."""
    noise = random.Random(5)
    rows = []
    for rider in range(5):
        count = 300 + 40 * rider
        for k in range(-10, count + 1):
            lat, lon = circuit(k / count) if k >= 0 else (45 + k * 0.001, 6.0)
            lat, lon = lat + noise.gauss(0, 5e-5), lon + noise.gauss(0, 5e-5)
            if k in (50, 51):
                lat, lon = (0.0, 0.0) if rider % 2 else (200.0, lon)
            rows.append((f"r{rider}", 1, None if rider == 4 else f"a{rider}", 10.0 * (k + 10), lat, lon))
    rows += [("early", 1, "x", 10.0 * k, 45 + k / 111.195, 6.0) for k in range(8)]  # gives up on the way
    return rows + [(None, None, None, None, None, None), ("r0", 2, "b", 1.0, None, 6.0)]


@pytest.mark.parametrize("gates", ["given", "swapped", "no start"])
def test_laps_are_kept_whatever_the_gates_look_like(spark, recordings, gates):
    start, end = (45.001, 6.001), circuit(1.0)
    end = (end[0] + 0.001, end[1])
    info = {"given": (1, *start, *end), "swapped": (1, *start, *end[::-1]), "no start": (1, None, None, *end)}[gates]
    stages = spark.createDataFrame([info, info, (2, None, None, None, None), (None, *start, *end)], INFO)
    line = lines_of(route_lines(spark.createDataFrame(recordings, RACE), stages).collect())
    assert list(line) == ["01"]
    at = [(r["latitude"], r["longitude"]) for r in line["01"]]
    assert max(away(circuit(k / 200), at) for k in range(3, 198)) < 25
    assert abs(line["01"][-1]["kmdone"] / 46 - 1) < 0.03
    assert abs(sum(distance(p, q) for p, q in zip(at, at[1:])) / 1000 - line["01"][-1]["kmdone"]) < 1e-6


def test_repeated_rows_and_empty_tables(spark, recordings):
    race = spark.createDataFrame(recordings, RACE)
    stages = spark.createDataFrame([(1, 45.0, 6.0, *circuit(1.0))], INFO)
    rounded = ["stage_id", "index", F.round("latitude", 9), F.round("longitude", 9), F.round("kmdone", 6)]
    once = route_lines(race, stages).select(*rounded).collect()
    assert sorted(once) == sorted(route_lines(race.union(race.where("time > 500")), stages).select(*rounded).collect())
    assert route_lines(race.limit(0), stages).count() == route_lines(race, stages.limit(0)).count() == 0


def test_skipping_far_segments_never_changes_a_position_s_place(spark):
    """A winding draft with segments of very different lengths, and positions all around it."""
    ends = spark.range(60).selectExpr(
        "0 k", "id", "45 + sin(id / 5D) / 50 lat", "5 + id * id / 20000D lon", "id * 100D at", "70D + id metres", "78000D east",
        "(2 * id + 1) / 20000D * 78000 dx", "(sin((id + 1) / 5D) - sin(id / 5D)) / 50 * 111194.9 dy",
    ).selectExpr("*", "sqrt(dx * dx + dy * dy) + 1 reach")
    draft = ends.groupBy("k").agg(F.collect_list(F.struct("lat", "lon", "at", "metres", "east", "dx", "dy", "reach")).alias("segments"))
    positions = spark.range(2000).selectExpr("0 k", "45 + (id % 40 - 20) / 700D latitude", "5 + id / 11000D longitude")
    both = positions.join(draft, "k").select(
        reconstruction._nearest_place("segments").alias("found"), F.array_min(F.transform("segments", reconstruction._place)).alias("best")
    )
    assert both.count() == both.where("found = best").count() == 2000
