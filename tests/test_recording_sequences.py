"""Stops and power windows of recordings that span several time buckets, against plain loops over made-up rows."""

from __future__ import annotations

import math
import random

import pytest

from trackline.plans import analysis

KINDS = (
    "rider_slug string, stage_id long, activity_id string, updated_at string, time double, latitude double, longitude double, altitude double, "
    "temp double, watts double, moving double, velocity_smooth double, grade_smooth double, cadence double, distance double, heartrate double"
)
COLUMNS = [part.split()[0] for part in KINDS.split(", ")]


def _race(spark, samples):
    blank = dict.fromkeys(COLUMNS)
    rows = [tuple((blank | {"rider_slug": "a", "stage_id": 1, "activity_id": "x"} | s)[c] for c in COLUMNS) for s in samples]
    return spark.createDataFrame(rows, KINDS)


def _stops(samples):
    found, run = [], []
    for s in [*sorted(samples, key=lambda s: s["time"]), {"time": math.inf, "moving": 1.0}]:
        if s["moving"] == 0:
            run.append(s)
        elif run:
            if run[-1]["time"] - run[0]["time"] >= 60:
                found.append((run[0]["time"], run[-1]["time"], len(run), run[0]["latitude"]))
            run = []
    return found


@pytest.mark.parametrize("changes", [[], [3590, 3610], [100, 15000], [3600, 7200], [0, 3500, 3550, 3700, 7100, 7300, 7320, 20000]])
def test_stops_across_buckets_equal_a_loop(spark, changes):
    samples, moving = [], 1.0
    for t in range(0, 20000, 10):
        moving = 1.0 - moving if any(t - 10 < c <= t for c in changes) else moving
        # A gap of more than one bucket, so that a stop also spans a bucket without samples.
        if not 8000 < t < 12500:
            samples.append({"time": float(t), "moving": moving, "latitude": t / 1000})
    got = analysis.stop_periods(_race(spark, samples)).select("stop_start", "stop_end", "samples", "latitude").collect()
    assert sorted(map(tuple, got)) == _stops(samples)


def test_stops_of_an_empty_table(spark):
    assert analysis.stop_periods(_race(spark, [])).count() == 0
    assert analysis.power_curve(_race(spark, [])).count() == 0


def test_power_windows_equal_a_loop(spark):
    draw = random.Random(5)
    watts = {float(t): draw.uniform(0, 900) for t in draw.sample(range(5000), 1500)}
    got = {r["window_s"]: r["best_watts"] for r in analysis.power_curve(_race(spark, [{"time": t, "watts": w} for t, w in watts.items()])).collect()}
    for width in analysis.POWER_WINDOWS_S:
        means = []
        for start in watts:
            if start + width <= max(watts):
                inside = [w for t, w in watts.items() if start <= t < start + width]
                means.append(sum(inside) / len(inside))
        assert got[width] == pytest.approx(max(means), rel=1e-9)


def test_an_infinite_reading_counts_only_in_its_own_windows(spark):
    samples = [{"time": float(t), "watts": -math.inf if t == 3 else 100.0} for t in range(40)]
    assert analysis.power_curve(_race(spark, samples), (5,)).first()["best_watts"] == 100.0
