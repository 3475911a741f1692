"""Laws: symmetric distances, lines no shorter than their chord, results independent of input
partitioning, and a drift log that turns the stored version into the current one."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import same
from trackline.functions.geo import haversine_m, line_length, point_distance
from trackline.jobs import models
from trackline.sources.tables import read_table

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(lat, lon), min_size=2, max_size=12))
def test_distances_are_symmetric_and_lines_no_shorter_than_their_chord(spark, points):
    line = [{"lon": b, "lat": a} for a, b in points]
    df = spark.createDataFrame([(line,)], "l array<struct<lon:double,lat:double>>")
    first, last = F.col("l")[0], F.element_at("l", -1)
    row = df.select(
        line_length("l").alias("length"),
        point_distance(first, last).alias("ab"),
        point_distance(last, first).alias("ba"),
    ).first()
    assert row.ab == row.ba
    assert row.length >= row.ab - 1e-6
    assert row.ab <= math.pi * 6371000.0 + 1e-6


def test_results_do_not_depend_on_input_partitioning(spark, sf01, tmp_path):
    folder = str(tmp_path / "repartitioned")
    os.makedirs(folder)
    race = read_table(spark, sf01, "race")
    race.repartition(7, "activity_id").write.parquet(os.path.join(folder, "race.parquet"))
    for name in ("stage_routes", "stages_info"):
        read_table(spark, sf01, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    a = sorted((r.asDict(recursive=True) for r in models.stage_results(spark, sf01).collect()), key=lambda r: r["id"])
    b = sorted((r.asDict(recursive=True) for r in models.stage_results(spark, folder).collect()), key=lambda r: r["id"])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert same(x, y), (x, y)


def test_haversine_of_a_point_with_itself_is_zero(spark):
    df = spark.createDataFrame([(45.0, 3.0)], "a double, b double")
    assert df.select(haversine_m("a", "b", "a", "b")).first()[0] == 0.0
