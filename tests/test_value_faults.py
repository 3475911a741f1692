"""NaN, infinity and empty keys, which test tables hardly hold; all rows here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.contracts import RAW_SCHEMAS
from trackline.models.heartrate import fitting_rows
from trackline.operators import joins
from trackline.plans.analysis import approx_distinct_riders, power_curve
from trackline.plans.tracks import timed_windows, window_summary
from trackline.sources.lake import replace_named_table

NAN, INF = float("nan"), float("inf")


def test_empty_rider_key_counts_and_null_does_not(spark):
    race = spark.createDataFrame([(1, ""), (1, "a"), (1, "b"), (1, "a"), (1, None)], "stage_id long, rider_slug string")
    assert approx_distinct_riders(race).first()["riders_estimate"] == 3


def test_nan_time_does_not_lengthen_a_recording(spark):
    rows = [{"rider_slug": "r", "stage_id": 1, "activity_id": "a", "time": t, "watts": 100.0} for t in (0.0, 2.0, 4.0, 6.0, NAN)]
    race = spark.createDataFrame([{f.name: r.get(f.name) for f in RAW_SCHEMAS["race"]} for r in rows], RAW_SCHEMAS["race"])
    assert {r["window_s"] for r in power_curve(race, windows_s=(5, 60)).collect()} == {5}


def test_hot_track_is_dealt_out_when_gates_are_not_broadcast(spark, monkeypatch):
    """One track with most samples: the join is on the track and a salt, and nothing changes in the rows."""
    samples = spark.range(4000).select(
        F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("rider_slug"), F.lit("01").alias("stage_id"),
        F.col("id").cast("double").alias("time"), F.struct(F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat")).alias("point"),
        (F.col("id") % 90 + 80).cast("double").alias("heartrate"),
    )
    gates = spark.createDataFrame([("hot", "01", 10.0, 3000.0), ("cold", "01", 0.0, 900.0)], "rider_slug string, stage_id string, start_time double, end_time double")

    def summary():
        return window_summary(timed_windows(samples, gates, ["time", "point", "heartrate"], gate_rows=2)).select("rider_slug", "duration", "avg_heartrate", F.size("line_points"))

    broadcast = sorted(map(tuple, summary().collect()))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    spread = summary()
    assert "__salt" in spread._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, spread.collect())) == broadcast


def test_rebuilt_table_keeps_its_name_in_one_step(spark, tmp_path):
    """The second version is stored with other nullability, as every rebuilt result is."""
    name = "rebuilt_in_one_step"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    replace_named_table(spark.range(3), name, str(tmp_path))
    again = replace_named_table(spark.range(5).withColumn("id", F.when(F.col("id") >= 0, F.col("id"))), name, str(tmp_path))
    assert again.count() == spark.table(name).count() == 5
    spark.sql(f"DROP TABLE {name}")


def test_fitting_rows_are_bounded(spark):
    known = spark.range(20_000).select(F.lit("a").alias("activity_id"), F.col("id").cast("double").alias("time"))
    assert fitting_rows(known).count() == 20_000
    assert 1_500 < fitting_rows(known, 2_000).count() < 2_500
