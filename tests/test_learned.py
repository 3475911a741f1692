"""Learned models scored on held-out data, and their output shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackline.jobs import learned
from trackline.models import heartrate
from trackline.sources.tables import read_table


def test_heartrate_model_beats_stage_means_on_held_out_recordings(spark, sf01):
    score = heartrate.evaluate(read_table(spark, sf01, "race"))
    assert score.held_out_rows > 0
    assert score.model_mae <= 12.0
    assert score.model_mae < score.stage_mean_mae


def test_imputation_fills_every_missing_reading_in_range(spark, sf001):
    race = read_table(spark, sf001, "race")
    out = learned.heartrate_imputation(spark, sf001)
    assert out.count() == heartrate.missing_heartrate(race).count()
    bad = out.where((F.col("predicted_heartrate") < 40) | (F.col("predicted_heartrate") > 220) | F.col("predicted_heartrate").isNull())
    assert bad.count() == 0


def test_finish_time_prediction_beats_the_mean_duration(spark, sf01):
    rows = learned.finish_time_prediction(spark, sf01).collect()
    assert rows and all(r.predicted_duration is not None for r in rows)
    mean = sum(r.duration for r in rows) / len(rows)
    model_err = sum(abs(r.predicted_duration - r.duration) for r in rows) / len(rows)
    baseline_err = sum(abs(mean - r.duration) for r in rows) / len(rows)
    assert model_err < baseline_err
