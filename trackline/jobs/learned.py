"""Jobs of the learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackline.jobs.inputs import RaceInputs
from trackline.jobs.models import stage_results
from trackline.models import finish, heartrate
from trackline.plans.analysis import route_elevation_gain


def heartrate_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted heart rate for every telemetry sample missing one."""
    return heartrate.impute(RaceInputs(spark, tables_dir).raw.race)


def finish_time_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result track: duration predicted from its first half hour, beside the measured one."""
    inputs = RaceInputs(spark, tables_dir)
    inputs.prepare_results()
    cols = ["time", "distance", "velocity_smooth", "grade_smooth", "heartrate"]
    feats = finish.early_features(
        inputs.windows(cols), stage_results(spark, tables_dir), inputs.dims, route_elevation_gain(inputs.points)
    )
    return finish.cross_fitted(feats)
