"""Fill missing heart-rate readings with a gradient-boosted tree model over the other sensors.

Training labels are samples with a heart rate that is present, not NaN and above 0. The
features are the sample's own sensors (grade, speed, cadence, power, moving flag,
altitude, temperature), its time into the recording and the stage. Training and
prediction are Spark ML stages, so both run distributed over the full table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["grade_smooth", "velocity_smooth", "cadence", "watts", "moving", "altitude", "temp", "time", "stage_id"]
# Value standing for a missing reading; trees split it off from real readings.
MISSING = -999.0
# Plausible heart-rate range of predictions, in beats per minute.
LOW_BPM, HIGH_BPM = 40.0, 220.0
# Most labelled samples that the model is fitted on; predictions always cover every row.
FIT_ROWS = 1_000_000


def _known(c: str) -> Column:
    col = F.col(c).cast("double")
    return F.when(col.isNotNull() & ~F.isnan(col), col)


def labelled(race: DataFrame) -> DataFrame:
    """Samples with a usable heart rate (present, not NaN, above 0)."""
    hr = F.col("heartrate")
    return race.where(hr.isNotNull() & ~F.isnan(hr) & (hr > 0))


def missing_heartrate(race: DataFrame) -> DataFrame:
    """Samples to fill: heart rate NULL or NaN, with rider, stage and time present."""
    hr = F.col("heartrate")
    keys = F.col("rider_slug").isNotNull() & F.col("stage_id").isNotNull() & F.col("time").isNotNull()
    return race.where((hr.isNull() | F.isnan(hr)) & keys)


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f"f_{c}": F.coalesce(_known(c), F.lit(MISSING)) for c in FEATURES})


def train(samples: DataFrame, iterations: int = 40, depth: int = 6, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="heartrate", maxIter=iterations, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(with_features(samples))


def predict(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Samples with ``predicted_heartrate`` clipped to the plausible range."""
    scored = model.transform(with_features(samples))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(LOW_BPM)), F.lit(HIGH_BPM))
    return scored.withColumn("predicted_heartrate", clipped).drop("features", "prediction", *[f"f_{c}" for c in FEATURES])


def fitting_rows(known: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` labelled samples at most, picked by a hash of their recording and time."""
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("activity_id", "time"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))


def impute(race: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Predicted heart rate for every sample missing one, from a model trained on about ``fit_rows`` labels at most."""
    model = train(fitting_rows(labelled(race), fit_rows))
    return predict(model, missing_heartrate(race)).select(
        "rider_slug", "stage_id", "activity_id", "time", "predicted_heartrate"
    )


@dataclass
class HoldOutScore:
    model_mae: float
    stage_mean_mae: float
    held_out_rows: int


def held_out(col: str = "activity_id", tenth: int = 0) -> Column:
    """A fixed tenth of recordings, by a hash of their activity id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(10)) == tenth


def evaluate(race: DataFrame) -> HoldOutScore:
    """Mean absolute error on held-out recordings, against predicting each stage's mean."""
    known = labelled(race)
    test_rows = held_out()
    train_set, test_set = known.where(~test_rows), known.where(test_rows)
    model = train(train_set)
    stage_means = train_set.groupBy("stage_id").agg(F.avg("heartrate").alias("stage_mean"))
    scored = predict(model, test_set).join(stage_means, "stage_id", "left")
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_heartrate") - F.col("heartrate"))).alias("model"),
        F.avg(F.abs(F.col("stage_mean") - F.col("heartrate"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return HoldOutScore(float(row["model"]), float(row["baseline"]), int(row["n"]))
