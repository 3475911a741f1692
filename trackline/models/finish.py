"""Predict a track's stage duration from the first part of its timed window.

Features come from the first ``early_s`` seconds after the start gate: distance ridden by
the device odometer, mean speed and grade, mean heart rate, plus the route's length and
total climbing. The naive estimate route length / early mean speed is a feature too.
Predictions are cross-fitted: tracks are split into folds by a hash of the rider, and each
fold is predicted by a model trained on the other folds' measured durations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import join_small, materialize
from trackline.plans.tracks import TRACK_KEYS

EARLY_S = 1800.0
FOLDS = 2
FEATURES = ["route_m", "ascent_m", "early_odometer_m", "early_speed", "early_grade", "early_heartrate", "naive_eta"]


def early_features(windows: DataFrame, results: DataFrame, dims: DataFrame, climbs: DataFrame, early_s: float = EARLY_S) -> DataFrame:
    """One row per result track: its features over the first ``early_s`` seconds and its duration."""
    early = windows.where(F.col("time") <= F.col("start_time") + early_s)
    agg = early.groupBy(*TRACK_KEYS).agg(
        (F.max("distance") - F.min("distance")).alias("early_odometer_m"),
        F.avg("velocity_smooth").alias("early_speed"),
        F.avg("grade_smooth").alias("early_grade"),
        F.avg("heartrate").alias("early_heartrate"),
    )
    lengths = dims.select(F.col("stage").alias("stage_id"), F.col("route_length").alias("route_m")).distinct()
    base = results.select(*TRACK_KEYS, "duration").dropDuplicates(TRACK_KEYS)
    joined = join_small(base.join(agg, TRACK_KEYS, "left"), lengths, ["stage_id"], "left")
    joined = join_small(joined, climbs.select("stage_id", "ascent_m"), ["stage_id"], "left")
    naive = F.when(F.col("early_speed") > 0, F.col("route_m") / F.col("early_speed"))
    return joined.withColumn("naive_eta", naive)


def cross_fitted(features: DataFrame, folds: int = FOLDS, seed: int = 11) -> DataFrame:
    """(rider_slug, stage_id, predicted_duration, duration, fold): out-of-fold predictions."""
    filled = features.withColumns({f"f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in FEATURES})
    filled = filled.withColumn("fold", F.pmod(F.xxhash64("rider_slug"), F.lit(folds)).cast("int"))
    # One row per track, read by every fold: store it once.
    filled = materialize(filled, "finish-features")
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features")
    labelled = {r["fold"]: r["n"] for r in filled.where(F.col("duration").isNotNull()).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    out = None
    for k in range(folds):
        held = filled.where(F.col("fold") == k)
        if sum(n for f, n in labelled.items() if f != k) == 0:
            # No other fold has a measured duration to learn from: no prediction.
            scored = held.select(*TRACK_KEYS, F.lit(None).cast("double").alias("predicted_duration"), "duration", "fold")
        else:
            train_set = filled.where((F.col("fold") != k) & F.col("duration").isNotNull())
            gbt = GBTRegressor(featuresCol="features", labelCol="duration", maxIter=30, maxDepth=3, seed=seed)
            model = Pipeline(stages=[assembler, gbt]).fit(train_set)
            scored = model.transform(held).select(
                *TRACK_KEYS, F.col("prediction").alias("predicted_duration"), "duration", "fold"
            )
        out = scored if out is None else out.unionByName(scored)
    return out
