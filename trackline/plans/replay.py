"""Riders of a stage on one race clock: positions at fixed steps after each rider's start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.operators.sequence import with_next
from trackline.plans.tracks import TRACK_KEYS

STEP_S = 10


def race_replay(windows: DataFrame, step: int = STEP_S) -> DataFrame:
    """Position of every track each ``step`` seconds from its start gate to its finish gate.

    Every sample carries the clock ticks up to the next sample, however far that is, so ticks
    need no search for their neighbours. Of several samples at one time the one with the
    smallest (longitude, latitude) counts. A tick between two samples is interpolated linearly;
    ``gap_seconds`` is the time between them, 0 where a sample has exactly that time.
    """
    at = F.struct(F.col("point.lon").alias("lon"), F.col("point.lat").alias("lat"))
    points = windows.where("point is not null").groupBy(*TRACK_KEYS, "time").agg(F.min(at).alias("at"), F.first("start_time").alias("start_time"))
    paired = with_next(points.select(*TRACK_KEYS, "time", "start_time", "at.lon", "at.lat"), TRACK_KEYS, "time", ["time", "lon", "lat"])
    elapsed, until = F.col("time") - F.col("start_time"), F.col("next_time") - F.col("start_time")
    # Ticks in [time, next_time); the last sample has only the tick at its own time.
    first = F.ceil(elapsed / step)
    last = F.when(F.col("next_time").isNull(), F.floor(elapsed / step)).otherwise(F.ceil(until / step) - 1)
    ticks = paired.where(first <= last).withColumn("tick", F.explode(F.sequence(first, last))).withColumn("race_time", F.col("tick") * step)
    exact = F.col("race_time") == elapsed
    part = (F.col("start_time") + F.col("race_time") - F.col("time")) / (F.col("next_time") - F.col("time"))

    def position(c: str):
        return F.when(exact, F.col(c)).otherwise(F.col(c) + (F.col(f"next_{c}") - F.col(c)) * part)

    gap = F.when(exact, 0.0).otherwise(F.col("next_time") - F.col("time"))
    return ticks.select("stage_id", "rider_slug", "race_time", position("lat").alias("latitude"), position("lon").alias("longitude"), gap.alias("gap_seconds"))
