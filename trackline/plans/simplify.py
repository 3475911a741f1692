"""Route line simplification within a distance tolerance (Douglas-Peucker), for routes of any length.

The line between two kept vertices is split at the vertex farthest from it, until every vertex
lies within the tolerance. Parts with many vertices are split by an aggregate over all of them,
one level at a time; as soon as a part is short, one task finishes it. Where a part changes
hands affects only the time taken, never which vertices are kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.geo import EARTH_RADIUS_M
from trackline.operators.joins import join_small, store
from trackline.operators.ranking import position_in_group

# Parts with at most this many vertices between their ends are finished in one task.
TASK_VERTICES = 4096
KEPT_SCHEMA = "stage_id string, index long, latitude double, longitude double"


def _distances(lat: np.ndarray, lon: np.ndarray, a: int, b: int, radius: float) -> np.ndarray:
    """Metres from the vertices between ``a`` and ``b`` to the segment a-b, on a plane around its middle."""
    scale = np.cos((lat[a] + lat[b]) / 2)
    px, py = (lon[a + 1 : b] - lon[a]) * scale, lat[a + 1 : b] - lat[a]
    dx, dy = (lon[b] - lon[a]) * scale, lat[b] - lat[a]
    length = dx * dx + dy * dy
    along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length else 0.0
    return radius * np.hypot(px - along * dx, py - along * dy)


def _segment_distance(radius: float) -> Column:
    """The same distance for a vertex ``v`` and the segment between ``a`` and ``b``."""
    lat, lon = ({p: F.radians(f"{p}.{c}") for p in "vab"} for c in ("latitude", "longitude"))
    scale = F.cos((lat["a"] + lat["b"]) / 2)
    px, py = (lon["v"] - lon["a"]) * scale, lat["v"] - lat["a"]
    dx, dy = (lon["b"] - lon["a"]) * scale, lat["b"] - lat["a"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length))).otherwise(0.0)
    return F.lit(radius) * F.hypot(px - along * dx, py - along * dy)


def _kept_between(lat: np.ndarray, lon: np.ndarray, tolerance: float, radius: float) -> np.ndarray:
    """True for the vertices to keep between the first and the last."""
    keep = np.zeros(len(lat), dtype=bool)
    parts = [(0, len(lat) - 1)]
    while parts:
        a, b = parts.pop()
        if b <= a + 1:
            continue
        distance = _distances(lat, lon, a, b, radius)
        farthest = int(np.argmax(distance))
        if distance[farthest] > tolerance:
            middle = a + 1 + farthest
            keep[middle] = True
            parts += [(a, middle), (middle, b)]
    return keep


def _finisher(tolerance_m: float, radius: float):
    def finish(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pos")
        first = part.iloc[0]
        lat, lon = (np.radians(np.concatenate(([first[f"a_{c}"]], part[c], [first[f"b_{c}"]]))) for c in ("latitude", "longitude"))
        return part[_kept_between(lat, lon, tolerance_m, radius)[1:-1]][["stage_id", "index", "latitude", "longitude"]]

    return finish


def simplify_routes(
    points: DataFrame, tolerance_m: float = 10.0, task_vertices: int = TASK_VERTICES, radius: float = EARTH_RADIUS_M
) -> DataFrame:
    """Kept vertices of every route: (stage_id, index, latitude, longitude).

    The first and last vertex of a route stay; every other vertex lies within ``tolerance_m``
    of the kept line. Vertices without a point are left out.
    """
    valid = points.where(F.col("point").isNotNull() & F.col("stage_id").isNotNull()).select("stage_id", "index", "latitude", "longitude")
    ranked = position_in_group(valid, ["stage_id"], "index", "pos")
    vertices = store(ranked.select("stage_id", F.struct("pos", "index", "latitude", "longitude").alias("v")), "route-vertices").frame
    ends = store(vertices.groupBy("stage_id").agg(F.min("v").alias("a"), F.max("v").alias("b")), "route-ends")
    kept = [ends.frame.select("stage_id", F.explode(F.array_distinct(F.array("a", "b"))).alias("v"))]
    inner = join_small(vertices, ends.frame, ["stage_id"], rows_at_most=ends.rows).where("v.pos > a.pos and v.pos < b.pos")

    is_long = F.col("b.pos") - F.col("a.pos") - 1 > task_vertices
    short = [inner.where(~is_long)]
    while (long := store(inner.where(is_long), "long-parts")).rows:
        # Of equally far vertices the first one splits the part.
        far = F.max(F.struct(_segment_distance(radius).alias("distance"), (-F.col("v.pos")).alias("first"), "v")).alias("far")
        split = long.frame.groupBy("stage_id", "a", "b").agg(far).where(F.col("far.distance") > tolerance_m)
        split = store(split.select("stage_id", F.col("a.pos").alias("start"), F.col("far.v").alias("middle")), "part-splits")
        kept.append(split.frame.select("stage_id", F.col("middle").alias("v")))
        parts = join_small(long.frame.withColumn("start", F.col("a.pos")), split.frame, ["stage_id", "start"], rows_at_most=split.rows)
        before = F.col("v.pos") < F.col("middle.pos")
        inner = parts.where("v.pos != middle.pos").select(
            "stage_id", "v", F.when(before, F.col("a")).otherwise(F.col("middle")).alias("a"), F.when(before, F.col("middle")).otherwise(F.col("b")).alias("b")
        )
        short.append(inner.where(~is_long))

    flat = reduce(DataFrame.unionByName, short).select(
        "stage_id", "v.*", F.col("a.pos").alias("start"),
        *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in "ab" for c in ("latitude", "longitude")),
    )
    finished = flat.groupBy("stage_id", "start").applyInPandas(_finisher(tolerance_m, radius), KEPT_SCHEMA)
    return reduce(DataFrame.unionByName, kept).select("stage_id", "v.index", "v.latitude", "v.longitude").unionByName(finished)
