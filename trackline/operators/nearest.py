"""Nearest-sample aggregates with a repeatable tie-break.

``min_by(time, distance)`` leaves ties to row order. Taking the minimum of the struct
(distance, time) instead picks the nearest sample and, among equally near samples, the
earliest one, on every engine and every partitioning. It is an ordinary aggregate, so Spark
combines it map-side before the shuffle and a huge group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest(distance: Column, time: Column) -> Column:
    """Aggregate struct<d, t> of the nearest sample, ties to the earliest time.

    Samples whose distance or time is NULL never count; the result is NULL without one.
    """
    counted = distance.isNotNull() & time.isNotNull()
    return F.min(F.when(counted, F.struct(distance.alias("d"), time.alias("t"))))
