"""Numeric helpers with explicit NULL and NaN rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN readings become NULL, so aggregates skip them instead of turning NaN."""
    col = _c(c)
    return F.when(~F.isnan(col), col)


def safe_divide(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    a, b = _c(a), _c(b)
    return F.when(b != 0, a / b)


def round_half_away(c) -> Column:
    """Round to an integer, halves away from zero (2.5 -> 3, -2.5 -> -3), as a bigint."""
    return F.round(_c(c), 0).cast("long")


def elapsed_seconds(t, start) -> Column:
    """Whole seconds elapsed since ``start``, rounded half away from zero."""
    return round_half_away(_c(t) - _c(start))
