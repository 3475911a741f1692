"""Key expressions shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_key(c, width: int = 2) -> Column:
    """Integer to text, left-padded with '0' to ``width`` characters and never truncated.

    ``lpad`` alone truncates longer values (123 would become '12'), so longer text is kept whole.
    """
    text = _c(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def stage_key_from_file(c) -> Column:
    """Stage key from a route file name: '07.csv' becomes '07'."""
    return F.regexp_replace(_c(c), r"\.csv$", "")


def concat_key(*parts, sep: str = "-") -> Column:
    """Surrogate key joining parts with ``sep``; NULL if any part is NULL."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_c(p))
    return F.concat(*cols)


def coalesce_key(*cols) -> Column:
    """The first non-NULL key, such as the tracker id else the official slug."""
    return F.coalesce(*[_c(c) for c in cols])
