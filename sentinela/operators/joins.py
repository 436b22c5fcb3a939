"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` for a side with at most one row, or a small fixed number,
    per municipality, municipal position, station serving one, or state.

    Municipality keys have six digits, so such a side stays within a few million
    rows, whatever the number of cases."""
    return F.broadcast(df)


def null_safe_keys(left: DataFrame, right: DataFrame, keys) -> Column | None:
    """Join condition on ``keys`` where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
