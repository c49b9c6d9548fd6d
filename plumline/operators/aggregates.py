"""Aggregate expressions used by the rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """sum(v * w) / sum(w) over rows where v is a number and w > 0; NULL if none.

    The mask applies to numerator and denominator alike.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    w = F.col(weight) if isinstance(weight, str) else weight
    ok = v.isNotNull() & ~F.isnan(v) & (w > 0)
    return F.try_divide(F.sum(F.when(ok, v * w)), F.sum(F.when(ok, w)).cast("double"))
