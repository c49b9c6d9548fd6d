"""Latest-landing selection: per key, the row of the newest landing.

One aggregation with ``max_by`` over a struct of the ordering columns.  It
aggregates partially before the shuffle, so restated landings of a key are
collapsed on the map side, and exact copies of a landing (same ordering,
same values) collapse to one row without a separate de-duplication pass.
Grouping keys may be NULL; NULL keys match each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_ORDER = ("landed_at", "landing_id")


def latest_by(df: DataFrame, keys: Sequence[str],
              order: Sequence[str | Column] = LANDING_ORDER,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` is greatest.

    ``columns`` limits the carried columns (default: all others).  Ties on the
    ordering only happen between copies of one landing, which hold equal
    values, so the choice among them does not matter.
    """
    carried = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.struct(*carried)
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, ordering).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried]))


def earliest_by(df: DataFrame, keys: Sequence[str],
                order: Sequence[str | Column] = LANDING_ORDER,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` is least."""
    carried = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.struct(*carried)
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, ordering).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried]))
