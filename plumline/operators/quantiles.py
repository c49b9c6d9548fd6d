"""Exact medians of groups of any size.

No group is sorted in one task.  Equal values are counted first, and the
counts are summed over ranges of 65,536 neighbouring whole numbers.  These sums
tell in which ranges the middle lies, and only those ranges are looked into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the median of a whole-number column as a double.

    For an even number of values, the mean of the two middle ones.  NULL
    values do not count; a group of nothing else is left out.  NULL group
    values form their own group.
    """
    keys = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_range", F.shiftright("_value", RANGE_BITS))
    group, in_range = Window.partitionBy(*keys), Window.partitionBy(*keys, "_range")
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_key__range"), "_in",
        F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in").over(group).alias("_all"))
    # Ranks of the two middle values, which are the same for an odd number.
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_in") >= low))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in [*keys, "_range"]]
    upto = F.col("_before") + F.sum("_n").over(
        in_range.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.join(middle, same).withColumn("_upto", upto)
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_upto") >= low, F.col("_value"))).cast("double")
          + F.min(F.when(F.col("_upto") >= high, F.col("_value"))).cast("double")) / 2).alias(name))
