"""Two-sided leaderboards: dense ranks from the top and from the bottom.

Wide metric rows are unpivoted to (metric_name, metric_value), NULL and NaN
values are dropped, and each board (group, metric) is ranked both ways.
Values that agree after rounding to 10 decimal places tie, so summation
order cannot split a tie.

A board of up to ``WHOLE_BOARD`` entities is gathered into one row: its wide
rows move once, and its ranks are looked up in the ends of the sorted distinct
values.  No larger board is ever sorted whole in one task, because one account
may own a large share of all rows:

1. rows are reduced to the board's distinct values (aggregated on the map
   side, so a value shared by many rows crosses the shuffle once per task);
2. the ``keep`` smallest and largest distinct values are found first within
   hash buckets of the value, then over the at most ``2 * keep * buckets``
   survivors of each board.  A value among the board's ``keep`` smallest is
   among the ``keep`` smallest of its bucket, so this is exact;
3. the board's count of distinct values turns an exact rank from one end
   into the rank from the other end;
4. rows are joined back to their value's ranks on (board, value).

The board input is dealt out once by entity, after the rollup behind it.  Every
step reads that one shuffle, so the rollup is computed once and nothing is
written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_PLACES = 10
VALUE_BUCKETS = 64
# Entities of a board that are gathered into one row; a task may hold many such rows at a time.
WHOLE_BOARD = 10_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    carried: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; adds ``carried`` from ``right``."""
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return lhs.join(rhs, cond, how).select("_l.*", *[F.col(f"_r.{c}") for c in carried])


def two_sided_ranks(df: DataFrame, group_cols: Sequence[str], entity_cols: Sequence[str],
                    metrics: Sequence[str], keep: int = 10,
                    metric_names: dict[str, str] | None = None,
                    buckets: int = VALUE_BUCKETS, whole_board: int = WHOLE_BOARD) -> DataFrame:
    """Rank entities within each group on every metric, both ways.

    Returns ``group_cols + entity_cols + metric_name, metric_value (double),
    rank_asc, rank_desc`` for rows with either rank at most ``keep``; ties can
    make a board longer than ``2 * keep``.  ``metric_names`` renames metrics in
    the output (e.g. a column ``click_to_open_rate`` reported as ``cto_rate``).
    NULL group values form their own group.
    """
    names = metric_names or {}
    ids = [*group_cols, *entity_cols]
    shown = [names.get(m, m) for m in metrics]
    wide = df.select(*ids, *[F.col(m).cast("double").alias(n)
                             for m, n in zip(metrics, shown)]).repartition(*ids)
    # Counting entities with a value reads every column, so that this reads the same shuffle too.
    large = F.broadcast(wide.groupBy(*group_cols).agg(F.count(F.coalesce(*shown)).alias("_entities"))
                        .where(F.col("_entities") > whole_board))
    small = _null_safe_join(wide, large, group_cols, how="left_anti")
    rest = _null_safe_join(wide, large, group_cols, how="left_semi")
    return _rank_whole_boards(small, group_cols, entity_cols, shown, keep).unionByName(
        _rank_large_boards(rest, group_cols, entity_cols, shown, keep, buckets))


def _tie(value: Column) -> Column:
    """What a value is ranked by; NULL if it is not ranked."""
    return F.when(~F.isnan(value), F.round(value, TIE_PLACES))


def _rank_whole_boards(wide: DataFrame, group_cols: Sequence[str], entity_cols: Sequence[str],
                       metrics: Sequence[str], keep: int) -> DataFrame:
    """Ranks of boards that fit a task: one row per board, holding its entities."""
    boards = wide.groupBy(*group_cols).agg(
        F.collect_list(F.when(F.coalesce(*metrics).isNotNull(), F.struct(*entity_cols, *metrics)))
        .alias("_entities"))
    places = range(len(metrics))
    values = boards.select(*group_cols, "_entities", *[
        F.sort_array(F.array_distinct(F.array_compact(F.transform(f"_entities.{m}", _tie)))).alias(f"_values_{i}")
        for i, m in enumerate(metrics)])
    ends = values.select(*group_cols, "_entities", *[F.struct(
        F.size(f"_values_{i}").alias("n"), F.slice(f"_values_{i}", 1, keep).alias("low"),
        F.slice(F.reverse(f"_values_{i}"), 1, keep).alias("high")).alias(f"_ends_{i}") for i in places])
    entities = ends.select(*group_cols, *[f"_ends_{i}" for i in places], F.explode("_entities").alias("_e"))
    ranked = entities.select(*group_cols, *[F.col(f"_e.{c}").alias(c) for c in entity_cols], F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(f"_e.{m}").alias("metric_value"),
                 F.array_position(F.col(f"_ends_{i}.low"), _tie(F.col(f"_e.{m}"))).alias("_up"),
                 F.array_position(F.col(f"_ends_{i}.high"), _tie(F.col(f"_e.{m}"))).alias("_down"),
                 F.col(f"_ends_{i}.n").alias("_n")) for i, m in enumerate(metrics)])))
    up, down, n = F.col("_up"), F.col("_down"), F.col("_n")
    return ranked.where((up > 0) | (down > 0)).select(
        *group_cols, *entity_cols, "metric_name", "metric_value",
        F.when(up > 0, up).otherwise(n - down + 1).cast("int").alias("rank_asc"),
        F.when(down > 0, down).otherwise(n - up + 1).cast("int").alias("rank_desc"))


def _rank_large_boards(wide: DataFrame, group_cols: Sequence[str], entity_cols: Sequence[str],
                       metrics: Sequence[str], keep: int, buckets: int) -> DataFrame:
    """Ranks of boards of any size, found by hash buckets of the values."""
    ids = [*group_cols, *entity_cols]
    long = wide.unpivot(ids, list(metrics), "metric_name", "metric_value")
    long = (long.where(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
            .withColumn("_tie", F.round(F.col("metric_value"), TIE_PLACES)))
    board = [*group_cols, "metric_name"]

    values = long.select(*board, "_tie").distinct()
    distinct_count = values.groupBy(*board).agg(F.count(F.lit(1)).alias("_n"))

    def ends(frame: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part)
        return (frame.withColumn("_up", F.row_number().over(w.orderBy("_tie")))
                .withColumn("_down", F.row_number().over(w.orderBy(F.desc("_tie"))))
                .where((F.col("_up") <= keep) | (F.col("_down") <= keep)))

    bucketed = values.withColumn("_b", F.pmod(F.xxhash64("_tie"), F.lit(buckets)))
    survivors = ends(bucketed, [*board, "_b"]).select(*board, "_tie")
    candidates = _null_safe_join(ends(survivors, board), distinct_count, board, ["_n"])
    value_ranks = candidates.select(
        *board, "_tie",
        F.when(F.col("_up") <= keep, F.col("_up"))
        .otherwise(F.col("_n") - F.col("_down") + 1).cast("int").alias("rank_asc"),
        F.when(F.col("_down") <= keep, F.col("_down"))
        .otherwise(F.col("_n") - F.col("_up") + 1).cast("int").alias("rank_desc"))
    ranked = _null_safe_join(long, value_ranks, [*board, "_tie"], ["rank_asc", "rank_desc"])
    return ranked.select(*ids, "metric_name", "metric_value", "rank_asc", "rank_desc")
