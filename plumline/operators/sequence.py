"""Positional numbering in arrival order.

Landed collections arrive as pages, and arrival order is (page, position in
page).  Numbering the items of one account 1..n with a window partitioned by
the account would put the largest account into one task, so the numbering
is split in two:

* each page's items are ranked within the page (a window partitioned by the
  page, so no task holds more than one page's items), and
* each page's offset is the running total of item counts of the account's
  earlier pages, computed over one small row per page.

The position is offset + rank within page.  Only page-level rows, not
items, are grouped by account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_pages(rows: DataFrame, group_cols: Sequence[str], page_cols: Sequence[str],
                        pos_col: str, name: str = "position",
                        subsets: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    Rows are ordered by ``page_cols`` (which, with ``group_cols``, identify a
    page) and then ``pos_col`` within the page.  All key columns must be
    non-NULL and (page, position) unique.

    ``subsets`` maps further output names to boolean conditions; each such
    column numbers only the rows meeting its condition (NULL elsewhere), in
    the same pass.
    """
    counters = {name: F.lit(True), **(subsets or {})}
    flags = {n: F.when(c, 1).otherwise(0) for n, c in counters.items()}
    page_key = [*group_cols, *page_cols]
    flagged = rows.withColumns({f"_f_{n}": f for n, f in flags.items()})
    pages = flagged.groupBy(*page_key).agg(
        *[F.sum(f"_f_{n}").alias(f"_n_{n}") for n in counters])
    earlier = (Window.partitionBy(*group_cols).orderBy(*page_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pages.select(*page_key, *[
        F.coalesce(F.sum(f"_n_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in counters])
    within = (Window.partitionBy(*page_key).orderBy(pos_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = flagged.withColumns({f"_r_{n}": F.sum(f"_f_{n}").over(within) for n in counters})
    joined = ranked.join(offsets, page_key)
    return joined.withColumns({
        n: F.when(F.col(f"_f_{n}") == 1, F.col(f"_o_{n}") + F.col(f"_r_{n}")).cast("bigint")
        for n in counters}).drop(*[f"_{k}_{n}" for n in counters for k in "for"])


def number_in_order(df: DataFrame, group_cols: Sequence[str], page_cols: Sequence[str],
                    order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based row number within each group by ``page_cols``, then ``order``.

    Rows need no landed pages: equal ``page_cols`` (such as a month) form a
    page, so a group's rows are sorted one page per task.  NULL keys match
    each other and come first.
    """
    keys = [*group_cols, *page_cols]
    earlier = (Window.partitionBy(*group_cols).orderBy(*page_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    ranked = df.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)))
    same_page = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return ranked.join(offsets, same_page).select(
        *df.columns, (F.col("_offset") + F.col("_rank")).cast("bigint").alias(name))
