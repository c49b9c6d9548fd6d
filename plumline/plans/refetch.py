"""Continuation check of landed report pages: what a backfill still has to fetch.

A report request is answered page by page, and each page names its successor
by a token.  A request is therefore complete once every page has an answer and
the last page names no successor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST = ["channel_id", "video_id", "family", "start_date", "end_date"]


def answered_pages(report_pages: DataFrame) -> DataFrame:
    """One row per request and page: its landings, and the newest answer's next-page token.

    ``next_token`` is NULL where no landing has a body or the newest body
    names no successor.  Rows are shuffled once, by request: the landings of a
    page, the pages of a request and the page after each all use that
    partitioning.  Only the token of each response is read, not its rows.
    """
    landing = F.struct("landed_at", "landing_id")
    token = F.col("body.nextPageToken")
    pages = report_pages.select(
        *REQUEST, "page_no", "landing_id", "landed_at",
        F.col("body").isNotNull().alias("answered"), token.alias("token")).repartition(*REQUEST)
    # Copies of a landing are equal, so any of them stands for it.
    once = pages.groupBy(*REQUEST, "page_no", "landing_id").agg(
        F.max("landed_at").alias("landed_at"), F.max("answered").alias("answered"),
        F.max("token").alias("token"))
    return once.groupBy(*REQUEST, "page_no").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("landed_at").alias("last_attempt_at"),
        F.max("answered").alias("answered"),
        F.nullif(F.max_by("token", F.when(F.col("answered"), landing)), F.lit("")).alias("next_token"))


def report_refetch_list(report_pages: DataFrame) -> DataFrame:
    """Pages to fetch again or for the first time, with the reason.

    ``failed``: every call for the page failed.  ``not_fetched``: the page
    before it names a successor, but no call for it has landed.
    """
    pages = answered_pages(report_pages)
    following = F.lead("page_no").over(Window.partitionBy(*REQUEST).orderBy("page_no"))
    gap = F.col("next_token").isNotNull() & ~F.coalesce(
        F.col("following") == F.col("page_no") + 1, F.lit(False))
    failed = F.struct("page_no", F.lit("failed").alias("reason"), "attempts", "last_attempt_at")
    missing = F.struct((F.col("page_no") + 1).alias("page_no"), F.lit("not_fetched").alias("reason"),
                       F.lit(0).cast("bigint").alias("attempts"),
                       F.lit(None).cast("timestamp").alias("last_attempt_at"))
    return pages.withColumn("following", following).select(*REQUEST, F.inline(F.array_compact(F.array(
        F.when(~F.col("answered"), failed), F.when(gap, missing)))))


# DuckDB SQL that states the list over the landed table as a view, page by page.
REPORT_REFETCH_LIST_SQL = """
WITH landings AS (
  SELECT DISTINCT channel_id, video_id, family, start_date, end_date, page_no, landing_id,
         landed_at, body IS NOT NULL AS answered, body.nextPageToken AS token
  FROM report_pages),
pages AS (
  SELECT channel_id, video_id, family, start_date, end_date, page_no, count(*) AS attempts,
         max(landed_at) AS last_attempt_at, bool_or(answered) AS answered
  FROM landings GROUP BY ALL),
newest AS (
  SELECT * FROM landings WHERE answered
  QUALIFY row_number() OVER (PARTITION BY channel_id, video_id, family, start_date, end_date, page_no
                             ORDER BY landed_at DESC, landing_id DESC) = 1)
SELECT channel_id, video_id, family, start_date, end_date, page_no, 'failed' AS reason, attempts,
       last_attempt_at
FROM pages WHERE NOT answered
UNION ALL
SELECT channel_id, video_id, family, start_date, end_date, page_no + 1, 'not_fetched', 0, NULL
FROM newest n WHERE token != '' AND NOT EXISTS (
  SELECT 1 FROM pages p WHERE p.channel_id = n.channel_id
    AND p.video_id IS NOT DISTINCT FROM n.video_id AND p.family = n.family
    AND p.start_date = n.start_date AND p.end_date = n.end_date AND p.page_no = n.page_no + 1)"""
