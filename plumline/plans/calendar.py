"""Calendar and backfill-range tables: date dimension, content-length buckets,
per-channel backfill windows and their calendar-month chunks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumline.functions.columns import date_key, week_start

# Fixed-date holidays (month, day, name), never shifted to a weekday.
US_FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (7, 4, "Independence Day"),
    (11, 11, "Veterans Day"),
    (12, 25, "Christmas Day"),
]


def calendar_days(bounds: DataFrame, holidays=US_FIXED_HOLIDAYS) -> DataFrame:
    """One row per day between ``bounds.start`` and ``bounds.end``, both included.

    ``bounds`` holds one row (columns ``start``, ``end``); a start after the
    end gives no days.  Weeks run Monday to Sunday; ``week_of_year`` is the
    Sunday-based week number (days before the year's first Sunday are week 0)
    and ``iso_week`` the ISO-8601 week.  ``holidays`` lists fixed
    ``(month, day, name)`` dates; pass ``[]`` for a calendar without them.
    """
    days = bounds.select(F.explode(F.when(F.col("start") <= F.col("end"),
                                          F.sequence("start", "end"))).alias("date"))
    d = F.col("date")
    if holidays:
        names = F.create_map(*[x for m, dd, n in holidays
                               for x in (F.lit(m * 100 + dd), F.lit(n))])
        holiday = names[F.month(d) * 100 + F.dayofmonth(d)]
    else:
        holiday = F.lit(None).cast("string")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.weekofyear(d).alias("iso_week"),
        week_start(d).alias("week_start_date"),
        F.date_add(week_start(d), 6).alias("week_end_date"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
    )


def date_dim(video_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar over the video backfill range.

    From the earliest publish date of any video (or ``as_of`` minus 365 days
    when no video has one) through ``as_of``, with fixed-date holidays.
    """
    bounds = video_dim.agg(F.min("publish_date").alias("_first")).select(
        F.coalesce("_first", F.date_sub(F.lit(as_of), 365)).alias("start"),
        F.lit(as_of).alias("end"))
    return calendar_days(bounds)


def email_date_dim(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar of the email mart: same columns, no holidays."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_days(bounds, holidays=[])


def content_length_dim(spark: SparkSession) -> DataFrame:
    """The three video length buckets and their definitions."""
    rows = [("short", "<= 59 seconds"), ("medium", "60–600 seconds"), ("long", "> 600 seconds")]
    return spark.createDataFrame(rows, "content_length_category string, definition string")


def backfill_window(channel_dim: DataFrame, video_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Each channel's backfill range: its earliest video publish date through ``as_of``.

    A channel with no dated video starts ``as_of`` minus 365 days.  A start
    after ``as_of`` (a video dated in the future) is kept as it is.
    """
    first = (video_dim.where(F.col("publish_date").isNotNull())
             .groupBy("channel_id").agg(F.min("publish_date").alias("_first")))
    return (channel_dim.select("channel_id").distinct()
            .join(first, "channel_id", "left")
            .select("channel_id",
                    F.coalesce("_first", F.date_sub(F.lit(as_of), 365)).alias("window_start"),
                    F.lit(as_of).alias("window_end")))


def month_chunks(windows: DataFrame) -> DataFrame:
    """Split each window into calendar months clipped to the window.

    ``chunk_key`` is ``<start>_to_<end>`` in ISO dates.  Chunks tile the
    window exactly; a window whose start is after its end gives none.
    """
    months = windows.select(
        "channel_id", "window_start", "window_end",
        F.explode(F.when(F.col("window_start") <= F.col("window_end"),
                         F.sequence(F.trunc("window_start", "month"),
                                    F.trunc("window_end", "month"),
                                    F.expr("INTERVAL 1 MONTH")))).alias("_month"))
    return months.select(
        "channel_id",
        F.greatest("_month", "window_start").alias("chunk_start"),
        F.least(F.last_day("_month"), "window_end").alias("chunk_end"),
    ).select(
        "channel_id",
        F.concat_ws("_to_", F.date_format("chunk_start", "yyyy-MM-dd"),
                    F.date_format("chunk_end", "yyyy-MM-dd")).alias("chunk_key"),
        "chunk_start", "chunk_end")


def eligible_videos(chunks: DataFrame, video_dim: DataFrame, until: dt.date) -> DataFrame:
    """Pair each chunk with the channel's videos published by the chunk's last day.

    A video can only qualify for chunks from its publish month on, so each
    dated video is expanded to the months from its publish month through
    ``until`` (the backfill's as-of day) and equi-joined to the chunks on
    (channel, month).  The join key is fine-grained, so a channel with many
    videos does not land in one task.  Undated videos never qualify.
    """
    videos = (video_dim.where(F.col("publish_date").isNotNull()
                              & (F.col("publish_date") <= F.lit(until)))
              .select("channel_id", "video_id", "publish_date",
                      F.explode(F.sequence(F.trunc("publish_date", "month"),
                                           F.trunc(F.lit(until), "month"),
                                           F.expr("INTERVAL 1 MONTH"))).alias("_month")))
    keyed = chunks.withColumn("_month", F.trunc("chunk_start", "month"))
    return (keyed.join(videos, ["channel_id", "_month"])
            .where(F.col("publish_date") <= F.col("chunk_end"))
            .select("channel_id", "chunk_key", "chunk_start", "chunk_end", "video_id"))
