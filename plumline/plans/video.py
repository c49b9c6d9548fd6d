"""Video warehouse: landed channel, playlist, video and analytics-report
responses turned into dimensions, typed daily facts and rollups.

Analytics reports are self-describing: ``columnHeaders`` name the values
that each element of ``rows`` holds by position, and header order varies
between responses.  Values are therefore looked up by header name
(``array_position``) and read with ``get``, which yields NULL for short rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import (clip_title, count_hours, count_or_zero, date_key,
                                        date_prefix, duration_seconds, first_non_empty,
                                        join_tags, length_bucket, month_start, nonzero_ratio,
                                        number_rounded, parse_instant, retention_fraction,
                                        strict_date, week_start_key, whole_number)
from plumline.operators.aggregates import weighted_mean
from plumline.operators.latest import latest_by
from plumline.operators.quantiles import exact_median
from plumline.operators.ranking import two_sided_ranks
from plumline.operators.sequence import number_within_pages
from plumline.sources.landed import distinct_landings

# Metric headers of each report family, as the analytics API names them.
CORE_METRICS = ["views", "estimatedMinutesWatched", "averageViewDuration",
                "averageViewPercentage"]
IMPRESSION_METRICS = ["videoThumbnailImpressions", "videoThumbnailImpressionsClickRate"]
ENGAGEMENT_METRICS = ["likes", "comments", "shares", "subscribersGained"]
CHANNEL_METRICS = ["views", "estimatedMinutesWatched", "subscribersGained", "subscribersLost"]

VIDEO_FACT_COLUMNS = ["video_id", "channel_id", "date_id", "content_length_category", "views",
                      "unique_views", "watch_time_hours", "avg_view_duration", "impressions",
                      "impression_ctr", "likes", "comments", "shares", "engagements_total",
                      "retention_rate", "subscribers_gained", "is_live"]

VIDEO_RANK_METRICS = ["views", "watch_time_hours", "engagements_total", "engagement_rate",
                      "impression_ctr", "retention_rate", "subscribers_gained"]


# ---------------------------------------------------------------- reports

def _header_names() -> Column:
    return F.transform(F.col("body.columnHeaders"), lambda h: h["name"])


def _slot(header: str) -> str:
    return f"_at_{header}"


# Report rows that one task unpacks and sorts at a time: about 150 MB.
ROWS_PER_PARTITION = 500_000


def row_partitions(report_pages: DataFrame) -> int:
    """Partitions that keep the unpacked rows of landed reports within a task's memory.

    At least the session's number; it grows with the reports' rows, so that a
    task's share does not.  Counting them reads no other column.
    """
    rows = report_pages.agg(F.sum(F.size("body.rows"))).first()[0] or 0
    return max(int(report_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               math.ceil(rows / ROWS_PER_PARTITION))


def reports_by(report_pages: DataFrame, *keys: str,
               days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Landed reports dealt out by ``keys`` (of ``channel_id``, ``video_id``) before they are unpacked.

    A report that covers one video moves whole, its rows as JSON text: this is
    a fraction of what its unpacked rows take.  A report on many videos is
    split into its rows.  ``first_row`` is the number of rows before a piece.
    ``keys`` keep their names, so aggregations and joins by them, or by them
    and more, need no further shuffle.  The number of partitions follows the
    number of rows: packed sizes say little about the memory of unpacked rows,
    so partitions must not be merged by size.

    With ``days``, rows of other days are left out before anything moves; a
    row's number then only tells its order within the report.
    """
    names = _header_names()
    at_video = F.array_position(names, F.lit("video")).cast("int") - 1

    def piece(video: Column, first: Column, rows: Column) -> Column:
        return F.struct(video.alias("video_id"), first.cast("int").alias("first_row"), rows.alias("_rows"))

    rows = F.col("body.rows")
    if days is not None:
        at_day = F.array_position(names, F.lit("day")).cast("int") - 1
        first, last = (F.lit(day.isoformat()) for day in days)
        rows = F.filter(rows, lambda row: F.substring(F.get(row, at_day), 1, 10).between(first, last))
    whole = F.col("video_id").isNotNull() | F.coalesce(at_video < 0, F.lit(True))
    pieces = F.when(whole, F.array(piece(F.col("video_id"), F.lit(0), rows))).otherwise(
        F.transform(rows, lambda row, i: piece(F.get(row, at_video), i, F.array(row))))
    packed = report_pages.where(rows.isNotNull()).select(
        "landing_id", "landed_at", "channel_id", "family", F.col("video_id").isNotNull().alias("per_video"),
        names.alias("_names"), F.inline(pieces)).where(F.size("_rows") > 0).withColumn("_rows", F.to_json("_rows"))
    return packed.repartition(row_partitions(report_pages), *keys).withColumn(
        "_rows", F.from_json("_rows", "array<array<string>>"))


def _at(header: str) -> str:
    """SQL for the exploded row's element under ``header``; NULL when absent or short."""
    return f"get(_row, {_slot(header)})"


def _report_row_elements(reports: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per report row of :func:`reports_by`, with ids, ``row_no``, ``day`` and the
    wanted metric texts.

    The position of each header is found once per report, before its rows are unpacked.
    (The outer explode keeps Spark from testing the packed rows for emptiness, which would
    unpack them twice more.)
    """
    ids = ["landing_id", "landed_at", "channel_id", "family", "per_video", "video_id"]
    headers = ["day", *metrics]
    rows = reports.select(*ids, "first_row", *[
        (F.array_position("_names", F.lit(h)).cast("int") - 1).alias(_slot(h)) for h in headers],
        F.posexplode_outer("_rows").alias("_idx", "_row"))
    return rows.select(
        *ids, (F.col("first_row") + F.col("_idx") + 1).cast("int").alias("row_no"),
        strict_date(_at("day")).alias("day"), *[F.expr(_at(m)).alias(m) for m in metrics])


def report_values(report_pages: DataFrame, once_per_landing: bool = True) -> DataFrame:
    """:func:`report_rows` plus each value's ``landed_at``.

    With ``once_per_landing`` off, copies of a landing are kept.  Callers that
    group by landing, or keep the newest landing per key, collapse the copies
    themselves and so skip a shuffle of the raw responses.
    """
    if once_per_landing:
        report_pages = distinct_landings(report_pages)
    pages = report_pages.where(F.col("body.rows").isNotNull())
    names = _header_names()
    slots = pages.select(
        "landing_id", "landed_at", "channel_id", "video_id", "family",
        F.col("body.rows").alias("_rows"),
        (F.array_position(names, F.lit("day")).cast("int") - 1).alias(_slot("day")),
        (F.array_position(names, F.lit("video")).cast("int") - 1).alias(_slot("video")),
        F.filter(F.transform(names, lambda n, i: F.struct(n.alias("name"), i.alias("pos"))),
                 lambda h: ~F.coalesce(h["name"].isin("day", "video"), F.lit(False)))
        .alias("_metrics"))
    rows = slots.select(
        "landing_id", "landed_at", "channel_id", "video_id", "family", _slot("day"),
        _slot("video"), "_metrics", F.posexplode("_rows").alias("_idx", "_row"))
    rows = rows.select(
        "landing_id", "landed_at", "channel_id", "family", "_metrics", "_row",
        (F.col("_idx") + 1).cast("int").alias("row_no"),
        F.expr(f"coalesce(video_id, {_at('video')})").alias("video_id"),
        strict_date(_at("day")).alias("day"))
    long = rows.select("*", F.explode("_metrics").alias("_m"))
    return long.select(
        "landing_id", "row_no", F.col("_m.name").alias("metric_name"), "channel_id",
        "video_id", "family", "day", F.get("_row", F.col("_m.pos")).alias("metric_value"),
        "landed_at")


def report_days(report_pages: DataFrame) -> DataFrame:
    """Report rows with a readable day, each with all its ``metrics`` (names and texts) in one array.

    They are dealt out by channel and video; copies of a landing are kept.
    """
    ids = ["landing_id", "landed_at", "channel_id", "video_id", "family"]
    rows = reports_by(report_pages, "channel_id", "video_id").select(
        *ids, "first_row", "_names", (F.array_position("_names", F.lit("day")).cast("int") - 1).alias(_slot("day")),
        F.posexplode_outer("_rows").alias("_idx", "_row"))
    metrics = F.filter(
        F.transform("_names", lambda n, i: F.struct(
            n.alias("metric_name"), F.get("_row", i).alias("metric_value"))),
        lambda m: ~F.coalesce(m["metric_name"].isin("day", "video"), F.lit(False)))
    return rows.select(
        *ids, (F.col("first_row") + F.col("_idx") + 1).cast("int").alias("row_no"),
        strict_date(_at("day")).alias("day"), metrics.alias("metrics")).where(F.col("day").isNotNull())


def report_rows(report_pages: DataFrame) -> DataFrame:
    """Unpivot landed reports: one row per report row and metric header.

    Each landing counts once.  ``metric_value`` is the text at the header's
    position (NULL for a short row); ``day`` is NULL unless the ``day``
    element is a YYYY-MM-DD date.  A response yields rows x metric headers.
    """
    return report_values(report_pages).drop("landed_at")


def slice_report(report_pages: DataFrame, channel: str | DataFrame, start: dt.date, end: dt.date,
                 family: str = "core", video: str | None = None) -> DataFrame:
    """Report rows of one channel, family and inclusive day range (and optionally one video).

    ``channel`` is an id, or a one-row DataFrame holding ``channel_id`` when
    the channel is itself computed.  Responses of other channels and families
    are left out before any row is unpacked.
    """
    pages = report_pages.where(F.col("family") == family)
    if isinstance(channel, DataFrame):
        pages = pages.join(F.broadcast(channel.select("channel_id").limit(1)), "channel_id",
                           "left_semi")
    else:
        pages = pages.where(F.col("channel_id") == channel)
    picked = report_rows(pages).where(F.col("day").between(F.lit(start), F.lit(end)))
    return picked if video is None else picked.where(F.col("video_id") == video)


def busiest_channel(report_pages: DataFrame) -> DataFrame:
    """One row: the channel with the most landed report rows (ties: smallest id)."""
    return (report_pages.groupBy("channel_id").count()
            .orderBy(F.desc("count"), F.asc("channel_id")).limit(1).select("channel_id"))


def video_daily_metrics(report_pages: DataFrame) -> DataFrame:
    """One typed row per video and day with a core report, impressions and
    engagement stitched on."""
    return video_daily_rows(report_pages).drop("per_video")


def video_daily_rows(report_pages: DataFrame,
                     days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """:func:`video_daily_metrics` plus ``per_video``: whether the day's core
    values came from a per-video report (as opposed to the bulk layout).

    ``days`` limits the result to the days from the first to the last one."""
    return stitch_families(family_rows(report_pages, days))


def reported_videos(report_pages: DataFrame) -> DataFrame:
    """Each (video, channel) pair that a landed core report has rows for."""
    at_video = F.array_position(_header_names(), F.lit("video")).cast("int") - 1
    named = F.array_distinct(F.transform("body.rows", lambda row: F.get(row, at_video)))
    pairs = report_pages.where((F.col("family") == "core") & (F.size("body.rows") > 0)).select(
        "channel_id", F.explode(F.when(F.col("video_id").isNotNull(), F.array("video_id"))
                                .otherwise(named)).alias("video_id"))
    return pairs.where(F.col("video_id").isNotNull()).distinct()


# Report families stitched into the daily video row, and their metric headers.
VIDEO_FAMILIES = {"core": CORE_METRICS, "impressions": IMPRESSION_METRICS,
                  "engagement": ENGAGEMENT_METRICS}
FAMILY_ROW_ORDER = ["landed_at", "landing_id", "row_no"]


def family_rows(report_pages: DataFrame, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per-video report rows of the core, impressions and engagement families.

    One row per report row with a readable day and a video id, holding the
    metric texts of every family (NULL where a family lacks the header) and
    its ordering columns (``landed_at``, ``landing_id``, ``row_no``).
    """
    metrics = [m for ms in VIDEO_FAMILIES.values() for m in ms]
    reports = report_pages.where(F.col("family").isin(*VIDEO_FAMILIES))
    rows = _report_row_elements(reports_by(reports, "video_id", days=days), metrics)
    return rows.where(F.col("day").isNotNull() & F.col("video_id").isNotNull())


def stitch_families(rows: DataFrame) -> DataFrame:
    """One typed row per video and day with a core row, from :func:`family_rows`.

    Rather than joining three per-family tables, one aggregation keyed by
    (video_id, day) picks, for each family, the newest landing's row with
    ``max_by`` over an ordering that is NULL for other families.  Rows of
    :func:`family_rows` are dealt out by video already, so they are not
    shuffled again, and a dominant channel spreads over all tasks.  Copies of a landing need no
    de-duplication: they carry equal values.  Days without a core row are
    dropped; a missing family contributes zeros.
    """
    order = F.struct(*FAMILY_ROW_ORDER)

    def pick(family: str, metrics: list[str], extra: list[Column] = ()) -> Column:
        values = F.struct(*extra, *[F.col(m) for m in metrics])
        return F.max_by(values, F.when(F.col("family") == family, order)).alias(family)

    stitched = rows.groupBy("video_id", "day").agg(
        pick("core", CORE_METRICS, [F.col("channel_id"), F.col("per_video")]),
        pick("impressions", IMPRESSION_METRICS),
        pick("engagement", ENGAGEMENT_METRICS)).where(F.col("core").isNotNull())
    likes, comments, shares = (count_or_zero("engagement.likes"),
                               count_or_zero("engagement.comments"),
                               count_or_zero("engagement.shares"))
    return stitched.select(
        "video_id", F.col("core.channel_id").alias("channel_id"), F.col("day").alias("date"),
        count_or_zero("core.views").alias("views"),
        count_hours("core.estimatedMinutesWatched").alias("watch_time_hours"),
        number_rounded("core.averageViewDuration", 2, 0.0).alias("avg_view_duration"),
        count_or_zero("impressions.videoThumbnailImpressions").alias("impressions"),
        number_rounded("impressions.videoThumbnailImpressionsClickRate", 4, 0.0)
        .alias("impression_ctr"),
        retention_fraction("core.averageViewPercentage").alias("retention_rate"),
        likes.alias("likes"), comments.alias("comments"), shares.alias("shares"),
        (likes + comments + shares).alias("engagements_total"),
        count_or_zero("engagement.subscribersGained").alias("subscribers_gained"),
        F.col("core.per_video").alias("per_video"))


def channel_rows(report_pages: DataFrame, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Channel-family report rows with a readable day, metric texts and ordering columns."""
    reports = report_pages.where(F.col("family") == "channel")
    rows = _report_row_elements(reports_by(reports, "channel_id", days=days), CHANNEL_METRICS)
    return rows.where(F.col("day").isNotNull()).select(
        "channel_id", "day", *FAMILY_ROW_ORDER, *CHANNEL_METRICS)


def channel_daily_metrics(report_pages: DataFrame,
                          days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Typed channel-level daily report, newest landing per channel and day.

    Values come from the channel's own report, never from sums over videos.
    ``days`` limits the result to the days from the first to the last one.
    """
    return type_channel_days(latest_by(channel_rows(report_pages, days), ["channel_id", "day"],
                                       order=FAMILY_ROW_ORDER, columns=CHANNEL_METRICS))


def type_channel_days(latest: DataFrame) -> DataFrame:
    """Typed channel daily rows from the newest channel-report row per channel and day."""
    gained, lost = count_or_zero("subscribersGained"), count_or_zero("subscribersLost")
    return latest.select(
        "channel_id", F.col("day").alias("date"),
        count_or_zero("views").alias("channel_views"),
        count_hours("estimatedMinutesWatched").alias("channel_watch_time_hours"),
        gained.alias("channel_subscribers_gained"), lost.alias("channel_subscribers_lost"),
        (gained - lost).alias("channel_subscribers_net_change"))


def enrich_video_facts(daily: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Fact rows: daily metrics plus date key, length bucket and live flag.

    Every daily row gives exactly one fact row (a left join on the video's
    key, which ``video_dim`` holds once); unknown videos get NULL attributes.
    """
    return enrich_rows(daily, video_dim).select(*VIDEO_FACT_COLUMNS)


def enrich_rows(daily: DataFrame, video_dim: DataFrame) -> DataFrame:
    """:func:`enrich_video_facts` keeping any extra columns of ``daily`` (such as
    ``date`` and ``per_video``) for callers that filter by them."""
    attrs = video_dim.select("video_id", length_bucket("duration_seconds")
                             .alias("content_length_category"), "is_live")
    return daily.join(attrs, "video_id", "left").withColumns({
        "date_id": date_key("date"), "unique_views": F.lit(None).cast("int")})


def report_restatements(rows: DataFrame) -> DataFrame:
    """Report values that a later landing changed, with first and latest values.

    ``rows`` are the unpacked :func:`report_days`, or :func:`report_values`;
    copies of a landing may be present, since values are grouped per landing.

    The value key is (channel, video, family, day, metric), NULL videos
    matching each other; within a landing its last row counts.  Both
    aggregations (per landing, then per key) reuse the partitioning of :func:`report_days`.
    """
    key = ["channel_id", "video_id", "family", "day", "metric_name"]
    keyed = rows.where(F.col("day").isNotNull())
    per_landing = keyed.groupBy(*key, "landing_id").agg(
        F.max_by(F.struct("metric_value", "landed_at"), F.col("row_no")).alias("v"))
    order = F.struct(F.col("v.landed_at"), F.col("landing_id"))
    v = F.col("v.metric_value")
    stats = per_landing.groupBy(*key).agg(
        F.count(F.lit(1)).alias("landings"),
        F.min_by(F.col("v"), order).alias("first"),
        F.max_by(F.col("v"), order).alias("latest"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"),
        F.count(v).alias("_known"))
    differs = ((F.col("_lo") != F.col("_hi"))
               | ((F.col("_known") > 0) & (F.col("_known") < F.col("landings"))))
    return stats.where((F.col("landings") >= 2) & differs).select(
        *key, F.col("first.metric_value").alias("first_value"),
        F.col("latest.metric_value").alias("latest_value"),
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("latest.landed_at").alias("latest_landed_at"), "landings")


# A plain decimal number: optional minus, digits, optional point and digits.
_PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"


def landing_quarantine(report_pages: DataFrame) -> DataFrame:
    """Landed report rows that cannot be trusted, each with the first reason that applies.

    ``no_body`` (a failed call; NULL ``row_no``), ``short_row`` (fewer values
    than headers), ``bad_day`` (the ``day`` value is not a YYYY-MM-DD date),
    ``bad_value`` (a metric value that is NULL, empty or not a plain decimal).
    Clean rows are not returned.
    """
    pages = report_pages
    failed = pages.where(F.col("body").isNull()).select(
        "landing_id", F.lit(None).cast("int").alias("row_no"), "channel_id", "video_id",
        "family", F.lit("no_body").alias("reason"))
    slots = pages.where(F.col("body.rows").isNotNull()).select(
        "landing_id", "channel_id", "video_id", "family", _header_names().alias("_names"),
        F.col("body.rows").alias("_rows"))
    slots = slots.withColumn(_slot("day"),
                             F.array_position("_names", F.lit("day")).cast("int") - 1)
    rows = slots.select("landing_id", "channel_id", "video_id", "family", "_names",
                        _slot("day"), F.posexplode("_rows").alias("_idx", "_row"))
    r, n = F.col("_row"), F.col("_names")
    bad_value = F.exists(
        F.sequence(F.lit(0), F.size(n) - 1),
        lambda i: (~F.coalesce(F.get(n, i).isin("day", "video"), F.lit(False)))
        & ~F.coalesce(F.get(r, i).rlike(_PLAIN_NUMBER), F.lit(False)))
    reason = (F.when(F.size(r) < F.size(n), "short_row")
              .when(strict_date(_at("day")).isNull(), "bad_day")
              .when(F.size(n) > 0, F.when(bad_value, "bad_value")))
    flagged = rows.select("landing_id", (F.col("_idx") + 1).cast("int").alias("row_no"),
                          "channel_id", "video_id", "family", reason.alias("reason"))
    # Copies of a landing flag the same rows; they are removed from the few
    # flagged rows rather than from the raw responses.
    return failed.unionByName(flagged.where(F.col("reason").isNotNull())).distinct()


def split_report_rows(report_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows, clean report rows): validation reasons, and the report rows
    of every element that passed (failed calls and flagged rows left out)."""
    quarantine = landing_quarantine(report_pages)
    return quarantine, passed_report_rows(report_pages, quarantine)


def passed_report_rows(report_pages: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Report rows of every element not in ``quarantine`` (a stored
    :func:`landing_quarantine` result, so validation is not repeated)."""
    flagged = quarantine.where(F.col("row_no").isNotNull()).select("landing_id", "row_no")
    return report_rows(clean_report_pages(report_pages)).join(
        flagged, ["landing_id", "row_no"], "left_anti")


def clean_report_pages(report_pages: DataFrame) -> DataFrame:
    """Responses that carry a body; failed calls are left to the quarantine table."""
    return report_pages.where(F.col("body").isNotNull())


# ---------------------------------------------------------------- dimensions

# Where the fields of a landed video description lie inside it.
VIDEO_FIELDS = {
    "title": "snippet.title", "description": "snippet.description",
    "published": "snippet.publishedAt", "tags": "snippet.tags",
    "thumbnail": "snippet.thumbnails.high.url", "language": "snippet.defaultLanguage",
    "audio_language": "snippet.defaultAudioLanguage", "category": "snippet.categoryId",
    "broadcast": "snippet.liveBroadcastContent", "duration": "contentDetails.duration",
    "privacy": "status.privacyStatus", "views": "statistics.viewCount",
    "likes": "statistics.likeCount", "comments": "statistics.commentCount",
    "started": "liveStreamingDetails.actualStartTime", "ended": "liveStreamingDetails.actualEndTime",
    "scheduled": "liveStreamingDetails.scheduledStartTime",
    "viewers": "liveStreamingDetails.concurrentViewers",
}


def video_items(video_pages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Each video's newest landed description: its channel and the named ``VIDEO_FIELDS``.

    Only these fields are read from the responses and shuffled.
    """
    fields = list(dict.fromkeys(fields))
    lists = [F.col(f"body.items.{path}") for path in ["id", *[VIDEO_FIELDS[f] for f in fields]]]
    items = video_pages.select("channel_id", "landed_at", "landing_id",
                               F.inline(F.arrays_zip(*lists)).alias("video_id", *fields))
    return latest_by(items.where(F.col("video_id").isNotNull()), ["video_id"],
                     columns=["channel_id", *fields])


def video_dim(video_pages: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Video dimension from each video's newest description.

    ``columns`` limits the columns beside ``video_id`` and ``channel_id``, and
    with them what is read: a caller that asks for dates reads no descriptions.
    """
    live = ["started", "ended", "scheduled", "viewers", "broadcast"]
    detail = F.coalesce(*live[:4]).isNotNull()
    made = {
        "title": (["title"], clip_title("title")),
        "description": (["description"], F.col("description")),
        "publish_date": (["published"], date_prefix("published")),
        "duration_seconds": (["duration"], duration_seconds("duration")),
        "tags": (["tags"], join_tags("tags")),
        "thumbnail_url": (["thumbnail"], F.col("thumbnail")),
        "language": (["language", "audio_language"], first_non_empty("language", "audio_language")),
        "is_monetized": ([], F.lit(None).cast("boolean")),
        "category_id": (["category"], F.col("category")),
        "privacy_status": (["privacy"], F.col("privacy")),
        "is_live": (live, detail | F.coalesce(F.col("broadcast").isin("live", "upcoming"),
                                              F.lit(False))),
    }
    wanted = list(made if columns is None else columns)
    return video_items(video_pages, [f for c in wanted for f in made[c][0]]).select(
        "video_id", "channel_id", *[made[c][1].alias(c) for c in wanted])


def channel_items(channel_responses: DataFrame) -> DataFrame:
    """Each channel's newest non-empty lookup: its first item, keyed by the item id."""
    first = channel_responses.where(F.size("body.items") > 0).select(
        "landed_at", "landing_id", F.get("body.items", 0).alias("item"))
    first = first.where(F.col("item.id").isNotNull()).withColumn("channel_id", F.col("item.id"))
    return latest_by(first, ["channel_id"], columns=["item"])


def channel_dim(channel_responses: DataFrame) -> DataFrame:
    """Channel dimension; absent counts stay NULL, category and verification are unknown."""
    i = "item"
    return channel_items(channel_responses).select(
        "channel_id",
        F.col(f"{i}.snippet.title").alias("channel_name"),
        F.lit(None).cast("string").alias("category"),
        date_prefix(f"{i}.snippet.publishedAt").alias("created_at"),
        F.col(f"{i}.snippet.country").alias("country"),
        whole_number(f"{i}.statistics.subscriberCount").alias("subscriber_count"),
        whole_number(f"{i}.statistics.videoCount").try_cast("int").alias("total_videos"),
        F.lit(None).cast("boolean").alias("is_verified"),
        F.col(f"{i}.snippet.customUrl").alias("custom_url"),
        F.col(f"{i}.snippet.description").alias("description"),
        F.col(f"{i}.brandingSettings.image.bannerExternalUrl").alias("banner_url"))


def channel_snapshot(channel_responses: DataFrame, pulled_at: dt.datetime) -> DataFrame:
    """Public channel snapshot stamped with the pull time; absent counts become 0."""
    i = "item"
    zero = F.lit(0).cast("bigint")
    return channel_items(channel_responses).select(
        F.lit(pulled_at).cast("timestamp").alias("pulled_at_utc"), "channel_id",
        F.col(f"{i}.snippet.title").alias("channel_title"),
        F.col(f"{i}.snippet.customUrl").alias("custom_url"),
        parse_instant(f"{i}.snippet.publishedAt").alias("published_at"),
        F.coalesce(whole_number(f"{i}.statistics.subscriberCount"), zero).alias("subscriber_count"),
        F.coalesce(whole_number(f"{i}.statistics.viewCount"), zero).alias("view_count"),
        F.coalesce(whole_number(f"{i}.statistics.videoCount"), zero).alias("video_count"))


def resolve_channels(channel_responses: DataFrame, handle_searches: DataFrame) -> DataFrame:
    """Resolve each asked handle to a channel: direct lookup first, else the first search hit.

    Handles compare exactly.  Unresolved handles keep a row with NULL
    ``channel_id`` and ``resolved_by``; the uploads playlist comes from the
    newest lookup that holds the resolved channel.
    """
    handles = (channel_responses.select("handle")
               .unionByName(handle_searches.select("handle"))
               .where(F.col("handle").isNotNull()).distinct())
    direct = latest_by(
        channel_responses.where(F.col("handle").isNotNull() & (F.size("body.items") > 0))
        .select("handle", "landed_at", "landing_id",
                F.get("body.items", 0)["id"].alias("direct_id")),
        ["handle"], columns=["direct_id"])
    search = latest_by(
        handle_searches.where(F.size("body.items") > 0)
        .select("handle", "landed_at", "landing_id",
                F.get("body.items", 0)["snippet"]["channelId"].alias("search_id")),
        ["handle"], columns=["search_id"])
    held = channel_responses.select("landed_at", "landing_id",
                                    F.explode("body.items").alias("item"))
    uploads = latest_by(
        held.where(F.col("item.id").isNotNull())
        .select(F.col("item.id").alias("channel_id"), "landed_at", "landing_id",
                F.col("item.contentDetails.relatedPlaylists.uploads")
                .alias("uploads_playlist_id")),
        ["channel_id"], columns=["uploads_playlist_id"])
    both = (handles.join(direct.withColumn("_direct", F.lit(True)), "handle", "left")
            .join(search.withColumn("_search", F.lit(True)), "handle", "left"))
    resolved = both.select(
        "handle",
        F.when(F.col("_direct"), F.col("direct_id"))
        .when(F.col("_search"), F.col("search_id")).alias("channel_id"),
        F.when(F.col("_direct"), F.lit("direct"))
        .when(F.col("_search"), F.lit("search")).alias("resolved_by"))
    return resolved.join(uploads, "channel_id", "left").select(
        "handle", "channel_id", "resolved_by", "uploads_playlist_id")


def unresolved_handles(resolved: DataFrame) -> DataFrame:
    """Handles that neither a direct lookup nor a search resolved, as error rows."""
    return resolved.where(F.col("channel_id").isNull()).select(
        "handle", F.lit("unresolved handle").alias("error"))


# ---------------------------------------------------------------- playlists

def _playlist_items(playlist_pages: DataFrame) -> DataFrame:
    items = (distinct_landings(playlist_pages)
             .select("channel_id", "page_no", "landed_at", "landing_id",
                     F.posexplode("body.items").alias("_pos", "item")))
    vid = F.col("item.contentDetails.videoId")
    return items.where(vid.isNotNull() & (vid != "")).withColumn("video_id", vid).drop("item")


def playlist_video_ids(playlist_pages: DataFrame) -> DataFrame:
    """Each channel's uploaded video ids once, numbered in first-seen playlist order."""
    items = _playlist_items(playlist_pages)
    seen = items.groupBy("channel_id", "video_id").agg(
        F.min(F.struct("page_no", "landed_at", "landing_id", "_pos")).alias("_seen"))
    first = seen.select("channel_id", "video_id", "_seen.*")
    numbered = number_within_pages(first, ["channel_id"], ["page_no", "landed_at", "landing_id"],
                                   "_pos", "first_position")
    return numbered.select("channel_id", "video_id", "first_position")


def recent_uploads(playlist_pages: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` playlist items of each channel in playlist order, repeats kept.

    A rank filter over a window lets Spark keep only ``n`` rows per channel
    and partition before the shuffle, so a large channel costs ``n`` rows per
    map task, not its whole playlist.
    """
    items = _playlist_items(playlist_pages)
    w = Window.partitionBy("channel_id").orderBy("page_no", "landed_at", "landing_id", "_pos")
    return (items.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("channel_id", F.col("position").cast("int").alias("position"), "video_id"))


def newest_videos(video_pages: DataFrame, n: int = 5) -> DataFrame:
    """Each channel's ``n`` newest videos, newest first (undated last, ties by id)."""
    latest = video_items(video_pages, ["published"]).select(
        "channel_id", "video_id", parse_instant("published").alias("published_at"))
    w = Window.partitionBy("channel_id").orderBy(F.desc_nulls_last("published_at"),
                                                 F.asc("video_id"))
    return (latest.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("channel_id", F.col("position").cast("int").alias("position"), "video_id",
                    "published_at"))


def video_snapshot(uploads: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Describe listed uploads from each video's newest landed description.

    Uploads with no description are omitted; a video listed twice appears
    twice.  Absent view, like and comment counts become 0; the duration stays
    ISO text.
    """
    zero = F.lit(0).cast("bigint")
    described = video_items(
        video_pages, ["title", "published", "views", "likes", "comments", "duration"]).select(
        "video_id", "title", parse_instant("published").alias("published_at"),
        F.coalesce(whole_number("views"), zero).alias("view_count"),
        F.coalesce(whole_number("likes"), zero).alias("like_count"),
        F.coalesce(whole_number("comments"), zero).alias("comment_count"), "duration")
    return uploads.join(described, "video_id").select(
        "channel_id", "video_id", "title", "published_at", "view_count", "like_count",
        "comment_count", "duration")


# ---------------------------------------------------------------- rollups

def videos_published_daily(video_dim: DataFrame) -> DataFrame:
    """Distinct videos published per channel and day."""
    return (video_dim.where(F.col("publish_date").isNotNull())
            .groupBy("channel_id", date_key("publish_date").alias("date_id"))
            .agg(F.count_distinct("video_id").alias("videos_published")))


def video_lifetime_totals(daily: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Per video, totals over every reported day, with its title and publish date."""
    sums = ["views", "watch_time_hours", "likes", "comments", "shares", "engagements_total",
            "subscribers_gained"]
    totals = daily.groupBy("video_id", "channel_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), *[F.sum(c).alias(c) for c in sums])
    attrs = video_dim.select("video_id", "title", "publish_date")
    return totals.join(attrs, "video_id", "left").select(
        "video_id", "channel_id", "title", "publish_date", "first_date", "last_date", "days",
        *sums, nonzero_ratio("engagements_total", "views").alias("engagement_rate"))


def video_launch_performance(daily: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Views of each video's first 7 and 28 days, beside its channel's median launch.

    A video counts once its first 28 days lie within the days that any video
    has reports for.  Days without a report add nothing.
    """
    bounds = daily.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    launched = video_dim.select("video_id", "channel_id", "publish_date").join(
        F.broadcast(bounds), (F.col("publish_date") >= F.col("first"))
        & (F.date_add("publish_date", 27) <= F.col("last"))).drop("first", "last")
    age = F.date_diff("date", "publish_date")
    early = daily.select("video_id", "date", "views").join(
        launched.select("video_id", "publish_date"), "video_id").where(age.between(0, 27)).groupBy(
        "video_id").agg(F.sum(F.when(age < 7, F.col("views"))).alias("views_7_days"),
                        F.sum("views").alias("views_28_days"))
    zero = F.lit(0).cast("bigint")
    videos = launched.join(early, "video_id", "left").select(
        "video_id", "channel_id", "publish_date",
        *[F.coalesce(c, zero).alias(c) for c in ("views_7_days", "views_28_days")])
    usual = exact_median(videos, ["channel_id"], "views_28_days", "channel_median_28_days")
    return videos.join(usual.withColumnRenamed("channel_id", "of"),
                       F.col("channel_id").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "launch_ratio", nonzero_ratio("views_28_days", "channel_median_28_days"))


def channel_video_reconciliation(channel_daily: DataFrame, daily: DataFrame) -> DataFrame:
    """A channel's own daily views beside the sum of its videos' views that day."""
    videos = daily.groupBy("channel_id", "date").agg(F.sum("views").alias("_sum"))
    joined = channel_daily.join(videos, ["channel_id", "date"], "left")
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint")
    return joined.select(
        "channel_id", "date", "channel_views", total.alias("video_views_sum"),
        (F.col("channel_views") - total).alias("difference"),
        nonzero_ratio(total, "channel_views").alias("coverage"))


def channel_monthly_summary(channel_daily: DataFrame, daily: DataFrame,
                            video_dim: DataFrame) -> DataFrame:
    """Monthly channel views, watch hours, subscriber movement, uploads and active videos."""
    keys = ["channel_id", "month_start_date"]
    months = channel_daily.withColumn("month_start_date", month_start("date")).groupBy(*keys).agg(
        F.sum("channel_views").alias("views"),
        F.sum("channel_watch_time_hours").alias("watch_time_hours"),
        F.sum("channel_subscribers_gained").alias("subscribers_gained"),
        F.sum("channel_subscribers_lost").alias("subscribers_lost"),
        F.sum("channel_subscribers_net_change").alias("subscribers_net"),
        F.count(F.lit(1)).alias("days_reported"))
    published = (video_dim.where(F.col("publish_date").isNotNull())
                 .groupBy("channel_id", month_start("publish_date").alias("month_start_date"))
                 .agg(F.count(F.lit(1)).alias("videos_published")))
    active = (daily.where(F.col("views") > 0)
              .select("channel_id", month_start("date").alias("month_start_date"), "video_id")
              .distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_videos")))
    zero = F.lit(0).cast("bigint")
    return (months.join(published, keys, "left").join(active, keys, "left")
            .select(*keys, "views", "watch_time_hours", "subscribers_gained", "subscribers_lost",
                    "subscribers_net", "days_reported",
                    F.coalesce("videos_published", zero).alias("videos_published"),
                    F.coalesce("active_videos", zero).alias("active_videos")))


def video_rank_weekly(facts: DataFrame, keep: int = 10, within: Iterable[str] = ()) -> DataFrame:
    """Weekly top and bottom ``keep`` videos per channel on seven metrics.

    ``within`` names attributes of a video, such as its length bucket, that
    split each channel's board.  Weeks start Monday.  Click rate is weighted by impressions over days with
    impressions; retention by views over days with views and a known rate.
    """
    weekly = facts.withColumn("week_start_date_id", week_start_key("date_id"))
    board = ["channel_id", "week_start_date_id", *within]
    rolled = weekly.groupBy(*board, "video_id").agg(
        F.sum("views").alias("views"), F.sum("watch_time_hours").alias("watch_time_hours"),
        F.sum("engagements_total").alias("engagements_total"),
        F.sum("subscribers_gained").alias("subscribers_gained"),
        weighted_mean("impression_ctr", "impressions").alias("impression_ctr"),
        weighted_mean("retention_rate", "views").alias("retention_rate"))
    rolled = rolled.withColumn("engagement_rate", nonzero_ratio("engagements_total", "views"))
    ranked = two_sided_ranks(rolled, board, ["video_id"], VIDEO_RANK_METRICS, keep)
    return ranked.select(*board, "video_id", "metric_name", "metric_value", "rank_desc", "rank_asc")


def approx_view_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily views per channel.

    ``percentile_approx`` keeps a bounded sketch per channel and merges
    sketches across tasks, so a large channel costs no more memory than a
    small one.  Each result is a views value of the channel; its rank is
    within ``rows / accuracy`` of the exact one.
    """
    return daily.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("views", [0.5, 0.9], accuracy).alias("_q")).select(
        "channel_id", "rows", F.col("_q")[0].cast("bigint").alias("views_p50"),
        F.col("_q")[1].cast("bigint").alias("views_p90"))


def approx_active_videos(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct videos with views per month (HyperLogLog++, ``rsd`` error)."""
    return (daily.where(F.col("views") > 0)
            .groupBy(month_start("date").alias("month_start_date"))
            .agg(F.approx_count_distinct("video_id", rsd).cast("double").alias("active_videos")))


def tag_performance(daily: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Views, watch time and engagements of each channel's videos by tag.

    Tags are compared trimmed and in lower case.  A video counts in full, and
    once, under each of its tags.
    """
    tag = F.lower(F.regexp_replace("tag", r"(?U)^\s+|\s+$", ""))
    tags = video_items(video_pages, ["tags"]).select(
        "channel_id", "video_id", F.explode("tags").alias("tag")).select(
        "channel_id", "video_id", tag.alias("tag")).where("tag != ''").distinct()
    sums = ["views", "watch_time_hours", "engagements_total"]
    totals = daily.groupBy("video_id").agg(*[F.sum(c).alias(c) for c in sums])
    return tags.join(totals, "video_id", "left").groupBy("channel_id", "tag").agg(
        F.count(F.lit(1)).alias("videos"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).withColumn(
        "engagement_rate", nonzero_ratio("engagements_total", "views"))
