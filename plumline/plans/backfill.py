"""Video warehouse backfill and upserts, resumable from a progress ledger.

The backfill upserts the four dimensions (channel, video, calendar, content
length), then the daily video and channel facts of every month chunk not yet
merged.  The facts of all pending months are computed in one plan per table and
stored by month; a few months at a time are then merged and recorded, as many as
``BATCH_ROWS`` fact rows allow.  Progress is a ledger table of (channel_id, chunk_key, video_id, state) rows: ``done`` per
finished video of a chunk and ``merged`` (with NULL ``video_id``) per stored
chunk.
The ledger is append-only: each merged batch adds the rows of its work.
Ledger rows are written only after the facts they describe are stored, so a
run that stops at any point is resumed by running it again: finished chunks
are skipped, and anything not recorded is recomputed and upserted again,
which the key-based upserts make harmless.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumline.functions.columns import date_key
from plumline.operators.upsert import upsert
from plumline.plans import calendar as cal
from plumline.plans import video as vi
from plumline.session import run_dir
from plumline.sources.landed import Landing
from plumline.sources.warehouse import MONTH, Warehouse

LEDGER = "backfill_ledger"
LEDGER_SCHEMA = "channel_id STRING, chunk_key STRING, video_id STRING, state STRING"

# Fact rows merged by one write; a single month may hold more.
BATCH_ROWS = 50_000_000

VIDEO_FACTS = "fact_youtube_video_daily"
CHANNEL_FACTS = "fact_youtube_channel_daily"
VIDEO_FACT_SCHEMA = (
    "video_id STRING, channel_id STRING, date_id INT, content_length_category STRING, "
    "views BIGINT, unique_views INT, watch_time_hours DOUBLE, avg_view_duration DOUBLE, "
    "impressions BIGINT, impression_ctr DOUBLE, likes BIGINT, comments BIGINT, shares BIGINT, "
    "engagements_total BIGINT, retention_rate DOUBLE, subscribers_gained BIGINT, "
    "is_live BOOLEAN")
CHANNEL_FACT_SCHEMA = (
    "channel_id STRING, date_id INT, channel_views BIGINT, channel_watch_time_hours DOUBLE, "
    "channel_subscribers_gained BIGINT, channel_subscribers_lost BIGINT, "
    "channel_subscribers_net_change BIGINT, channel_videos_published INT")

# Dimension tables and their keys.
DIMENSION_KEYS = {
    "dim_channel": ["channel_id"],
    "dim_video": ["video_id"],
    "dim_date": ["date_id"],
    "dim_content_length": ["content_length_category"],
}


def month_id(date_id: str = "date_id") -> Column:
    """``yyyymm`` of a ``yyyymmdd`` date key: the month a fact row is stored under."""
    return F.floor(F.col(date_id) / 100).cast("int")


def date_month_id(date_col: str) -> Column:
    """``yyyymm`` of a date column."""
    return F.floor(date_key(date_col) / 100).cast("int")


def month_days(first: int, last: int) -> tuple[dt.date, dt.date]:
    """The first day of month ``first`` and the last day of month ``last`` (``yyyymm``)."""
    year, month = divmod(last, 100)
    return (dt.date(*divmod(first, 100), 1),
            dt.date(year, month, monthrange(year, month)[1]))


# ---------------------------------------------------------------- work selection

def pending_work(eligible: DataFrame, ledger: DataFrame) -> DataFrame:
    """Eligible (chunk, video) pairs not yet finished.

    Removes every pair of a chunk with a ``merged`` ledger row, and pairs
    with their own ``done`` row.  Two anti joins on the ledger's keys.
    """
    merged = ledger.where(F.col("state") == "merged").select("channel_id", "chunk_key").distinct()
    done = (ledger.where(F.col("state") == "done")
            .select("channel_id", "chunk_key", "video_id").distinct())
    return (eligible.join(merged, ["channel_id", "chunk_key"], "left_anti")
            .join(done, ["channel_id", "chunk_key", "video_id"], "left_anti")
            .select(*eligible.columns))


def pending_chunks(chunks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Chunks without a ``merged`` ledger row."""
    merged = ledger.where(F.col("state") == "merged").select("channel_id", "chunk_key").distinct()
    return chunks.join(merged, ["channel_id", "chunk_key"], "left_anti")


def progress_rows(finished_videos: DataFrame, finished_chunks: DataFrame) -> DataFrame:
    """Ledger rows for finished work: ``done`` per video of a chunk, ``merged`` per chunk."""
    done = finished_videos.select("channel_id", "chunk_key", "video_id",
                                  F.lit("done").alias("state"))
    merged = finished_chunks.select("channel_id", "chunk_key",
                                    F.lit(None).cast("string").alias("video_id"),
                                    F.lit("merged").alias("state"))
    return done.unionByName(merged)


def record_progress(ledger: DataFrame, finished_videos: DataFrame,
                    finished_chunks: DataFrame) -> DataFrame:
    """The ledger with finished work added; recording the same work twice changes nothing."""
    return ledger.unionByName(progress_rows(finished_videos, finished_chunks)).distinct()


def _in_chunks(rows: DataFrame, chunks: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose date lies in one of their channel's chunks, with the chunk's key.

    Chunks are calendar months, so the range condition becomes an equi-join
    on (channel, month) plus a bounds check.
    """
    keyed = rows.withColumn("_month", F.trunc(date_col, "month"))
    bounds = chunks.select("channel_id", "chunk_key", "chunk_start", "chunk_end",
                           F.trunc("chunk_start", "month").alias("_month"))
    return (keyed.join(bounds, ["channel_id", "_month"])
            .where(F.col(date_col).between(F.col("chunk_start"), F.col("chunk_end")))
            .drop("_month", "chunk_start", "chunk_end"))


def video_months(reported: DataFrame, chunks: DataFrame, videos: DataFrame) -> DataFrame:
    """One row per reported video: the months of ``chunks`` for each channel that reported it.

    ``listed`` are the months for which ``videos`` lists the video.  ``first_day``
    and ``last_day`` bound the channel's chunks, which are calendar months clipped
    to one window.
    """
    month = date_month_id("chunk_start")
    open_months = chunks.groupBy("channel_id").agg(
        F.min("chunk_start").alias("first_day"), F.max("chunk_end").alias("last_day"),
        F.collect_set(month).alias("months"))
    listed = videos.join(chunks.select("channel_id", "chunk_key", month.alias("_month")),
                         ["channel_id", "chunk_key"]).groupBy("channel_id", "video_id").agg(
        F.collect_set("_month").alias("listed"))
    return (reported.join(open_months, "channel_id").join(listed, ["channel_id", "video_id"], "left")
            .groupBy("video_id").agg(F.collect_list(F.struct(
                "channel_id", "first_day", "last_day", "months",
                F.coalesce("listed", F.array().cast("array<int>")).alias("listed"))).alias("_work")))


def chunk_video_facts(daily_rows: DataFrame, reported: DataFrame, video_dim: DataFrame,
                      chunks: DataFrame, videos: DataFrame) -> DataFrame:
    """Fact rows of the given chunks.

    A row needs its date inside a chunk of its channel; when its values come
    from per-video reports, the video must also be listed for that chunk in
    ``videos`` (bulk-layout rows cover every video of the channel).
    ``reported`` holds the (video, channel) pairs of the rows' reports.  The
    chunks are brought to the videos, so daily rows, which are dealt out by
    video, are not shuffled again.
    """
    facts = vi.enrich_rows(daily_rows, video_dim).join(
        video_months(reported, chunks, videos), "video_id")
    month = month_id()
    taken = F.exists("_work", lambda w: (w["channel_id"] == F.col("channel_id"))
                     & F.col("date").between(w["first_day"], w["last_day"])
                     & F.array_contains(w["months"], month)
                     & (~F.col("per_video") | F.array_contains(w["listed"], month)))
    return facts.where(taken).select(*vi.VIDEO_FACT_COLUMNS)


def chunk_channel_facts(channel_daily: DataFrame, chunks: DataFrame) -> DataFrame:
    """Channel fact rows of the given chunks; ``channel_videos_published`` is NULL."""
    return _in_chunks(channel_daily, chunks).select(
        "channel_id", date_key("date").alias("date_id"), "channel_views",
        "channel_watch_time_hours", "channel_subscribers_gained", "channel_subscribers_lost",
        "channel_subscribers_net_change",
        F.lit(None).cast("int").alias("channel_videos_published"))


def upsert_video_daily(target: DataFrame, source: DataFrame) -> DataFrame:
    """Video facts upserted by (video_id, date_id); ``unique_views`` is insert-only."""
    return upsert(target, source, ["video_id", "date_id"], insert_only=["unique_views"])


def upsert_channel_daily(target: DataFrame, source: DataFrame) -> DataFrame:
    """Channel facts upserted by (channel_id, date_id); published videos are insert-only."""
    return upsert(target, source, ["channel_id", "date_id"],
                  insert_only=["channel_videos_published"])


def channel_fact_rows(channel_daily: DataFrame) -> DataFrame:
    """Channel daily metrics in the channel fact's shape (published videos left NULL)."""
    return channel_daily.select(
        "channel_id", date_key("date").alias("date_id"), "channel_views",
        "channel_watch_time_hours", "channel_subscribers_gained", "channel_subscribers_lost",
        "channel_subscribers_net_change",
        F.lit(None).cast("int").alias("channel_videos_published"))


# ---------------------------------------------------------------- the job

class VideoBackfill:
    """Backfill of one landing root into one warehouse."""

    def __init__(self, spark: SparkSession, landing_root: str, warehouse_root: str,
                 as_of: dt.date):
        self.spark = spark
        self.land = Landing(spark, landing_root)
        self.wh = Warehouse(spark, warehouse_root)
        self.as_of = as_of

    def upsert_dimensions(self) -> dict[str, DataFrame]:
        """Type-1 upsert of the channel, video, calendar and content-length dimensions."""
        videos = vi.video_dim(self.land.video_pages)
        fresh = {
            "dim_channel": vi.channel_dim(self.land.channel_responses),
            "dim_video": videos,
            "dim_date": cal.date_dim(videos, self.as_of),
            "dim_content_length": cal.content_length_dim(self.spark),
        }
        out = {}
        for name, source in fresh.items():
            self._merge(name, source, lambda t, s, n=name: upsert(t, s, DIMENSION_KEYS[n]))
            out[name] = self.wh.read(name)
        return out

    def _merge(self, name: str, source: DataFrame, merge) -> None:
        """Upsert ``source`` into table ``name``; a table with no version yet takes the
        source as it is (the sources built here hold each key once)."""
        if self.wh.exists(name):
            self.wh.write(name, merge(self.wh.read(name, source.schema), source))
        else:
            self.wh.write(name, source)

    def _merge_months(self, name: str, schema: str, source: DataFrame, merge,
                      months: list[int]) -> None:
        """Upsert ``source`` (rows of ``months`` only) into fact table ``name``.

        Only those months of the target are read, and only they are written,
        as the table's next version; every other month stays where it is.
        """
        if set(self.wh.month_versions(name)) & set(months):
            merged = merge(self.wh.read_months(name, schema, months), source)
            self.wh.write_months(name, merged.withColumn(MONTH, month_id()))
        else:
            # Stored by month already, the rows need not be gathered again.
            self.wh.write(name, source.withColumn(MONTH, month_id()), partition_by=[MONTH])

    def plan(self, dims: dict[str, DataFrame], chunk_filter: Column | None = None):
        """Chunks, eligible videos and the pending part of both."""
        windows = cal.backfill_window(dims["dim_channel"], dims["dim_video"], self.as_of)
        chunks = cal.month_chunks(windows)
        if chunk_filter is not None:
            chunks = chunks.where(chunk_filter)
        eligible = cal.eligible_videos(chunks, dims["dim_video"], self.as_of)
        ledger = self.wh.read_appended(LEDGER, LEDGER_SCHEMA)
        return chunks, eligible, pending_chunks(chunks, ledger), pending_work(eligible, ledger), \
            ledger

    def run(self, chunk_filter: Column | None = None) -> DataFrame:
        """Run (or resume) the backfill; returns the video fact table afterwards.

        ``chunk_filter`` restricts the chunks this run may take on (for
        example ``chunk_end < '2025-01-01'``); omitted, every chunk is done.
        """
        dims = self.upsert_dimensions()
        _, _, todo_chunks, todo_videos, _ = self.plan(dims, chunk_filter)
        todo_chunks = todo_chunks.cache()
        # Chunks are calendar months, so this list is bounded by the calendar.
        months = sorted(r[0] for r in todo_chunks.select(date_month_id("chunk_start"))
                        .distinct().collect())
        if months:
            fresh = self._stage_months(dims["dim_video"], todo_chunks, todo_videos, months)
            for batch in self.batches(fresh, months):
                self.merge_months(fresh, batch)
        todo_chunks.unpersist()
        return self.wh.read(VIDEO_FACTS, VIDEO_FACT_SCHEMA)

    def _stage_months(self, video_dim: DataFrame, chunks: DataFrame, videos: DataFrame,
                      months: list[int]) -> Warehouse:
        """Compute the facts and ledger rows of pending chunks once, stored by month.

        Report rows outside the range of the pending months are dropped
        before they are shuffled.
        """
        fresh = Warehouse(self.spark, run_dir(self.spark, "backfill-months"))
        pages = self.land.report_pages
        pending = month_days(months[0], months[-1])
        facts = {
            VIDEO_FACTS: chunk_video_facts(vi.video_daily_rows(pages, pending),
                                           vi.reported_videos(pages), video_dim, chunks, videos),
            CHANNEL_FACTS: chunk_channel_facts(vi.channel_daily_metrics(pages, pending),
                                               chunks),
        }
        for name, rows in facts.items():
            fresh.write_months(name, rows.withColumn(MONTH, month_id()))
        # A chunk's key starts with its first day.
        first_day = F.to_date(F.substring("chunk_key", 1, 10))
        fresh.write(LEDGER, progress_rows(videos, chunks).withColumn("_day", first_day)
                    .withColumn(MONTH, date_month_id("_day")).drop("_day"))
        return fresh

    def batches(self, fresh: Warehouse, months: list[int]) -> list[list[int]]:
        """Split months, oldest first, into runs of at most ``BATCH_ROWS`` staged fact rows."""
        stored = fresh.read(VIDEO_FACTS, f"{VIDEO_FACT_SCHEMA}, {MONTH} INT")
        rows = {r[0]: r[1] for r in stored.groupBy(month_id()).count().collect()}
        out, total = [[]], 0
        for month in months:
            total += rows.get(month, 0)
            if out[-1] and total > BATCH_ROWS:
                out.append([])
                total = rows.get(month, 0)
            out[-1].append(month)
        return out

    def merge_months(self, fresh: Warehouse, months: list[int]) -> None:
        """Upsert the facts of some months from ``fresh``, then record their work as finished.

        A run that stops between batches keeps all batches merged so far.
        """
        for name, schema, merge in ((VIDEO_FACTS, VIDEO_FACT_SCHEMA, upsert_video_daily),
                                    (CHANNEL_FACTS, CHANNEL_FACT_SCHEMA, upsert_channel_daily)):
            busy = sorted(set(months) & set(fresh.month_versions(name)))
            if busy:
                self._merge_months(name, schema, fresh.read_months(name, schema, busy), merge, busy)
        # Pending work excludes recorded work, so these rows are all new.
        work = fresh.read(LEDGER).where(F.col(MONTH).isin(months)).drop(MONTH)
        self.wh.append(LEDGER, work)
