"""Named tables over a landing root: each function takes ``(spark, root)``.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
These functions fix the default parameters of the jobs (the as-of day, the
email ``since`` instant, the snapshot pull time) and wire the plans together,
so a caller can ask for any table by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plumline.plans import calendar as cal
from plumline.plans import email as em
from plumline.plans import audience, load_audit, refetch, scorecard
from plumline.plans import social as so
from plumline.plans import video as vi
from plumline.sources.landed import Landing

# The day the landed data runs to; backfill windows and calendars end here.
AS_OF = dt.date(2026, 1, 10)
# Email campaigns count from this instant on.
EMAIL_SINCE = em.DEFAULT_SINCE
# Email calendar range.
EMAIL_CALENDAR_START = dt.date(2025, 1, 1)
# Pull time stamped on public snapshots.
PULLED_AT = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
# Size of the public recent-uploads snapshot.
RECENT_UPLOADS = 25
# Default slice of the report: spring 2025, core metrics.
SLICE_START, SLICE_END = dt.date(2025, 3, 1), dt.date(2025, 5, 31)
# Dashboard overview range: the report years.
OVERVIEW_START, OVERVIEW_END = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


# ---------------------------------------------------------------- email

class EmailMart:
    """The email mart's tables for one landing root, sharing intermediate plans."""

    def __init__(self, spark: SparkSession, root: str, since: dt.datetime = EMAIL_SINCE,
                 calendar_end: dt.date = AS_OF):
        self.spark = spark
        self.land = Landing(spark, root)
        self.since = since
        self.calendar_end = calendar_end

    def list_sequence(self) -> DataFrame:
        return em.list_sequence(self.land.audience_lists)

    def audience_dim(self) -> DataFrame:
        return em.audience_dim(self.land.audience_lists, self.list_sequence())

    def passed(self) -> DataFrame:
        return em.sent_since(em.campaign_sequence(self.land.campaign_pages, self.since))

    def metric_rows(self) -> DataFrame:
        return em.report_metric_rows(self.passed(), self.land.campaign_reports,
                                     em.audience_keys(self.audience_dim()))

    def user_dim(self) -> DataFrame:
        return em.user_dim(self.land.email_accounts)

    def campaign_dim(self) -> DataFrame:
        return em.campaign_dim(self.land.campaign_pages, passed=self.passed())

    def audience_growth_monthly(self) -> DataFrame:
        return em.audience_growth_monthly(self.land.audience_lists, self.land.growth_pages,
                                          self.list_sequence())

    def campaign_report_metrics(self) -> DataFrame:
        return em.campaign_report_metrics(self.metric_rows())

    def campaign_monthly(self) -> DataFrame:
        return em.campaign_monthly(self.campaign_report_metrics())

    def campaign_rank_monthly(self) -> DataFrame:
        return em.campaign_rank_monthly(self.campaign_monthly())

    def campaign_rates_monthly(self) -> DataFrame:
        return em.campaign_rates_monthly(self.metric_rows())

    def email_date_dim(self) -> DataFrame:
        return cal.email_date_dim(self.spark, EMAIL_CALENDAR_START, self.calendar_end)


def user_dim(spark: SparkSession, root: str) -> DataFrame:
    """Email accounts with name and address."""
    return EmailMart(spark, root).user_dim()


def audience_dim(spark: SparkSession, root: str) -> DataFrame:
    """Mailing lists with positional surrogate ids."""
    return EmailMart(spark, root).audience_dim()


def campaign_dim(spark: SparkSession, root: str) -> DataFrame:
    """Sent campaigns since 2025 with positional surrogate ids."""
    return EmailMart(spark, root).campaign_dim()


def audience_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly audience growth per list."""
    return EmailMart(spark, root).audience_growth_monthly()


def campaign_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sent campaigns joined to their first report and audience."""
    return EmailMart(spark, root).campaign_report_metrics()


def campaign_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly campaign rollup per account and audience."""
    return EmailMart(spark, root).campaign_monthly()


def campaign_rank_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top/bottom-ten audiences on seven email metrics."""
    return EmailMart(spark, root).campaign_rank_monthly()


def campaign_rates_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-grain monthly fact with delivered-based ratios."""
    return EmailMart(spark, root).campaign_rates_monthly()


def campaign_grain_rank_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top/bottom-ten campaigns on seven email metrics."""
    return em.campaign_grain_rank_monthly(EmailMart(spark, root).campaign_rates_monthly())


def campaign_send_timing(spark: SparkSession, root: str) -> DataFrame:
    """Email performance by UTC send weekday and hour."""
    return em.campaign_send_timing(EmailMart(spark, root).metric_rows())


def audience_campaign_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Audience growth beside campaign results per month."""
    mart = EmailMart(spark, root)
    return em.audience_campaign_monthly(mart.audience_growth_monthly(), mart.campaign_monthly())


def campaign_list_health(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unsubscribed and cleaned shares of each list, beside sends per subscriber."""
    mart = EmailMart(spark, root)
    return em.campaign_list_health(mart.audience_growth_monthly(), mart.campaign_monthly(),
                                   mart.audience_dim())


def subject_word_performance(spark: SparkSession, root: str) -> DataFrame:
    """Open and click rates by the words of subject lines, per account."""
    mart = EmailMart(spark, root)
    return em.subject_word_performance(mart.passed(), mart.land.campaign_reports)


# ---------------------------------------------------------------- video

def _published(land: Landing) -> DataFrame:
    """Each video's channel and publish date."""
    return vi.video_dim(land.video_pages, ["publish_date"])


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed analytics reports, one row per report row and metric."""
    return vi.report_rows(Landing(spark, root).report_pages)


def report_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Report pages that a backfill still has to fetch."""
    return refetch.report_refetch_list(Landing(spark, root).report_pages)


def slice_report(spark: SparkSession, root: str) -> DataFrame:
    """Core report rows of the busiest channel for spring 2025."""
    pages = Landing(spark, root).report_pages
    return vi.slice_report(pages, vi.busiest_channel(pages),
                           SLICE_START, SLICE_END, "core")


def video_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily metrics per video and day."""
    return vi.video_daily_metrics(Landing(spark, root).report_pages)


def channel_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily metrics per channel and day, from channel reports."""
    return vi.channel_daily_metrics(Landing(spark, root).report_pages)


def video_dim(spark: SparkSession, root: str) -> DataFrame:
    """Video dimension from the newest descriptions."""
    return vi.video_dim(Landing(spark, root).video_pages)


def channel_dim(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension from the newest non-empty lookups."""
    return vi.channel_dim(Landing(spark, root).channel_responses)


def enrich_video_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily video fact rows with date key, length bucket and live flag."""
    land = Landing(spark, root)
    return vi.enrich_video_facts(vi.video_daily_metrics(land.report_pages),
                                 vi.video_dim(land.video_pages, ["duration_seconds", "is_live"]))


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Report values that later landings restated."""
    return vi.report_restatements(
        vi.report_days(Landing(spark, root).report_pages).selectExpr("*", "inline(metrics)"))


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed report rows that fail validation, with a reason.

    Runs the validation job into a fresh warehouse in the shared folder: the
    quarantined rows go to their own table and only clean report rows are
    staged.  Returns the quarantine table.
    """
    from plumline.session import run_dir
    from plumline.sources.warehouse import Warehouse
    wh = Warehouse(spark, run_dir(spark, "report-validation"))
    pages = Landing(spark, root).report_pages
    wh.write("report_quarantine", vi.landing_quarantine(pages))
    quarantine = wh.read("report_quarantine")
    wh.write("report_rows_staged", vi.passed_report_rows(pages, quarantine))
    return quarantine


def channel_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Public channel snapshot with zero-filled counts."""
    return vi.channel_snapshot(Landing(spark, root).channel_responses, PULLED_AT)


def resolve_channels(spark: SparkSession, root: str) -> DataFrame:
    """Asked handles resolved to channels and uploads playlists.

    Handles that stay unresolved are also written to an error table.
    """
    from plumline.session import run_dir
    from plumline.sources.warehouse import Warehouse
    land = Landing(spark, root)
    wh = Warehouse(spark, run_dir(spark, "resolve-channels"))
    wh.write("channels", vi.resolve_channels(land.channel_responses, land.handle_searches))
    wh.write("unresolved_handles", vi.unresolved_handles(wh.read("channels")))
    return wh.read("channels")


def playlist_video_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's uploads once, in first-seen order."""
    return vi.playlist_video_ids(Landing(spark, root).playlist_pages)


def recent_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The first 25 playlist items of each channel."""
    return vi.recent_uploads(Landing(spark, root).playlist_pages, RECENT_UPLOADS)


def newest_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's five newest videos."""
    return vi.newest_videos(Landing(spark, root).video_pages)


def public_snapshot_videos(spark: SparkSession, root: str) -> DataFrame:
    """Recent uploads of every resolved channel, described (the snapshot's video table)."""
    land = Landing(spark, root)
    resolved = vi.resolve_channels(land.channel_responses, land.handle_searches)
    channels = resolved.where(resolved.channel_id.isNotNull()).select("channel_id").distinct()
    uploads = vi.recent_uploads(land.playlist_pages, RECENT_UPLOADS).join(channels, "channel_id")
    return vi.video_snapshot(uploads, land.video_pages)


def videos_published_daily(spark: SparkSession, root: str) -> DataFrame:
    """Videos published per channel and day."""
    return vi.videos_published_daily(_published(Landing(spark, root)))


def video_launch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views of each video's first 7 and 28 days, beside its channel's median launch."""
    land = Landing(spark, root)
    return vi.video_launch_performance(vi.video_daily_metrics(land.report_pages), _published(land))


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views and engagement by video tag and channel."""
    land = Landing(spark, root)
    return vi.tag_performance(vi.video_daily_metrics(land.report_pages), land.video_pages)


def video_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime totals per video."""
    land = Landing(spark, root)
    return vi.video_lifetime_totals(vi.video_daily_metrics(land.report_pages),
                                    vi.video_dim(land.video_pages, ["title", "publish_date"]))


def channel_video_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Channel-reported daily views against summed video views."""
    pages = Landing(spark, root).report_pages
    return vi.channel_video_reconciliation(vi.channel_daily_metrics(pages),
                                           vi.video_daily_metrics(pages))


def channel_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly channel summary."""
    land = Landing(spark, root)
    pages = land.report_pages
    return vi.channel_monthly_summary(vi.channel_daily_metrics(pages),
                                      vi.video_daily_metrics(pages), _published(land))


def video_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly top/bottom-ten videos per channel on seven metrics."""
    return vi.video_rank_weekly(enrich_video_facts(spark, root))


def video_rank_weekly_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Weekly top/bottom-ten videos per channel among videos of like length."""
    return vi.video_rank_weekly(enrich_video_facts(spark, root), within=["content_length_category"])


def report_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed report rows by what became of them: loaded, superseded, or dropped and why."""
    return load_audit.report_load_audit(Landing(spark, root).report_pages)


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily-views median and 90th percentile per channel."""
    return vi.approx_view_quantiles(video_daily_metrics(spark, root))


def approx_active_videos(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct videos with views per month."""
    return vi.approx_active_videos(video_daily_metrics(spark, root))


# ---------------------------------------------------------------- calendar and backfill range

def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over the video backfill range."""
    return cal.date_dim(_published(Landing(spark, root)), AS_OF)


def backfill_window(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's backfill range."""
    land = Landing(spark, root)
    return cal.backfill_window(vi.channel_dim(land.channel_responses), _published(land), AS_OF)


def month_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month chunks of each channel's backfill range."""
    return cal.month_chunks(backfill_window(spark, root))


def eligible_videos(spark: SparkSession, root: str) -> DataFrame:
    """Chunks paired with the videos already published by their last day."""
    land = Landing(spark, root)
    videos = _published(land)
    chunks = cal.month_chunks(cal.backfill_window(vi.channel_dim(land.channel_responses),
                                                  videos, AS_OF))
    return cal.eligible_videos(chunks, videos, AS_OF)


# ---------------------------------------------------------------- social and outreach

def linkedin_post_daily(spark: SparkSession, root: str) -> DataFrame:
    """Professional-network daily post metrics."""
    return so.linkedin_post_daily(Landing(spark, root).social_metrics)


def linkedin_account_daily(spark: SparkSession, root: str) -> DataFrame:
    """Professional-network daily account followers."""
    return so.linkedin_account_daily(Landing(spark, root).social_metrics)


def linkedin_post_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Professional-network weekly post leaderboards."""
    return so.linkedin_post_rank_weekly(linkedin_post_daily(spark, root))


def linkedin_account_dim(spark: SparkSession, root: str) -> DataFrame:
    """Professional-network account dimension."""
    return so.linkedin_account_dim(Landing(spark, root).social_metrics)


def linkedin_content_dim(spark: SparkSession, root: str) -> DataFrame:
    """Professional-network content dimension."""
    return so.linkedin_content_dim(Landing(spark, root).social_metrics)


def facebook_post_daily(spark: SparkSession, root: str) -> DataFrame:
    """Social-network daily page-post metrics."""
    return so.facebook_post_daily(Landing(spark, root).social_metrics)


def facebook_page_daily(spark: SparkSession, root: str) -> DataFrame:
    """Social-network daily page followers."""
    return so.facebook_page_daily(Landing(spark, root).social_metrics)


def facebook_post_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Social-network weekly post leaderboards."""
    return so.facebook_post_rank_weekly(facebook_post_daily(spark, root))


def outreach_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily outreach activity with rates."""
    return so.outreach_campaign_daily(Landing(spark, root).outreach_activity)


def outreach_account_dim(spark: SparkSession, root: str) -> DataFrame:
    """Outreach account dimension."""
    return so.outreach_account_dim(Landing(spark, root).outreach_activity)


def outreach_campaign_dim(spark: SparkSession, root: str) -> DataFrame:
    """Outreach campaign dimension."""
    return so.outreach_campaign_dim(Landing(spark, root).outreach_activity)


def outreach_campaign_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly outreach campaign leaderboards."""
    return so.outreach_campaign_rank_weekly(outreach_campaign_daily(spark, root))


def cross_platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """One daily overview across video, social, email and outreach."""
    land = Landing(spark, root)
    social = land.social_metrics
    return so.cross_platform_daily(
        spark, OVERVIEW_START, OVERVIEW_END,
        vi.channel_daily_metrics(land.report_pages),
        so.linkedin_post_daily(social), so.facebook_post_daily(social),
        EmailMart(spark, root).metric_rows(),
        so.outreach_campaign_daily(land.outreach_activity))


def platform_kpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly key figures of every account on every platform, beside the month before."""
    land = Landing(spark, root)
    social = land.social_metrics
    return scorecard.platform_kpi_monthly(
        vi.channel_daily_metrics(land.report_pages), EmailMart(spark, root).campaign_report_metrics(),
        so.linkedin_post_daily(social), so.linkedin_account_daily(social),
        so.facebook_post_daily(social), so.facebook_page_daily(social),
        so.outreach_campaign_daily(land.outreach_activity))


def total_audience_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Audience of each platform month by month, with every account's last known size."""
    land = Landing(spark, root)
    return audience.total_audience_monthly(
        land.channel_responses, EmailMart(spark, root).audience_growth_monthly(),
        so.linkedin_account_daily(land.social_metrics), so.facebook_page_daily(land.social_metrics), AS_OF)


# ---------------------------------------------------------------- jobs that write tables
#
# These run a job into a fresh folder inside the cluster's shared folder
# (``spark.checkpoint.dir``) and return the table the job leaves behind.

def video_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Full video backfill from an empty warehouse; returns the video fact table."""
    from plumline.plans.backfill import VideoBackfill
    from plumline.session import run_dir
    return VideoBackfill(spark, root, run_dir(spark, "video-backfill"), AS_OF).run()


def record_progress(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's progress ledger after a complete run from an empty ledger."""
    from plumline.plans.backfill import LEDGER, LEDGER_SCHEMA, VideoBackfill
    from plumline.session import run_dir
    job = VideoBackfill(spark, root, run_dir(spark, "video-backfill"), AS_OF)
    job.run()
    return job.wh.read_appended(LEDGER, LEDGER_SCHEMA)


def email_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven email-mart tables of one landing root, by export name."""
    mart = EmailMart(spark, root)
    return {"user_dim": mart.user_dim(), "email_date_dim": mart.email_date_dim(),
            "audience_dim": mart.audience_dim(), "campaign_dim": mart.campaign_dim(),
            "audience_growth_monthly": mart.audience_growth_monthly(),
            "campaign_monthly": mart.campaign_monthly(),
            "campaign_rank_monthly": mart.campaign_rank_monthly()}


def export_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of an email export run per account."""
    mart = EmailMart(spark, root)
    from pyspark.sql import functions as F
    seq_lists = mart.list_sequence().groupBy("user_id").agg(F.count(F.lit(1)).alias("lists"))
    seq = em.campaign_sequence(mart.land.campaign_pages, mart.since)
    campaigns = seq.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("campaigns_pulled_total"),
        F.count("passed_position").alias("campaigns_after_filter"),
        F.count(F.when(F.col("passed_position").isNotNull()
                       & F.expr("c.id IS NOT NULL AND c.id != ''"), 1)).alias("_with_id"))
    reports = mart.campaign_report_metrics().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reports_ok"))

    def rows(df, name):
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    out = mart.user_dim().select("user_id")
    for part in (seq_lists, campaigns, reports,
                 rows(mart.audience_growth_monthly(), "audience_monthly_rows"),
                 rows(mart.campaign_monthly(), "campaign_monthly_rows"),
                 rows(mart.campaign_rank_monthly(), "rank_rows")):
        out = out.join(part, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    counted = out.select(
        "user_id", *[F.coalesce(c, zero).alias(c) for c in
                     ["lists", "campaigns_pulled_total", "campaigns_after_filter",
                      "reports_ok"]],
        (F.coalesce("_with_id", zero) - F.coalesce("reports_ok", zero)).alias("reports_missing"),
        *[F.coalesce(c, zero).alias(c) for c in
          ["audience_monthly_rows", "campaign_monthly_rows", "rank_rows"]])
    # The email calendar holds one row per day of its range, both ends included.
    days = max(0, (mart.calendar_end - EMAIL_CALENDAR_START).days + 1)
    return counted.withColumn("dim_date_rows", F.lit(days).cast("bigint"))


def email_export(spark: SparkSession, root: str) -> DataFrame:
    """Email export job: write the seven tables as CSV under a run tag; rows per account."""
    from plumline.plans import export as ex
    from plumline.session import run_dir
    tables = email_tables(spark, root)
    folder = ex.export_email_mart(tables, run_dir(spark, "email-export"), ex.run_tag())
    ex.write_csv_table(export_counts(spark, root), f"{folder}/_export_counts")
    written = {n: ex.read_csv_table(spark, f"{folder}/{n}", ex.EMAIL_TABLE_SCHEMAS[n])
               for n in ex.EMAIL_TABLES}
    return ex.row_counts(written, tables["user_dim"], "email_date_dim")


def email_warehouse_reload(spark: SparkSession, root: str) -> DataFrame:
    """Export the email mart, reload every table; returns the reloaded campaign rollup."""
    from plumline.plans import export as ex
    from plumline.session import run_dir
    base = run_dir(spark, "email-reload")
    folder = ex.export_email_mart(email_tables(spark, root), f"{base}/export", ex.run_tag())
    return ex.reload_email_warehouse(spark, folder, f"{base}/warehouse")["campaign_monthly"]


def latest_report_values_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed reports into the newest value per report value key."""
    from plumline.session import run_dir
    from plumline.streaming.landed import latest_report_values_stream as run
    base = run_dir(spark, "report-values-stream")
    return run(spark, root, f"{base}/warehouse", f"{base}/checkpoint")


def social_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream social export rows into the newest row per account or post day."""
    from plumline.session import run_dir
    from plumline.streaming.landed import social_daily_stream as run
    base = run_dir(spark, "social-stream")
    return run(spark, root, f"{base}/warehouse", f"{base}/checkpoint")


def social_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all social and outreach tables; returns their row counts per account."""
    from plumline.plans.social_load import SocialLoad
    from plumline.session import run_dir
    return SocialLoad(spark, root, run_dir(spark, "social-warehouse")).run()


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Restartable incremental refresh of the daily facts; returns the video fact table."""
    from plumline.session import run_dir
    from plumline.streaming.landed import daily_refresh as run
    base = run_dir(spark, "daily-refresh")
    return run(spark, root, f"{base}/warehouse", f"{base}/checkpoint")


def public_snapshot_job(spark: SparkSession, root: str, out_root: str,
                        warehouse_root: str) -> DataFrame:
    """Public snapshot job: resolve handles, snapshot channels and their recent uploads,
    write both as CSV (newest video first) and stage both tables.

    Unresolved handles are written to an errors folder beside the snapshot.
    Returns the video snapshot.
    """
    from plumline.plans import export as ex
    from plumline.sources.warehouse import Warehouse
    land = Landing(spark, root)
    resolved = vi.resolve_channels(land.channel_responses, land.handle_searches)
    channels = resolved.where(resolved.channel_id.isNotNull()).select("channel_id").distinct()
    snapshot = vi.channel_snapshot(land.channel_responses, PULLED_AT)
    snapshot = snapshot.join(channels, "channel_id", "left_semi").select(*snapshot.columns)
    videos = public_snapshot_videos(spark, root)
    tag = ex.run_tag()
    ex.write_csv_table(snapshot, f"{out_root}/{tag}/channel_snapshot")
    ex.write_csv_table(videos.orderBy(videos.published_at.desc_nulls_last(), "video_id"),
                       f"{out_root}/{tag}/video_snapshot")
    ex.write_csv_table(vi.unresolved_handles(resolved), f"{out_root}/{tag}/unresolved_handles")
    staging = Warehouse(spark, f"{warehouse_root}/staging")
    staging.write("channel_snapshot", snapshot)
    staging.write("video_snapshot", videos)
    return staging.read("video_snapshot")


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows breaking declared rules, over the tables built from the landings.

    The tables are first written to a warehouse in the shared folder, so each
    is computed once however many rules read it.
    """
    from plumline.plans import backfill as bf
    from plumline.plans import quality as qa
    from plumline.session import run_dir
    from plumline.sources.warehouse import Warehouse
    land = Landing(spark, root)
    videos = vi.video_dim(land.video_pages)
    pages = land.report_pages
    tables = {
        "dim_date": cal.date_dim(videos, AS_OF),
        "dim_channel": vi.channel_dim(land.channel_responses),
        "dim_video": videos,
        "dim_content_length": cal.content_length_dim(spark),
        "fact_youtube_video_daily": vi.enrich_video_facts(vi.video_daily_metrics(pages), videos),
        "fact_youtube_channel_daily": bf.channel_fact_rows(vi.channel_daily_metrics(pages)),
        **email_tables(spark, root),
        "linkedin_account_dim": so.linkedin_account_dim(land.social_metrics),
        "linkedin_content_dim": so.linkedin_content_dim(land.social_metrics),
        "linkedin_account_daily": so.linkedin_account_daily(land.social_metrics),
        "linkedin_post_daily": so.linkedin_post_daily(land.social_metrics),
        "facebook_page_daily": so.facebook_page_daily(land.social_metrics),
        "facebook_post_daily": so.facebook_post_daily(land.social_metrics),
        "outreach_account_dim": so.outreach_account_dim(land.outreach_activity),
        "outreach_campaign_dim": so.outreach_campaign_dim(land.outreach_activity),
        "outreach_campaign_daily": so.outreach_campaign_daily(land.outreach_activity),
    }
    wh = Warehouse(spark, run_dir(spark, "constraint-check"))
    for name, df in tables.items():
        wh.write(name, df)
    boards = {
        "video_rank_weekly": vi.video_rank_weekly(wh.read("fact_youtube_video_daily")),
        "linkedin_post_rank_weekly": so.linkedin_post_rank_weekly(wh.read("linkedin_post_daily")),
        "facebook_post_rank_weekly": so.facebook_post_rank_weekly(wh.read("facebook_post_daily")),
        "outreach_campaign_rank_weekly": so.outreach_campaign_rank_weekly(
            wh.read("outreach_campaign_daily")),
    }
    for name, df in boards.items():
        wh.write(name, df)
    return qa.constraint_violations({name: wh.read(name) for name in [*tables, *boards]})


def public_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Public snapshot job run into a fresh folder; returns the staged video snapshot."""
    from plumline.session import run_dir
    base = run_dir(spark, "public-snapshot")
    return public_snapshot_job(spark, root, f"{base}/export", f"{base}/warehouse")
