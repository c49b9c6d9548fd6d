"""Social-network and outreach exports: daily facts, dimensions and weekly boards.

The exports are typed daily rows that may land again with revised numbers,
so every table starts from the newest landing per natural key.  Post,
account and campaign ids are stable across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import (date_key, key_date, nonzero_ratio, week_start_key,
                                        whole_number)
from plumline.operators.latest import latest_by
from plumline.operators.ranking import two_sided_ranks
from plumline.plans.calendar import calendar_days

SOCIAL_RANK_METRICS = ["impressions", "engagements_total", "engagement_rate", "clicks", "reach"]
OUTREACH_RANK_METRICS = ["response_rate", "invites_accepted", "positive_replies",
                         "negative_replies"]


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _rows(social: DataFrame, platform: str, grain: str) -> DataFrame:
    return social.where((F.col("platform") == platform) & (F.col("grain") == grain))


def _date_of(date_id: str = "date_id"):
    return key_date(date_id)


def _week_id(date_id: str = "date_id"):
    return week_start_key(date_id)


# ---------------------------------------------------------------- professional network

def linkedin_post_daily(social: DataFrame) -> DataFrame:
    """Daily post metrics with ``engagements_total`` (NULL parts count as 0)."""
    latest = latest_by(_rows(social, "linkedin", "post"), ["post_ext_id", "metric_date"])
    comments = whole_number("comments")
    return latest.select(
        "account_ext_id", "post_ext_id", date_key("metric_date").alias("date_id"),
        "impressions", "reach", "clicks", "likes", comments.alias("comments"), "shares",
        "reposts",
        (_zero("likes") + F.coalesce(comments, F.lit(0)) + _zero("shares") + _zero("reposts")
         + _zero("clicks")).alias("engagements_total"),
        "profile_views_from_post")


def _follower_daily(social: DataFrame, platform: str) -> DataFrame:
    latest = latest_by(_rows(social, platform, "account"), ["account_ext_id", "metric_date"])
    prev = F.lag("followers_total").over(
        Window.partitionBy("account_ext_id").orderBy("metric_date"))
    return latest.select("account_ext_id", "metric_date", "followers_total", "profile_views",
                         (F.col("followers_total") - prev).alias("net_change"))


def linkedin_account_daily(social: DataFrame) -> DataFrame:
    """Daily followers, change against the previous observed day, and profile views."""
    return _follower_daily(social, "linkedin").select(
        "account_ext_id", date_key("metric_date").alias("date_id"), "followers_total",
        F.col("net_change").alias("followers_net_change"), "profile_views")


def _weekly_board(daily: DataFrame, owner: str, post: str, cols: dict[str, str],
                  keep: int) -> DataFrame:
    weekly = daily.withColumn("week_start_date_id", _week_id())
    rolled = weekly.groupBy(owner, "week_start_date_id", post).agg(
        *[F.sum(src).alias(name) for name, src in cols.items()])
    rolled = rolled.withColumn("engagement_rate",
                               nonzero_ratio("engagements_total", "impressions"))
    ranked = two_sided_ranks(rolled, [owner, "week_start_date_id"], [post],
                             SOCIAL_RANK_METRICS, keep)
    return ranked.select(owner, "week_start_date_id", post, "metric_name", "metric_value",
                         "rank_desc", "rank_asc")


def linkedin_post_rank_weekly(daily: DataFrame, keep: int = 10) -> DataFrame:
    """Weekly top and bottom ``keep`` posts per account on five metrics."""
    return _weekly_board(daily, "account_ext_id", "post_ext_id",
                         {"impressions": "impressions", "engagements_total": "engagements_total",
                          "clicks": "clicks", "reach": "reach"}, keep)


def _generated_keys(df: DataFrame, ext_id: str, name: str) -> DataFrame:
    """A stable generated key per external id: its 64-bit xxHash.

    The same external id always gets the same key, in every run and every
    partition, so facts keyed on it stay joinable across reloads; no global
    ordering (a single-task window) is needed.
    """
    return df.withColumn(name, F.xxhash64(F.col(ext_id)))


def _account_dim(rows: DataFrame) -> DataFrame:
    """Generated ``account_id`` and newest name per external account id."""
    latest = latest_by(rows.where(F.col("account_ext_id").isNotNull()), ["account_ext_id"],
                       columns=["account_name"])
    return _generated_keys(latest, "account_ext_id", "account_id").select(
        "account_id", "account_ext_id", "account_name")


def linkedin_account_dim(social: DataFrame) -> DataFrame:
    """Account dimension from account and post rows; no export carries the URL."""
    return _account_dim(social.where(F.col("platform") == "linkedin")).withColumn(
        "account_url", F.lit(None).cast("string"))


def linkedin_content_dim(social: DataFrame) -> DataFrame:
    """Post dimension: generated ``content_id`` per external post id, newest title and URL."""
    latest = latest_by(_rows(social, "linkedin", "post").where(F.col("post_ext_id").isNotNull()),
                       ["post_ext_id"], columns=["account_ext_id", "post_title", "post_url"])
    keyed = _generated_keys(latest, "post_ext_id", "content_id")
    return keyed.select("content_id", "post_ext_id", "account_ext_id",
                        F.col("post_title").alias("title"), F.col("post_url").alias("url"),
                        F.lit(None).cast("string").alias("description"))


# ---------------------------------------------------------------- social network pages

def facebook_post_daily(social: DataFrame) -> DataFrame:
    """Daily page-post metrics; comments read from text; engagements sum NULLs as 0."""
    latest = latest_by(_rows(social, "facebook", "post"), ["post_ext_id", "metric_date"])
    comments = whole_number("comments")
    return latest.select(
        F.col("account_ext_id").alias("page_ext_id"), "post_ext_id",
        date_key("metric_date").alias("date_id"),
        F.col("impressions").alias("post_impressions"), F.col("reach").alias("post_reach"),
        F.col("clicks").alias("post_clicks"), F.col("reactions").alias("post_reactions_total"),
        comments.alias("post_comments"), F.col("shares").alias("post_shares"),
        (_zero("reactions") + F.coalesce(comments, F.lit(0)) + _zero("shares")
         + _zero("clicks")).alias("post_engagements_total"))


def facebook_page_daily(social: DataFrame) -> DataFrame:
    """Daily page followers, change against the previous observed day, and profile views."""
    return _follower_daily(social, "facebook").select(
        F.col("account_ext_id").alias("page_ext_id"), date_key("metric_date").alias("date_id"),
        F.col("followers_total").alias("page_followers_total"),
        F.col("net_change").alias("page_followers_netchange"), "profile_views")


def facebook_post_rank_weekly(daily: DataFrame, keep: int = 10) -> DataFrame:
    """Weekly top and bottom ``keep`` posts per page on five metrics."""
    return _weekly_board(daily, "page_ext_id", "post_ext_id",
                         {"impressions": "post_impressions",
                          "engagements_total": "post_engagements_total",
                          "clicks": "post_clicks", "reach": "post_reach"}, keep)


# ---------------------------------------------------------------- outreach

OUTREACH_COUNTS = ["invites_sent", "invites_accepted", "messages_sent", "messages_responded",
                   "profiles_viewed", "positive_replies", "negative_replies"]


def outreach_campaign_daily(activity: DataFrame) -> DataFrame:
    """Daily outreach activity with acceptance and response rates."""
    latest = latest_by(activity, ["campaign_ext_id", "activity_date"])
    return latest.select(
        "account_ext_id", "campaign_ext_id", date_key("activity_date").alias("date_id"),
        *OUTREACH_COUNTS,
        nonzero_ratio("invites_accepted", "invites_sent").alias("acceptance_rate"),
        nonzero_ratio("messages_responded", "messages_sent").alias("response_rate"))


def outreach_account_dim(activity: DataFrame) -> DataFrame:
    """Outreach account dimension."""
    return _account_dim(activity)


def outreach_campaign_dim(activity: DataFrame) -> DataFrame:
    """Campaign dimension: generated ``campaign_id``, newest name, status and date keys."""
    latest = latest_by(activity, ["campaign_ext_id"],
                       columns=["account_ext_id", "campaign_name", "campaign_status",
                                "campaign_start", "campaign_end"])
    keyed = _generated_keys(latest, "campaign_ext_id", "campaign_id")
    return keyed.select("campaign_id", "campaign_ext_id", "account_ext_id", "campaign_name",
                        F.col("campaign_status").alias("status"),
                        date_key("campaign_start").alias("start_date_id"),
                        date_key("campaign_end").alias("end_date_id"))


def outreach_campaign_rank_weekly(daily: DataFrame, keep: int = 10) -> DataFrame:
    """Weekly top and bottom ``keep`` campaigns per account on four metrics.

    The response rate is a ratio of weekly sums.
    """
    weekly = daily.withColumn("week_start_date_id", _week_id())
    keys = ["account_ext_id", "week_start_date_id", "campaign_ext_id"]
    rolled = weekly.groupBy(*keys).agg(
        F.sum("messages_responded").alias("_responded"), F.sum("messages_sent").alias("_sent"),
        F.sum("invites_accepted").alias("invites_accepted"),
        F.sum("positive_replies").alias("positive_replies"),
        F.sum("negative_replies").alias("negative_replies"))
    rolled = rolled.withColumn("response_rate", nonzero_ratio("_responded", "_sent"))
    ranked = two_sided_ranks(rolled, ["account_ext_id", "week_start_date_id"],
                             ["campaign_ext_id"], OUTREACH_RANK_METRICS, keep)
    return ranked.select(*keys[:2], "campaign_ext_id", "metric_name", "metric_value",
                         "rank_desc", "rank_asc")


# ---------------------------------------------------------------- overview

def cross_platform_daily(spark, start: dt.date, end: dt.date, channel_daily: DataFrame,
                         linkedin_posts: DataFrame, facebook_posts: DataFrame,
                         email_rows: DataFrame, outreach_daily: DataFrame) -> DataFrame:
    """One row per day in [start, end]: video views, social impressions, emails, invites.

    Each source is aggregated to one row per day before the joins, so the
    joins are between day-grain tables.  ``email_rows`` carries ``send_time``
    and ``emails_sent``.  Missing activity is 0.
    """
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    days = calendar_days(bounds, holidays=[]).select("date")
    video = channel_daily.groupBy("date").agg(F.sum("channel_views").alias("video_views"))
    social = (linkedin_posts.select(_date_of().alias("date"), F.col("impressions").alias("_i"))
              .unionByName(facebook_posts.select(_date_of().alias("date"),
                                                 F.col("post_impressions").alias("_i")))
              .groupBy("date").agg(F.sum("_i").alias("social_impressions")))
    email = (email_rows.groupBy(F.to_date("send_time").alias("date"))
             .agg(F.sum("emails_sent").alias("emails_sent")))
    outreach = (outreach_daily.groupBy(_date_of().alias("date"))
                .agg(F.sum("invites_sent").alias("outreach_invites")))
    out = days
    for part in (video, social, email, outreach):
        out = out.join(part, "date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("date", *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
                                ["video_views", "social_impressions", "emails_sent",
                                 "outreach_invites"]])


# DuckDB SQL stating the daily tables, over the landed tables as views.  Each
# keeps the newest landing per key with a window, an independent formulation
# of the max_by aggregation above.
_NEWEST = """
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY landed_at DESC, landing_id DESC) AS newest
  FROM {table} WHERE {where}"""
_DAY_KEY = "CAST(strftime({0}, '%Y%m%d') AS INTEGER)"
_WHOLE_COMMENTS = "CASE WHEN regexp_matches(trim(comments), '^-?[0-9]+$') " \
                  "THEN CAST(trim(comments) AS BIGINT) END"

LINKEDIN_POST_DAILY_SQL = f"""
WITH n AS ({_NEWEST.format(key="post_ext_id, metric_date", table="social_metrics",
                           where="platform = 'linkedin' AND grain = 'post'")})
SELECT account_ext_id, post_ext_id, {_DAY_KEY.format("metric_date")} AS date_id,
       impressions, reach, clicks, likes, {_WHOLE_COMMENTS} AS comments, shares, reposts,
       coalesce(likes, 0) + coalesce({_WHOLE_COMMENTS}, 0) + coalesce(shares, 0)
         + coalesce(reposts, 0) + coalesce(clicks, 0) AS engagements_total,
       profile_views_from_post
FROM n WHERE newest = 1"""

FACEBOOK_POST_DAILY_SQL = f"""
WITH n AS ({_NEWEST.format(key="post_ext_id, metric_date", table="social_metrics",
                           where="platform = 'facebook' AND grain = 'post'")})
SELECT account_ext_id AS page_ext_id, post_ext_id, {_DAY_KEY.format("metric_date")} AS date_id,
       impressions AS post_impressions, reach AS post_reach, clicks AS post_clicks,
       reactions AS post_reactions_total, {_WHOLE_COMMENTS} AS post_comments,
       shares AS post_shares,
       coalesce(reactions, 0) + coalesce({_WHOLE_COMMENTS}, 0) + coalesce(shares, 0)
         + coalesce(clicks, 0) AS post_engagements_total
FROM n WHERE newest = 1"""

LINKEDIN_ACCOUNT_DAILY_SQL = f"""
WITH n AS ({_NEWEST.format(key="account_ext_id, metric_date", table="social_metrics",
                           where="platform = 'linkedin' AND grain = 'account'")})
SELECT account_ext_id, {_DAY_KEY.format("metric_date")} AS date_id, followers_total,
       followers_total - lag(followers_total) OVER (PARTITION BY account_ext_id
                                                    ORDER BY metric_date) AS followers_net_change,
       profile_views
FROM n WHERE newest = 1"""

FACEBOOK_PAGE_DAILY_SQL = f"""
WITH n AS ({_NEWEST.format(key="account_ext_id, metric_date", table="social_metrics",
                           where="platform = 'facebook' AND grain = 'account'")})
SELECT account_ext_id AS page_ext_id, {_DAY_KEY.format("metric_date")} AS date_id,
       followers_total AS page_followers_total,
       followers_total - lag(followers_total) OVER (PARTITION BY account_ext_id
                                                    ORDER BY metric_date)
         AS page_followers_netchange,
       profile_views
FROM n WHERE newest = 1"""

OUTREACH_CAMPAIGN_DAILY_SQL = f"""
WITH n AS ({_NEWEST.format(key="campaign_ext_id, activity_date", table="outreach_activity",
                           where="TRUE")})
SELECT account_ext_id, campaign_ext_id, {_DAY_KEY.format("activity_date")} AS date_id,
       invites_sent, invites_accepted, messages_sent, messages_responded, profiles_viewed,
       positive_replies, negative_replies,
       CASE WHEN invites_sent != 0 THEN invites_accepted / invites_sent END AS acceptance_rate,
       CASE WHEN messages_sent != 0 THEN messages_responded / messages_sent END AS response_rate
FROM n WHERE newest = 1"""

STATED_SQL: dict[str, str] = {
    "linkedin_post_daily": LINKEDIN_POST_DAILY_SQL,
    "facebook_post_daily": FACEBOOK_POST_DAILY_SQL,
    "linkedin_account_daily": LINKEDIN_ACCOUNT_DAILY_SQL,
    "facebook_page_daily": FACEBOOK_PAGE_DAILY_SQL,
    "outreach_campaign_daily": OUTREACH_CAMPAIGN_DAILY_SQL,
}
