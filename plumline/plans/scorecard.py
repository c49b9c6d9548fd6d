"""Monthly scorecard: the key figures of every account on every platform, beside the month before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import key_date, month_start, nonzero_ratio
from plumline.operators.aggregates import weighted_mean

KEYS = ["platform", "account_key", "month_start_date"]


def monthly_values(rows: DataFrame, platform: str, account: str, month: Column,
                   metrics: dict[str, Column]) -> DataFrame:
    """One row per account, month and metric; ``metrics`` maps names to aggregates.  NULLs are left out."""
    rolled = rows.groupBy(F.lit(platform).alias("platform"), F.col(account).cast("string").alias("account_key"),
                          month.alias("month_start_date")).agg(
        *[value.cast("double").alias(name) for name, value in metrics.items()])
    return rolled.unpivot(KEYS, list(metrics), "metric_name", "metric_value").where("metric_value is not null")


def beside_month_before(values: DataFrame) -> DataFrame:
    """Each value with the calendar month before's, and the factor between them.

    A month without a row has no value to compare with, so the month after a
    gap has none either.
    """
    series = Window.partitionBy("platform", "account_key", "metric_name").orderBy("month_start_date")
    before = F.lag(F.struct("month_start_date", "metric_value")).over(series)
    adjacent = F.col("before.month_start_date") == F.add_months("month_start_date", -1)
    return values.withColumn("before", before).select(
        *KEYS, "metric_name", "metric_value",
        F.when(adjacent, F.col("before.metric_value")).alias("previous_value")).withColumn(
        "growth_factor", nonzero_ratio("metric_value", "previous_value"))


def platform_kpi_monthly(channel_daily: DataFrame, email_rows: DataFrame, linkedin_posts: DataFrame,
                         linkedin_accounts: DataFrame, facebook_posts: DataFrame, facebook_pages: DataFrame,
                         outreach_daily: DataFrame) -> DataFrame:
    """Key figures per platform, account and month, from the platforms' daily tables.

    Counts are summed over the month, and rates are ratios or weighted means of
    the whole month.  Follower totals are the month's last known ones.
    """
    day = month_start(key_date("date_id"))
    last = lambda total: F.max_by(total, F.when(F.col(total).isNotNull(), F.col("date_id")))
    parts = [
        monthly_values(channel_daily, "video", "channel_id", month_start(F.col("date")), {
            "views": F.sum("channel_views"), "watch_time_hours": F.sum("channel_watch_time_hours"),
            "subscribers_gained": F.sum("channel_subscribers_gained")}),
        monthly_values(email_rows, "email", "user_id", F.col("month_start_date"), {
            "emails_sent": F.sum("emails_sent"), "open_rate": weighted_mean("open_rate", "emails_sent"),
            "click_rate": weighted_mean("click_rate", "emails_sent")}),
        monthly_values(linkedin_posts.where("post_ext_id is not null"), "linkedin", "account_ext_id", day, {
            "impressions": F.sum("impressions"), "engagements_total": F.sum("engagements_total")}),
        monthly_values(linkedin_accounts, "linkedin", "account_ext_id", day,
                       {"followers_total": last("followers_total")}),
        monthly_values(facebook_posts.where("post_ext_id is not null"), "facebook", "page_ext_id", day, {
            "impressions": F.sum("post_impressions"),
            "engagements_total": F.sum("post_engagements_total")}),
        monthly_values(facebook_pages, "facebook", "page_ext_id", day,
                       {"followers_total": last("page_followers_total")}),
        monthly_values(outreach_daily, "outreach", "account_ext_id", day, {
            "invites_accepted": F.sum("invites_accepted"),
            "response_rate": nonzero_ratio(F.sum("messages_responded"), F.sum("messages_sent"))}),
    ]
    return beside_month_before(reduce(DataFrame.unionByName, parts))
