"""Size of the audience on every platform, month by month."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import key_date, month_start, whole_number


def _month_sizes(rows: DataFrame, platform: str, account: list[str], month: Column, size: str,
                 order: Column) -> DataFrame:
    """The newest known size of each account in each month that has one."""
    return rows.where(F.col(size).isNotNull()).groupBy(
        F.lit(platform).alias("platform"),
        F.to_json(F.struct(*account)).alias("account"), month.alias("month_start_date")).agg(
        F.max_by(F.col(size).cast("long"), order).alias("size"))


def channel_sizes(channel_responses: DataFrame) -> DataFrame:
    """Subscriber count of every landed channel lookup."""
    found = channel_responses.where(F.size("body.items") > 0).select(
        "landed_at", "landing_id", F.get("body.items", 0).alias("item"))
    return found.where("item.id is not null").select(
        "landed_at", "landing_id", F.col("item.id").alias("channel_id"),
        whole_number("item.statistics.subscriberCount").alias("subscriber_count"))


def total_audience_monthly(channel_responses: DataFrame, growth: DataFrame, linkedin_accounts: DataFrame,
                           facebook_pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Audience of each platform at the end of every full month before ``as_of``.

    An account without a new size keeps its last known one.  Nothing is filled
    in per account: each size counts as a change against the account's size
    before it, and the platform's total is the running sum of all changes.
    """
    first_row = growth.groupBy("user_id", "audience_id", "month_start_date").agg(
        F.min_by("subscribers_total", "audience_monthly_id").alias("subscribers_total"))
    day = month_start(key_date("date_id"))
    sizes = reduce(DataFrame.unionByName, [
        _month_sizes(channel_sizes(channel_responses), "video", ["channel_id"], month_start(F.to_date("landed_at")),
                     "subscriber_count", F.struct("landed_at", "landing_id")),
        _month_sizes(first_row, "email", ["user_id", "audience_id"], F.col("month_start_date"),
                     "subscribers_total", F.col("month_start_date")),
        _month_sizes(linkedin_accounts, "linkedin", ["account_ext_id"], day, "followers_total", F.col("date_id")),
        _month_sizes(facebook_pages, "facebook", ["page_ext_id"], day, "page_followers_total", F.col("date_id"))])
    end = as_of.replace(day=1)
    before = F.lag("size").over(Window.partitionBy("platform", "account").orderBy("month_start_date"))
    changes = sizes.where(F.col("month_start_date") < F.lit(end)).withColumn("before", before).groupBy(
        "platform", "month_start_date").agg(
        F.count_if(F.col("before").isNull()).alias("new_accounts"), F.count(F.lit(1)).alias("observed"),
        F.sum(F.col("size") - F.coalesce("before", F.lit(0))).alias("change"))
    # From here on there is one row per platform and month.
    last_month = F.add_months(F.lit(end), -1)
    months = changes.groupBy("platform").agg(F.min("month_start_date").alias("first")).select(
        "platform", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month_start_date"))
    so_far = Window.partitionBy("platform").orderBy("month_start_date")
    change = F.coalesce("change", F.lit(0))
    return months.join(changes, ["platform", "month_start_date"], "left").select(
        "platform", "month_start_date", F.sum(F.coalesce("new_accounts", F.lit(0))).over(so_far).alias("accounts"),
        F.coalesce("observed", F.lit(0)).alias("accounts_observed"),
        F.sum(change).over(so_far).alias("audience_total"),
        F.when(F.row_number().over(so_far) > 1, change).alias("net_change"))
