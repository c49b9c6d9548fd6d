"""Email mart: accounts, audiences, campaigns, monthly rollups and leaderboards.

Every account (``user_id``) is processed in the same job.  Positional
surrogate ids follow arrival order, (page_no, landed_at, landing_id,
position in the page), and are computed with :func:`number_within_pages`,
which stays distributed when one account holds most of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import (count_or_null, count_or_zero, date_key,
                                        first_non_empty, month_label_start, month_start,
                                        nonzero_ratio, number_or_null, parse_instant,
                                        safe_ratio, strict_date)
from plumline.operators.aggregates import weighted_mean
from plumline.operators.latest import earliest_by, latest_by
from plumline.operators.ranking import two_sided_ranks
from plumline.operators.sequence import number_in_order, number_within_pages
from plumline.sources.landed import distinct_landings

DEFAULT_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

PAGE_COLS = ["page_no", "landed_at", "landing_id"]

COUNTS = ["emails_sent", "opens_total", "unique_opens", "clicks_total", "unique_clicks",
          "bounces_hard", "bounces_soft", "unsubscribes", "abuse_reports"]
RATES = ["open_rate", "click_rate", "click_to_open_rate"]

# Leaderboard metrics, in report order.
RANK_METRICS = ["emails_sent", "unique_opens", "unique_clicks", "unsubscribes",
                "open_rate", "click_rate", "click_to_open_rate"]


def _valid_id(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- accounts

def user_dim(email_accounts: DataFrame) -> DataFrame:
    """One row per account from its newest landing; missing name or email is ``""``."""
    latest = latest_by(email_accounts.select("user_id", "landed_at", "landing_id", "body"),
                       ["user_id"])
    return latest.select(
        "user_id",
        F.coalesce(F.col("body.account_name"), F.lit("")).alias("user_name"),
        F.coalesce(F.col("body.email"), F.lit("")).alias("user_email"))


# ---------------------------------------------------------------- audiences

def list_sequence(audience_lists: DataFrame) -> DataFrame:
    """Every list item of each account in arrival order, with its 1-based ``position``.

    Id-less and repeated items are kept: they occupy positions.
    """
    items = (distinct_landings(audience_lists)
             .select("user_id", "page_no", "landed_at", "landing_id",
                     F.posexplode("body.lists").alias("_pos", "item")))
    return number_within_pages(items, ["user_id"], PAGE_COLS, "_pos", "position")


def audience_dim(audience_lists: DataFrame, sequence: DataFrame | None = None) -> DataFrame:
    """Each account's mailing lists with positional surrogate ids.

    A list's ``audience_id`` is the position of its last occurrence; every
    occurrence with an id gives a row, so a repeated list repeats.  Ids have
    gaps where id-less items stood.
    """
    return _audience_rows(sequence if sequence is not None else list_sequence(audience_lists)) \
        .select("user_id", "audience_id", "list_id", "audience_name", "created_at")


def _audience_rows(sequence: DataFrame) -> DataFrame:
    rows = sequence.where(_valid_id("item.id")).select(
        "user_id", "position", F.col("item.id").alias("list_id"),
        F.col("item.name").alias("audience_name"),
        parse_instant("item.date_created").alias("created_at"))
    last = Window.partitionBy("user_id", "list_id")
    return rows.withColumn("audience_id", F.max("position").over(last))


def audience_keys(audience_dim_rows: DataFrame) -> DataFrame:
    """(user_id, list_id) to audience_id, one row per list."""
    return audience_dim_rows.select("user_id", "list_id", "audience_id").distinct()


def audience_growth_monthly(audience_lists: DataFrame, growth_pages: DataFrame,
                            sequence: DataFrame | None = None) -> DataFrame:
    """Monthly growth per list from its newest growth history.

    Lists follow the audience sequence (a repeated list repeats its months);
    months that are NULL or not ``YYYY-MM`` are skipped; counts read as 0 when
    unreadable, while ``subscribers_total`` stays NULL.  ``audience_monthly_id``
    numbers each account's rows in list order, then history order.
    """
    seq = sequence if sequence is not None else list_sequence(audience_lists)
    lists = _audience_rows(seq).select("user_id", "list_id", "audience_id", "position")
    history = latest_by(growth_pages.where(F.col("body").isNotNull())
                        .select("user_id", "list_id", "landed_at", "landing_id",
                                F.col("body.history").alias("history")),
                        ["user_id", "list_id"])
    months = (lists.join(history, ["user_id", "list_id"])
              .select("user_id", "audience_id", "position",
                      F.posexplode("history").alias("_hpos", "h"))
              .withColumn("month_start_date", month_label_start("h.month"))
              .where(F.col("month_start_date").isNotNull()))
    new, unsub, cleaned = (count_or_zero("h.subscribed"), count_or_zero("h.unsubscribed"),
                           count_or_zero("h.cleaned"))
    typed = months.select(
        "user_id", "position", "_hpos", "month_start_date", "audience_id",
        count_or_null("h.existing").alias("subscribers_total"),
        (new - unsub - cleaned).alias("subscribers_netchange"),
        new.alias("new_subscribers"), unsub.alias("unsubscribes"), cleaned.alias("cleaned"))
    numbered = number_within_pages(typed, ["user_id"], ["position"], "_hpos",
                                   "audience_monthly_id")
    return numbered.select(
        "user_id", "audience_monthly_id", "month_start_date", "audience_id",
        "subscribers_total", "subscribers_netchange", "new_subscribers", "unsubscribes",
        "cleaned")


# ---------------------------------------------------------------- campaigns

def campaign_sequence(campaign_pages: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Every campaign item of each account in arrival order (``position`` 1..n).

    ``send_ts`` is the send instant and ``passed_position`` numbers, in the
    same pass, the campaigns with status exactly 'sent' and a readable send
    time at or after ``since`` (id-less ones included); it is NULL for the
    others.
    """
    items = (distinct_landings(campaign_pages)
             .select("user_id", "page_no", "landed_at", "landing_id",
                     F.posexplode("body.campaigns").alias("_pos", "c"),
                     ).withColumn("send_ts", parse_instant("c.send_time")))
    passes = (F.col("c.status") == "sent") & (F.col("send_ts") >= F.lit(since))
    return number_within_pages(items, ["user_id"], PAGE_COLS, "_pos", "position",
                               subsets={"passed_position": F.coalesce(passes, F.lit(False))})


def sent_since(sequence: DataFrame) -> DataFrame:
    """The campaigns of a sequence that passed its ``since`` filter."""
    return sequence.where(F.col("passed_position").isNotNull())


def _campaign_rows(passed: DataFrame) -> DataFrame:
    rows = passed.where(_valid_id("c.id"))
    last = Window.partitionBy("user_id", "c.id")
    return rows.withColumn("campaign_id", F.max("passed_position").over(last))


def campaign_dim(campaign_pages: DataFrame, since: dt.datetime = DEFAULT_SINCE,
                 passed: DataFrame | None = None) -> DataFrame:
    """Sent campaigns since ``since`` with positional ids and a name fallback.

    ``campaign_id`` is the position among passing campaigns of the id's last
    occurrence.  The name is ``settings.title`` unless NULL or empty, else
    ``campaign_title``.  Campaigns without a report stay in.
    """
    p = passed if passed is not None else sent_since(campaign_sequence(campaign_pages, since))
    return _campaign_rows(p).select(
        "user_id", "campaign_id",
        F.col("c.id").alias("source_campaign_id"),
        first_non_empty("c.settings.title", "c.campaign_title").alias("campaign_name"),
        F.col("c.type").alias("campaign_type"),
        F.col("c.status").alias("status"),
        F.col("send_ts").alias("send_time"),
        F.col("c.settings.subject_line").alias("subject_line"),
        F.col("c.settings.from_name").alias("from_name"),
        F.col("c.settings.reply_to").alias("reply_to"),
        F.col("c.archive_url").alias("archive_url"))


def first_reports(campaign_reports: DataFrame) -> DataFrame:
    """Each campaign's earliest landed report, per account."""
    reports = campaign_reports.where(_valid_id("body.id")).select(
        "user_id", F.col("body.id").alias("source_campaign_id"), "landed_at", "landing_id", "body")
    return earliest_by(reports, ["user_id", "source_campaign_id"], columns=["body"])


def report_metric_rows(passed: DataFrame, campaign_reports: DataFrame,
                       audience_lookup: DataFrame) -> DataFrame:
    """Passing campaigns joined to their first report and their audience.

    Keeps helper columns ``passed_position`` and ``send_time`` for callers
    that need the campaign's own occurrence or send instant.
    """
    rows = _campaign_rows(passed).select(
        "user_id", "campaign_id", "passed_position",
        F.col("c.id").alias("source_campaign_id"),
        F.col("send_ts").alias("send_time"),
        month_start(strict_date("substring(c.send_time, 1, 10)")).alias("month_start_date"),
        F.col("c.recipients.list_id").alias("list_id"))
    joined = (rows.join(first_reports(campaign_reports), ["user_id", "source_campaign_id"])
              .join(audience_lookup, ["user_id", "list_id"], "left"))
    b = "body"
    counts = {
        "emails_sent": f"{b}.emails_sent", "opens_total": f"{b}.opens.opens_total",
        "unique_opens": f"{b}.opens.unique_opens", "clicks_total": f"{b}.clicks.clicks_total",
        "unique_clicks": f"{b}.clicks.unique_clicks", "bounces_hard": f"{b}.bounces.hard_bounces",
        "bounces_soft": f"{b}.bounces.soft_bounces", "unsubscribes": f"{b}.unsubscribed",
        "abuse_reports": f"{b}.abuse_reports"}
    rates = {"open_rate": f"{b}.opens.open_rate", "click_rate": f"{b}.clicks.click_rate",
             "click_to_open_rate": f"{b}.clicks.click_to_open_rate"}
    return joined.select(
        "user_id", "campaign_id", "source_campaign_id", "month_start_date", "audience_id",
        *[count_or_zero(src).alias(name) for name, src in counts.items()],
        *[number_or_null(src).alias(name) for name, src in rates.items()],
        "passed_position", "send_time")


def campaign_report_metrics(metric_rows: DataFrame) -> DataFrame:
    """The public columns of :func:`report_metric_rows`."""
    return metric_rows.drop("passed_position", "send_time")


# ---------------------------------------------------------------- rollups

def campaign_monthly(report_metrics: DataFrame) -> DataFrame:
    """Monthly rollup per account and audience (a NULL audience is its own group).

    Counts are summed; each rate is weighted by ``emails_sent`` over rows
    where the rate is known and emails were sent.  One aggregation computes
    both, partially on the map side.
    """
    keys = ["month_start_date", "user_id", "audience_id"]
    rolled = report_metrics.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        *[weighted_mean(r, "emails_sent").alias(r) for r in RATES])
    numbered = number_in_order(rolled, ["user_id"], ["month_start_date"],
                               [F.col("audience_id").asc_nulls_last()], "campaign_monthly_id")
    return numbered.select("campaign_monthly_id", *keys, *COUNTS, *RATES)


def campaign_rank_monthly(monthly: DataFrame, keep: int = 10) -> DataFrame:
    """Top and bottom ``keep`` audiences per account and month on seven metrics."""
    ranked = two_sided_ranks(monthly, ["month_start_date", "user_id"], ["audience_id"],
                             RANK_METRICS, keep)
    metric_order = F.array_position(F.array(*[F.lit(m) for m in RANK_METRICS]),
                                    F.col("metric_name"))
    numbered = number_in_order(ranked.withColumn("_metric_order", metric_order), ["user_id"],
                               ["month_start_date", "_metric_order"],
                               [F.col("audience_id").asc_nulls_last()],
                               "campaign_rank_monthly_id")
    return numbered.select("campaign_rank_monthly_id", "month_start_date", "user_id",
                           "audience_id", "metric_name", "metric_value", "rank_desc", "rank_asc")


def campaign_rates_monthly(metric_rows: DataFrame) -> DataFrame:
    """Campaign-grain fact with ratios computed from delivered emails.

    A repeated campaign collapses to its last occurrence (the one whose
    position is the campaign id), which needs no shuffle.  delivered = sent
    minus hard and soft bounces; a denominator of zero or less gives NULL.
    """
    one = metric_rows.where(F.col("passed_position") == F.col("campaign_id"))
    delivered = "emails_sent - bounces_hard - bounces_soft"
    return one.select(
        date_key("month_start_date").alias("month_start_date_id"),
        "user_id", "audience_id", "campaign_id", *COUNTS,
        safe_ratio("unique_opens", delivered).alias("open_rate"),
        safe_ratio("unique_clicks", delivered).alias("click_rate"),
        safe_ratio("unique_clicks", "unique_opens").alias("click_to_open_rate"))


def campaign_grain_rank_monthly(rates: DataFrame, keep: int = 10) -> DataFrame:
    """Top and bottom ``keep`` campaigns per account and month on seven metrics."""
    ranked = two_sided_ranks(rates, ["month_start_date_id", "user_id"],
                             ["audience_id", "campaign_id"], RANK_METRICS, keep,
                             metric_names={"click_to_open_rate": "cto_rate"})
    return ranked.select("month_start_date_id", "user_id", "audience_id", "campaign_id",
                         "metric_name", "metric_value", "rank_desc", "rank_asc")


def campaign_send_timing(metric_rows: DataFrame) -> DataFrame:
    """Performance by UTC send weekday (1 = Monday) and hour, per account."""
    timed = metric_rows.select(
        "user_id", (F.weekday("send_time") + 1).alias("send_weekday"),
        F.hour("send_time").alias("send_hour"), "emails_sent", "open_rate", "click_rate")
    return timed.groupBy("user_id", "send_weekday", "send_hour").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("emails_sent").alias("emails_sent"),
        weighted_mean("open_rate", "emails_sent").alias("open_rate"),
        weighted_mean("click_rate", "emails_sent").alias("click_rate"))


def campaign_list_health(growth: DataFrame, monthly: DataFrame,
                         audiences: DataFrame) -> DataFrame:
    """Unsubscribed and cleaned shares of each list's subscribers per month, beside its sends.

    Growth takes the month's row with the least ``audience_monthly_id``.
    Months without campaigns have NULL sends.
    """
    keys = ["user_id", "audience_id", "month_start_date"]
    g = earliest_by(growth, keys, order=["audience_monthly_id"],
                    columns=["subscribers_total", "unsubscribes", "cleaned"])
    # A list that repeats in the landings has one key, but a row for each time.
    lists = audience_keys(audiences)
    return g.join(lists, keys[:2], "left").join(
        monthly.select(*keys, "emails_sent"), keys, "left").select(
        *keys, "list_id", "subscribers_total", "unsubscribes", "cleaned",
        nonzero_ratio("unsubscribes", "subscribers_total").alias("unsubscribe_rate"),
        nonzero_ratio("cleaned", "subscribers_total").alias("cleaned_rate"), "emails_sent",
        nonzero_ratio("emails_sent", "subscribers_total").alias("sends_per_subscriber"))


def audience_campaign_monthly(growth: DataFrame, monthly: DataFrame) -> DataFrame:
    """Audience growth beside campaign results per account, audience and month.

    Growth takes the month's row with the least ``audience_monthly_id``;
    campaign rows need a known audience.  ``sends_per_subscriber`` is
    emails sent over the subscriber total.
    """
    keys = ["user_id", "audience_id", "month_start_date"]
    g = earliest_by(growth, keys, order=["audience_monthly_id"],
                    columns=["subscribers_total", "subscribers_netchange", "new_subscribers",
                             "unsubscribes"])
    c = monthly.where(F.col("audience_id").isNotNull()).select(
        *keys, "emails_sent", "open_rate", "click_rate")
    both = g.join(c, keys, "full_outer")
    return both.select(
        *keys, "subscribers_total", "subscribers_netchange", "new_subscribers", "unsubscribes",
        "emails_sent", "open_rate", "click_rate",
        nonzero_ratio("emails_sent", "subscribers_total").alias("sends_per_subscriber"))


def subject_word_performance(passed: DataFrame, campaign_reports: DataFrame) -> DataFrame:
    """Open and click rates of campaigns by the words of their subject lines, per account.

    A word counts once per campaign.  Rates are weighted by emails sent;
    ``other_open_rate`` is that of the account's campaigns without the word,
    which is the account's total less the word's share.
    """
    subjects = passed.where(_valid_id("c.id")).groupBy("user_id", F.col("c.id").alias("source_campaign_id")).agg(
        F.max_by("c.settings.subject_line", "passed_position").alias("subject_line"))
    campaigns = subjects.join(first_reports(campaign_reports), ["user_id", "source_campaign_id"]).select(
        "user_id", "subject_line", count_or_zero("body.emails_sent").alias("emails_sent"),
        number_or_null("body.opens.open_rate").alias("open_rate"),
        number_or_null("body.clicks.click_rate").alias("click_rate"))
    rated = (F.col("emails_sent") > 0) & F.col("open_rate").isNotNull()
    opens = {"opened": F.coalesce(F.sum(F.when(rated, F.col("open_rate") * F.col("emails_sent"))), F.lit(0.0)),
             "rated": F.coalesce(F.sum(F.when(rated, F.col("emails_sent"))), F.lit(0))}
    totals = campaigns.groupBy("user_id").agg(*[v.alias(f"all_{k}") for k, v in opens.items()])
    found = F.regexp_extract_all("subject_line", F.lit(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"), F.lit(0))
    words = campaigns.withColumn("word", F.explode(F.array_distinct(F.transform(found, F.lower))))
    by_word = words.groupBy("user_id", "word").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("emails_sent").alias("emails_sent"),
        weighted_mean("open_rate", "emails_sent").alias("open_rate"),
        weighted_mean("click_rate", "emails_sent").alias("click_rate"),
        *[v.alias(k) for k, v in opens.items()])
    others = F.when(F.col("all_rated") > F.col("rated"), F.greatest(
        F.col("all_opened") - F.col("opened"), F.lit(0.0)) / (F.col("all_rated") - F.col("rated")))
    return by_word.join(totals, "user_id").select(
        "user_id", "word", "campaigns", "emails_sent", "open_rate", "click_rate",
        others.alias("other_open_rate"))
