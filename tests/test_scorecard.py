"""Medians, launches and monthly key figures against plain Python computations."""

import datetime as dt
import random
import statistics

import pytest

from plumline import tables as T
from plumline.operators.quantiles import exact_median
from plumline.plans import video as vi
from plumline.plans.scorecard import beside_month_before

from collected import rows


def test_median_of_a_dominant_group(spark):
    rng = random.Random(6)
    values = {"big": [rng.choice([rng.randrange(50), rng.randrange(10**12)]) for _ in range(5001)],
              "even": [3, 70_000, -5, 10**9], "one": [7], None: [1, 2], "none": [None, None],
              "ties": [4, 4, 4, 9]}
    df = spark.createDataFrame([(g, v) for g, own in values.items() for v in own], "g string, v long")
    got = {r["g"]: r["median"] for r in rows(exact_median(df, ["g"], "v"))}
    assert got == {g: float(statistics.median(own)) for g, own in values.items() if g != "none"}


def test_launches_match_sums_by_hand(spark, data_root):
    root = f"{data_root}/sf0.1"
    daily, videos = rows(T.video_daily_metrics(spark, root)), rows(T.video_dim(spark, root))
    first, last = min(r["date"] for r in daily), max(r["date"] for r in daily)
    published = {v["video_id"]: v for v in videos if v["publish_date"] and first <= v["publish_date"]
                 and v["publish_date"] + dt.timedelta(27) <= last}
    sums = {v: [0, 0] for v in published}
    for r in daily:
        if r["video_id"] in published:
            age = (r["date"] - published[r["video_id"]]["publish_date"]).days
            sums[r["video_id"]][0] += r["views"] if 0 <= age < 7 else 0
            sums[r["video_id"]][1] += r["views"] if 0 <= age < 28 else 0
    by_channel = {}
    for v, (_, month) in sums.items():
        by_channel.setdefault(published[v]["channel_id"], []).append(month)
    got = rows(T.video_launch_performance(spark, root), ["video_id"])
    assert len(got) == len(published) > 50
    for r in got:
        median = float(statistics.median(by_channel[r["channel_id"]]))
        week, month = sums[r["video_id"]]
        assert (r["views_7_days"], r["views_28_days"], r["channel_median_28_days"]) == (week, month, median)
        assert r["launch_ratio"] == (pytest.approx(month / median) if median else None)


def test_month_after_a_gap_has_nothing_to_compare(spark):
    months = {1: 10.0, 2: 15.0, 4: 30.0, 5: 0.0, 6: 5.0}
    df = spark.createDataFrame([("video", "c", dt.date(2025, m, 1), "views", v) for m, v in months.items()],
                               "platform string, account_key string, month_start_date date, "
                               "metric_name string, metric_value double")
    got = {r["month_start_date"].month: (r["previous_value"], r["growth_factor"])
           for r in rows(beside_month_before(df))}
    assert got == {1: (None, None), 2: (10.0, 1.5), 4: (None, None), 5: (30.0, 0.0), 6: (0.0, None)}


def test_key_figures_match_sums_by_hand(spark, data_root):
    root = f"{data_root}/sf0.01"
    want = {}

    def add(platform, account, day, metric, value):
        if value is not None:
            key = (platform, str(account), day.replace(day=1), metric)
            want[key] = want.get(key, 0) + value

    as_day = lambda k: dt.date(k // 10000, k // 100 % 100, k % 100)
    for r in rows(T.channel_daily_metrics(spark, root)):
        for metric in ("views", "watch_time_hours", "subscribers_gained"):
            add("video", r["channel_id"], r["date"], metric, r[f"channel_{metric}"])
    for r in rows(T.campaign_report_metrics(spark, root)):
        add("email", r["user_id"], r["month_start_date"], "emails_sent", r["emails_sent"])
        for rate in ("open_rate", "click_rate"):
            if r[rate] is not None and r["emails_sent"] > 0:
                add("email", r["user_id"], r["month_start_date"], f"_{rate}", r[rate] * r["emails_sent"])
                add("email", r["user_id"], r["month_start_date"], f"_{rate}_sent", r["emails_sent"])
    for r in rows(T.linkedin_post_daily(spark, root)):
        for metric in ("impressions", "engagements_total") if r["post_ext_id"] else ():
            add("linkedin", r["account_ext_id"], as_day(r["date_id"]), metric, r[metric])
    for r in rows(T.facebook_post_daily(spark, root)):
        for metric in ("impressions", "engagements_total") if r["post_ext_id"] else ():
            add("facebook", r["page_ext_id"], as_day(r["date_id"]), metric, r[f"post_{metric}"])
    for platform, table, account, total in (
            ("linkedin", T.linkedin_account_daily, "account_ext_id", "followers_total"),
            ("facebook", T.facebook_page_daily, "page_ext_id", "page_followers_total")):
        for r in rows(table(spark, root), ["date_id"]):
            if r[total] is not None:
                want[platform, r[account], as_day(r["date_id"]).replace(day=1), "followers_total"] = r[total]
    for r in rows(T.outreach_campaign_daily(spark, root)):
        day = as_day(r["date_id"])
        add("outreach", r["account_ext_id"], day, "invites_accepted", r["invites_accepted"])
        add("outreach", r["account_ext_id"], day, "_response_rate", r["messages_responded"])
        add("outreach", r["account_ext_id"], day, "_response_rate_sent", r["messages_sent"])
    for platform, account, month, metric in [k for k in want if k[3].endswith("_sent") and k[3][0] == "_"]:
        sent = want.pop((platform, account, month, metric))
        part = want.pop((platform, account, month, metric.removesuffix("_sent")), None)
        if sent and part is not None:
            want[platform, account, month, metric.removesuffix("_sent")[1:]] = part / sent
    got = {(r["platform"], r["account_key"], r["month_start_date"], r["metric_name"]): r["metric_value"]
           for r in rows(T.platform_kpi_monthly(spark, root))}
    assert got == pytest.approx({k: float(v) for k, v in want.items()})


def test_only_asked_fields_are_read(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    root = f"{data_root}/sf0.001"
    for table in (T.newest_videos, T.videos_published_daily, T.enrich_video_facts, T.tag_performance,
                  T.video_launch_performance):
        plan = table(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "description" not in plan, table.__name__
    assert "description" in vi.video_dim(T.Landing(spark, root).video_pages)._jdf.queryExecution() \
        .executedPlan().toString()
