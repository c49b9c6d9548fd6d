"""Audience totals, subject words, the load audit and boards by length, against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest

from plumline import tables
from plumline.plans import audience as au
from plumline.plans import email as em
from plumline.plans import load_audit
from plumline.plans import video as vi

from collected import rows


def months(first, last):
    while first <= last:
        yield first
        first = (first + dt.timedelta(days=31)).replace(day=1)


def test_audience_carries_last_known_sizes_forward(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 2, 1)
    landings = [(i, start + dt.timedelta(days=rng.choice([0, 40, 41, 200, 300, 350])), f"c{rng.randrange(4)}",
                 rng.choice([None, "5", "17", "200"])) for i in range(30)]
    channels = spark.createDataFrame(
        [(i, at, ([(c, (n,))],)) for i, at, c, n in landings] + [(99, start, ([],)), (98, start, None)],
        "landing_id long, landed_at timestamp, "
        "body struct<items: array<struct<id: string, statistics: struct<subscriberCount: string>>>>")
    growth = spark.createDataFrame(
        [(1, 1, dt.date(2025, 10, 1), 5, 70), (1, 1, dt.date(2025, 10, 1), 6, 900), (1, 2, dt.date(2025, 11, 1), 7, 1),
         (1, 1, dt.date(2025, 12, 1), 1, None), (1, 1, dt.date(2025, 12, 1), 2, 33)],
        "user_id long, audience_id long, month_start_date date, audience_monthly_id long, subscribers_total long")
    linkedin = spark.createDataFrame([("a", 20260105, 4)], "account_ext_id string, date_id int, followers_total long")
    facebook = spark.createDataFrame([("p", 20251201, 4), ("p", 20251231, 9), ("p", 20251230, None)],
                                     "page_ext_id string, date_id int, page_followers_total long")
    got = rows(au.total_audience_monthly(channels, growth, linkedin, facebook, dt.date(2026, 1, 10)),
               ["platform", "month_start_date"])

    want, before = [], None
    known = [(at, i, c, int(n)) for i, at, c, n in landings if n]
    for month in months(min(at for at, *_ in known).date().replace(day=1), dt.date(2025, 12, 1)):
        after = (month + dt.timedelta(days=31)).replace(day=1)
        last = {c: (at, n) for at, _, c, n in sorted(known) if at.date() < after}
        total = sum(n for _, n in last.values())
        want.append(("video", month, len(last), sum(at.date() >= month for at, _ in last.values()), total,
                     None if before is None else total - before))
        before = total
    assert [tuple(r.values()) for r in got if r["platform"] == "video"] == want
    assert [tuple(r.values())[2:] for r in got if r["platform"] == "email"] == [
        (1, 1, 70, None), (2, 1, 71, 1), (2, 0, 71, 0)]
    assert [tuple(r.values())[1:] for r in got if r["platform"] == "facebook"] == [
        (dt.date(2025, 12, 1), 1, 1, 9, None)]
    assert not [r for r in got if r["platform"] == "linkedin"]


def test_subject_words_beside_all_other_campaigns(spark):
    made = [(1, "a", 1, "Été  SALE, sale!", "10", "0.5"), (1, "b", 2, "old", "30", "0.1"),
            (1, "b", 3, "Sale 24h", "30", "0.1"), (1, "c", 4, None, "60", "0.2"), (1, "d", 5, "été", "0", "0.9"),
            (2, "a", 1, "sale", "5", None), (2, "z", 2, "unreported", None, None)]
    passed = spark.createDataFrame(
        [(u, p, (i, (s,))) for u, i, p, s, *_ in made],
        "user_id long, passed_position long, c struct<id: string, settings: struct<subject_line: string>>")
    reports = spark.createDataFrame(
        [(u, p, dt.datetime(2025, 1, 1), (i, n, (r,), (r,))) for u, i, p, _, n, r in made if i != "z"],
        "user_id long, landing_id long, landed_at timestamp, body struct<id: string, emails_sent: string, "
        "opens: struct<open_rate: string>, clicks: struct<click_rate: string>>")
    got = {(r["user_id"], r["word"]): list(r.values())[2:] for r in rows(em.subject_word_performance(passed, reports))}
    assert got == {
        (1, "sale"): pytest.approx([2, 40, 0.2, 0.2, 0.2]),
        (1, "24h"): pytest.approx([1, 30, 0.1, 0.1, 17 / 70]),
        (1, "été"): pytest.approx([2, 10, 0.5, 0.5, 15 / 90]),
        (2, "sale"): [1, 5, None, None, None]}


def test_every_report_row_has_one_fate(spark):
    at, month = dt.datetime(2025, 2, 1), dt.date(2025, 1, 1)
    schema = ("landing_id long, landed_at timestamp, channel_id string, video_id string, family string, "
              "start_date date, body struct<columnHeaders: array<struct<name: string>>, rows: array<array<string>>>")

    def page(landing, family, video, days, headers=("day", "views")):
        return landing, at, "C", video, family, month, ([(h,) for h in headers], [[d, "1"] for d in days])

    pages = [page(1, "core", "v", ["2025-01-01", "2025-01-02", "soon"]),
             page(2, "core", "v", ["2025-01-02", "2025-01-02", "2025-01-03"]),
             page(3, "engagement", "v", ["2025-01-01", "2025-01-09"]), page(4, "core", None, ["2025-01-01"]),
             page(5, "channel", None, ["2025-01-01"]), page(5, "channel", None, ["2025-01-01"]),
             page(6, "core", "v", ["2025-01-05"], ["day", "video"]), (7, at, "C", "v", "core", month, None)]
    got = rows(load_audit.report_load_audit(spark.createDataFrame(pages, schema)))
    assert {(r["family"], r["fate"]): r["landed_rows"] for r in got} == {
        ("core", "loaded"): 3, ("core", "bad_day"): 1, ("core", "superseded"): 1, ("core", "repeated"): 1,
        ("core", "no_video"): 1, ("engagement", "loaded"): 1, ("engagement", "no_core"): 1, ("channel", "loaded"): 1}


def test_loaded_rows_are_those_of_the_daily_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    loaded = Counter()
    for r in rows(tables.report_load_audit(spark, root).where("fate = 'loaded'")):
        loaded[r["family"]] += r["landed_rows"]
    assert loaded["core"] == tables.video_daily_metrics(spark, root).count() > 0
    assert loaded["channel"] == tables.channel_daily_metrics(spark, root).count() > 0


def test_boards_by_length_rank_each_bucket_apart(spark):
    rng = random.Random(8)
    made = [(f"v{i}", rng.choice(["Short", "Long", None]), rng.randrange(40)) for i in range(90)]
    facts = spark.createDataFrame(
        [("C", v, 20250107, b, n, 1.0, n, 0, 0.5, 10, None) for v, b, n in made],
        "channel_id string, video_id string, date_id int, content_length_category string, views long, "
        "watch_time_hours double, engagements_total long, subscribers_gained long, impression_ctr double, "
        "impressions long, retention_rate double")
    got = rows(vi.video_rank_weekly(facts, 3, ["content_length_category"]).where("metric_name = 'views'"))
    want = set()
    for bucket in ("Short", "Long", None):
        values = sorted({n for _, b, n in made if b == bucket})
        want |= {(v, b, values.index(n) + 1, len(values) - values.index(n)) for v, b, n in made
                 if b == bucket and not 3 <= values.index(n) < len(values) - 3}
    assert {(r["video_id"], r["content_length_category"], r["rank_asc"], r["rank_desc"]) for r in got} == want
