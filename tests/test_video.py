import datetime as dt
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumline import tables as T
from plumline.plans import video as vi
from plumline.sources.landed import schema_of

from collected import rows

DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
PLAIN = re.compile(r"^-?\d+(\.\d+)?$")
DURATION = re.compile(r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$")


def records(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def as_day(text):
    if text is None or not DAY.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def as_number(text):
    try:
        x = float(text)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def as_count(text, default=0):
    try:
        return int(text)
    except (TypeError, ValueError):
        x = as_number(text)
        if x is None or math.isinf(x):
            return default
        return int(x)


def half_even(x, places):
    scale = float(10 ** places)
    return float(np.rint(x * scale) / scale)


def value(row, names, header):
    if header not in names:
        return None
    i = names.index(header)
    return row[i] if i < len(row) else None


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def brute_daily(root):
    newest = {}
    for page in records(root, "report_pages"):
        body = page["body"]
        if page["family"] not in ("core", "impressions", "engagement") or not body \
                or body["rows"] is None:
            continue
        names = [h["name"] for h in body["columnHeaders"]]
        for i, row in enumerate(body["rows"], start=1):
            video = page["video_id"] or value(row, names, "video")
            day = as_day(value(row, names, "day"))
            if video is None or day is None:
                continue
            key = (video, day, page["family"])
            order = (page["landed_at"], page["landing_id"], i)
            if key not in newest or order > newest[key][0]:
                newest[key] = (order, page["channel_id"], {n: value(row, names, n) for n in names})
    out = {}
    for (video, day, family), (_, channel, vals) in newest.items():
        if family != "core":
            continue
        imp = newest.get((video, day, "impressions"), (None, None, {}))[2]
        eng = newest.get((video, day, "engagement"), (None, None, {}))[2]
        likes, comments, shares = (as_count(eng.get("likes")), as_count(eng.get("comments")),
                                   as_count(eng.get("shares")))
        pct = as_number(vals.get("averageViewPercentage"))
        out[(video, day)] = {
            "channel_id": channel,
            "views": as_count(vals.get("views")),
            "watch_time_hours": half_even(as_count(vals.get("estimatedMinutesWatched")) / 60.0, 2),
            "avg_view_duration": half_even(as_number(vals.get("averageViewDuration")) or 0.0, 2),
            "impressions": as_count(imp.get("videoThumbnailImpressions")),
            "impression_ctr": half_even(
                as_number(imp.get("videoThumbnailImpressionsClickRate")) or 0.0, 4),
            "retention_rate": None if pct is None else half_even(pct if pct <= 1 else pct / 100, 4),
            "likes": likes, "comments": comments, "shares": shares,
            "engagements_total": likes + comments + shares,
            "subscribers_gained": as_count(eng.get("subscribersGained")),
        }
    return out


def test_daily_metrics_match_a_brute_force_stitch(spark, root):
    expected = brute_daily(root)
    got = {(r["video_id"], r["date"]): r for r in rows(T.video_daily_metrics(spark, root))}
    assert set(got) == set(expected)
    for key, want in expected.items():
        have = got[key]
        for col, v in want.items():
            assert have[col] == v, (key, col, have[col], v)


def test_report_rows_pair_values_with_headers(spark, root):
    pages = {}
    for page in records(root, "report_pages"):
        if page["body"] and page["body"]["rows"] is not None:
            pages[page["landing_id"]] = page
    want = {}
    for lid, page in pages.items():
        names = [h["name"] for h in page["body"]["columnHeaders"]]
        metrics = [n for n in names if n not in ("day", "video")]
        want[lid] = len(page["body"]["rows"]) * len(metrics)
    got = T.report_rows(spark, root)
    counts = {r["landing_id"]: r["count"] for r in got.groupBy("landing_id").count().collect()}
    assert counts == {k: v for k, v in want.items() if v}
    sample = rows(got.where("row_no = 2").limit(200))
    for r in sample:
        page = pages[r["landing_id"]]
        names = [h["name"] for h in page["body"]["columnHeaders"]]
        row = page["body"]["rows"][1]
        assert r["metric_value"] == value(row, names, r["metric_name"])
        assert r["day"] == as_day(value(row, names, "day"))
        assert r["video_id"] == (page["video_id"] or value(row, names, "video"))


def test_quarantine_reasons(spark, root):
    want = set()
    seen = set()
    for page in records(root, "report_pages"):
        if page["landing_id"] in seen:
            continue
        seen.add(page["landing_id"])
        body = page["body"]
        if body is None:
            want.add((page["landing_id"], None, "no_body"))
            continue
        if body["rows"] is None:
            continue
        names = [h["name"] for h in body["columnHeaders"]]
        for i, row in enumerate(body["rows"], start=1):
            if len(row) < len(names):
                reason = "short_row"
            elif as_day(value(row, names, "day")) is None:
                reason = "bad_day"
            elif any(n not in ("day", "video") and (row[j] is None or not PLAIN.match(row[j]))
                     for j, n in enumerate(names)):
                reason = "bad_value"
            else:
                continue
            want.add((page["landing_id"], i, reason))
    result = rows(T.landing_quarantine(spark, root))
    got = {(r["landing_id"], r["row_no"], r["reason"]) for r in result}
    assert got == want
    # Copies of a landing are reported once.
    assert len(result) == len(want)


def test_video_dim_fields(spark, root):
    newest = {}
    for page in records(root, "video_pages"):
        for item in (page["body"] or {}).get("items") or []:
            if item["id"] is None:
                continue
            order = (page["landed_at"], page["landing_id"])
            if item["id"] not in newest or order > newest[item["id"]][0]:
                newest[item["id"]] = (order, page["channel_id"], item)
    got = {r["video_id"]: r for r in rows(T.video_dim(spark, root))}
    assert set(got) == set(newest)
    for vid, (_, channel, item) in newest.items():
        have, sn = got[vid], item["snippet"] or {}
        assert have["channel_id"] == channel
        assert have["title"] == (sn.get("title") or "")[:200]
        tags = sn.get("tags")
        assert have["tags"] == (",".join(tags) if tags else None)
        m = DURATION.match((item.get("contentDetails") or {}).get("duration") or "x")
        want_s = None if not m else sum(int(g or 0) * k for g, k in
                                        zip(m.groups(), (86400, 3600, 60, 1)))
        assert have["duration_seconds"] == want_s
        details = item.get("liveStreamingDetails") or {}
        live = any(v is not None for v in details.values()) or \
            sn.get("liveBroadcastContent") in ("live", "upcoming")
        assert have["is_live"] == live
        assert have["language"] == (sn.get("defaultLanguage") or sn.get("defaultAudioLanguage"))
        pub = sn.get("publishedAt")
        assert have["publish_date"] == (as_day(pub[:10]) if pub else None)


def test_stitch_keeps_core_days_and_zero_fills(spark):
    def page(lid, family, headers, data):
        return (lid, dt.datetime(2025, 1, 1), "c1", "v1", family, dt.date(2025, 1, 1),
                dt.date(2025, 1, 31), 1,
                {"columnHeaders": [{"name": h, "columnType": None, "dataType": None}
                                   for h in headers], "rows": data, "nextPageToken": None})
    pages = spark.createDataFrame([
        page(1, "core", ["day", "views", "estimatedMinutesWatched", "averageViewDuration",
                         "averageViewPercentage"],
             [["2025-01-01", "10", "90", "12.345", "45.5"], ["2025-01-02", "5", "100", "x", None]]),
        page(2, "engagement", ["likes", "day", "comments", "shares", "subscribersGained"],
             [["3", "2025-01-02", "1", "1", "0"], ["7", "2025-01-03", "0", "0", "1"]]),
    ], schema_of("report_pages"))
    got = rows(vi.video_daily_metrics(pages), ["date"])
    assert [r["date"] for r in got] == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    first, second = got
    assert (first["likes"], first["impressions"], first["impression_ctr"]) == (0, 0, 0.0)
    assert (first["watch_time_hours"], first["avg_view_duration"], first["retention_rate"]) == \
        (1.5, half_even(12.345, 2), 0.455)
    assert (second["likes"], second["engagements_total"], second["watch_time_hours"],
            second["avg_view_duration"], second["retention_rate"]) == (3, 5, 1.67, 0.0, None)
