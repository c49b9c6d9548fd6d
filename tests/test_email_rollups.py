import datetime as dt
import math
import re

import pandas as pd

from plumline import tables as T
from plumline.plans import email as em

from collected import rows
from test_email import _records, _sequence_positions
from test_video import as_count, as_number

SINCE = pd.Timestamp("2025-01-01", tz="UTC")


def audience_ids(root):
    seq = _sequence_positions(_records(root, "audience_lists"), "lists")
    last = {}
    for user, pos, item in seq:
        if item["id"]:
            last[(user, item["id"])] = pos
    return seq, last


def test_growth_history_matches_a_brute_force(spark, data_root):
    root = f"{data_root}/sf0.01"
    seq, last = audience_ids(root)
    growth = _records(root, "growth_pages").to_dict("records")
    newest = {}
    for g in growth:
        if g["body"] is None:
            continue
        key = (g["user_id"], g["list_id"])
        order = (g["landed_at"], g["landing_id"])
        if key not in newest or order > newest[key][0]:
            newest[key] = (order, g["body"]["history"] or [])
    want, counters = [], {}
    for user, pos, item in seq:
        if not item["id"] or (user, item["id"]) not in newest:
            continue
        for h in newest[(user, item["id"])][1]:
            m = h["month"]
            if m is None or not re.fullmatch(r"\d{4}-\d{2}", m) or not 1 <= int(m[5:]) <= 12:
                continue
            counters[user] = counters.get(user, 0) + 1
            new, uns, cle = (as_count(h["subscribed"]), as_count(h["unsubscribed"]),
                             as_count(h["cleaned"]))
            want.append((user, counters[user], dt.date(int(m[:4]), int(m[5:]), 1),
                         last[(user, item["id"])], as_count(h["existing"], None),
                         new - uns - cle, new, uns, cle))
    got = [tuple(r.values()) for r in rows(T.audience_growth_monthly(spark, root),
                                           ["user_id", "audience_monthly_id"])]
    assert got == sorted(want)


def test_monthly_rollup_matches_a_brute_force(spark, data_root):
    root = f"{data_root}/sf0.01"
    _, audience = audience_ids(root)
    seq = _sequence_positions(_records(root, "campaign_pages"), "campaigns")
    reports = {}
    for r in _records(root, "campaign_reports").to_dict("records"):
        b = r["body"]
        if not b or not b["id"]:
            continue
        key = (r["user_id"], b["id"])
        order = (r["landed_at"], r["landing_id"])
        if key not in reports or order < reports[key][0]:
            reports[key] = (order, b)
    groups = {}
    for user, _, c in seq:
        sent = pd.to_datetime(c["send_time"], utc=True, errors="coerce", format="ISO8601") \
            if c["send_time"] else pd.NaT
        if c["status"] != "sent" or pd.isna(sent) or sent < SINCE or not c["id"]:
            continue
        if (user, c["id"]) not in reports:
            continue
        b = reports[(user, c["id"])][1]
        month = dt.date(int(c["send_time"][:4]), int(c["send_time"][5:7]), 1)
        aud = audience.get((user, (c["recipients"] or {}).get("list_id")))
        g = groups.setdefault((month, user, aud), {"emails": 0, "num": 0.0, "den": 0})
        emails = as_count(b["emails_sent"])
        g["emails"] += emails
        rate = as_number((b["opens"] or {}).get("open_rate"))
        if rate is not None and emails > 0:
            g["num"] += rate * emails
            g["den"] += emails
    got = {(r["month_start_date"], r["user_id"], r["audience_id"]): r
           for r in rows(T.campaign_monthly(spark, root))}
    assert set(got) == set(groups)
    for key, g in groups.items():
        assert got[key]["emails_sent"] == g["emails"]
        want = g["num"] / g["den"] if g["den"] else None
        have = got[key]["open_rate"]
        assert (have is None and want is None) or math.isclose(have, want, rel_tol=1e-12)
    by_user = {}
    for r in got.values():
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rs in by_user.items():
        ordered = sorted(rs, key=lambda r: (r["month_start_date"], r["audience_id"] is None,
                                            r["audience_id"] or 0))
        assert [r["campaign_monthly_id"] for r in ordered] == list(range(1, len(rs) + 1))


def test_list_health_has_one_row_for_a_list_that_repeats(spark):
    month = dt.date(2025, 3, 1)
    growth = spark.createDataFrame([(1, 9, 2, month, 50, 5, 1), (2, 9, 2, month, 50, 6, 1)],
                                   "audience_monthly_id long, user_id long, audience_id long, "
                                   "month_start_date date, subscribers_total long, unsubscribes long, "
                                   "cleaned long")
    monthly = spark.createDataFrame([(9, 2, month, 100)], "user_id long, audience_id long, "
                                    "month_start_date date, emails_sent long")
    lists = spark.createDataFrame([(9, 2, "l"), (9, 2, "l")],
                                  "user_id long, audience_id long, list_id string")
    got = em.campaign_list_health(growth, monthly, lists).collect()
    assert [(r.list_id, r.unsubscribe_rate, r.cleaned_rate, r.sends_per_subscriber) for r in got] == \
        [("l", 0.1, 0.02, 2.0)]
