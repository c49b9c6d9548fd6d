import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from plumline import tables as T
from plumline.plans import email as em
from plumline.sources.landed import schema_of

from collected import rows

LANDED = dt.datetime(2025, 2, 1, 12, 0)


def landed(spark, name, bodies):
    """Landed rows of ``name``: (context columns dict, body dict) pairs."""
    fields = [f.name for f in schema_of(name).fields]
    data = []
    for i, (context, body) in enumerate(bodies, start=1):
        row = {"landing_id": i, "landed_at": LANDED, "body": body, **context}
        data.append(tuple(row.get(f) for f in fields))
    return spark.createDataFrame(data, schema_of(name))


def campaign(cid, status, sent, list_id):
    return {"id": cid, "type": "regular", "status": status, "send_time": sent,
            "archive_url": None, "campaign_title": f"title {cid}",
            "settings": {"title": "", "subject_line": None, "from_name": None, "reply_to": None},
            "recipients": {"list_id": list_id}}


def report(cid, sent, open_rate):
    return {"id": cid, "emails_sent": sent, "unsubscribed": "1", "abuse_reports": None,
            "opens": {"opens_total": "5", "unique_opens": "4", "open_rate": open_rate},
            "clicks": {"clicks_total": "2", "unique_clicks": "1", "click_rate": None,
                       "click_to_open_rate": "n/a"},
            "bounces": {"hard_bounces": "", "soft_bounces": "1"}}


@pytest.fixture(scope="module")
def worked(spark):
    lists = landed(spark, "audience_lists", [
        ({"user_id": 1, "page_no": 1},
         {"lists": [{"id": "L1", "name": "One", "date_created": "2020-01-01T00:00:00+00:00"},
                    {"id": "L2", "name": "Two", "date_created": "bad"}]})])
    campaigns = landed(spark, "campaign_pages", [
        ({"user_id": 1, "page_no": 1}, {"campaigns": [
            campaign("c1", "sent", "2025-01-01T00:00:00Z", "L1"),
            campaign("c2", "sent", "2025-01-20T09:00:00Z", "L1"),
            campaign("c3", "sent", "2025-01-21T09:00:00Z", "L1"),
            campaign("c4", "sent", "2025-01-22T09:00:00Z", "L2"),
            campaign("c5", "sent", "2025-01-23T09:00:00Z", "unknown"),
            campaign("c6", "save", "", "L1"),
            campaign("c7", "sent", "2024-12-31T23:59:59Z", "L1"),
            campaign("c8", "sent", "2025-01-24T09:00:00Z", "L2")], "total_items": "8"})])
    reports = landed(spark, "campaign_reports", [
        ({"user_id": 1}, report("c1", "100", "0.5")),
        ({"user_id": 1}, report("c2", "300", "0.25")),
        ({"user_id": 1}, report("c3", "0", "0.9")),
        ({"user_id": 1}, report("c4", "400", None)),
        ({"user_id": 1}, report("c5", "50", "0.1")),
        ({"user_id": 1}, report("c7", "999", "0.9"))])
    ad = em.audience_dim(lists)
    passed = em.sent_since(em.campaign_sequence(campaigns))
    metric_rows = em.report_metric_rows(passed, reports, em.audience_keys(ad))
    monthly = em.campaign_monthly(em.campaign_report_metrics(metric_rows))
    return {"campaign_dim": em.campaign_dim(campaigns, passed=passed), "monthly": monthly,
            "ranks": em.campaign_rank_monthly(monthly), "audience_dim": ad,
            "rates": em.campaign_rates_monthly(metric_rows)}


def test_campaign_dimension_filters_and_numbers(worked):
    got = rows(worked["campaign_dim"], ["campaign_id"])
    assert [(r["source_campaign_id"], r["campaign_id"]) for r in got] == [
        ("c1", 1), ("c2", 2), ("c3", 3), ("c4", 4), ("c5", 5), ("c8", 6)]
    assert got[0]["campaign_name"] == "title c1"


def test_monthly_rollup_weights_rates_by_emails_sent(worked):
    got = rows(worked["monthly"], ["campaign_monthly_id"])
    assert [(r["campaign_monthly_id"], r["audience_id"], r["emails_sent"], r["open_rate"])
            for r in got] == [(1, 1, 400, 0.3125), (2, 2, 400, None), (3, None, 50, 0.1)]
    assert got[0]["month_start_date"] == dt.date(2025, 1, 1)
    assert got[0]["bounces_hard"] == 0 and got[0]["bounces_soft"] == 3
    assert got[0]["click_to_open_rate"] is None


def test_monthly_ranks_are_dense_both_ways(worked):
    got = {(r["metric_name"], r["audience_id"]): (r["rank_desc"], r["rank_asc"])
           for r in rows(worked["ranks"])}
    assert got[("emails_sent", 1)] == (1, 2)
    assert got[("emails_sent", 2)] == (1, 2)
    assert got[("emails_sent", None)] == (2, 1)
    assert got[("open_rate", 1)] == (1, 2)
    assert ("open_rate", 2) not in got
    assert got[("open_rate", None)] == (2, 1)
    ids = sorted(r["campaign_rank_monthly_id"] for r in rows(worked["ranks"]))
    assert ids == list(range(1, len(ids) + 1))


def test_campaign_grain_rates_use_delivered(worked):
    got = {r["campaign_id"]: r for r in rows(worked["rates"])}
    assert got[1]["open_rate"] == 4 / (100 - 0 - 1)
    assert got[3]["open_rate"] is None
    assert got[2]["click_to_open_rate"] == 1 / 4
    assert got[1]["month_start_date_id"] == 20250101


def test_audiences_keep_offsets_and_bad_dates(worked):
    got = rows(worked["audience_dim"], ["audience_id"])
    assert [(r["list_id"], r["audience_id"]) for r in got] == [("L1", 1), ("L2", 2)]
    assert got[0]["created_at"] == dt.datetime(2020, 1, 1) and got[1]["created_at"] is None


def _records(root: str, name: str) -> pd.DataFrame:
    """A landed table as plain Python values (nested lists stay lists)."""
    return pd.DataFrame(pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist())


def _sequence_positions(pages: pd.DataFrame, items: str) -> list[tuple]:
    """Brute force: walk each account's pages in order and enumerate items."""
    out = []
    pages = pages.drop_duplicates("landing_id").sort_values(
        ["user_id", "page_no", "landed_at", "landing_id"])
    for user, group in pages.groupby("user_id", sort=False):
        pos = 0
        for body in group["body"]:
            for item in (body or {}).get(items) or []:
                pos += 1
                out.append((user, pos, item))
    return out


def test_positional_ids_match_a_brute_force_walk(spark, data_root):
    root = f"{data_root}/sf0.01"
    lists = _records(root, "audience_lists")
    seq = _sequence_positions(lists, "lists")
    last = {}
    for user, pos, item in seq:
        if item["id"]:
            last[(user, item["id"])] = pos
    expected = sorted((u, last[(u, it["id"])], it["id"]) for u, p, it in seq if it["id"])
    got = sorted((r["user_id"], r["audience_id"], r["list_id"])
                 for r in rows(T.audience_dim(spark, root)))
    assert got == expected

    pages = _records(root, "campaign_pages")
    seq = _sequence_positions(pages, "campaigns")
    since = pd.Timestamp("2025-01-01", tz="UTC")
    passing, counters = [], {}
    for user, _, c in seq:
        sent = pd.to_datetime(c["send_time"], utc=True, errors="coerce", format="ISO8601") \
            if c["send_time"] else pd.NaT
        if c["status"] == "sent" and sent is not pd.NaT and not pd.isna(sent) and sent >= since:
            counters[user] = counters.get(user, 0) + 1
            passing.append((user, counters[user], c))
    last = {}
    for user, pos, c in passing:
        if c["id"]:
            last[(user, c["id"])] = pos
    expected = sorted((u, last[(u, c["id"])], c["id"]) for u, p, c in passing if c["id"])
    got = sorted((r["user_id"], r["campaign_id"], r["source_campaign_id"])
                 for r in rows(T.campaign_dim(spark, root)))
    assert got == expected


def test_user_dim_blanks_missing_values(spark, data_root):
    got = rows(T.user_dim(spark, f"{data_root}/sf0.01"))
    assert got and all(r["user_name"] is not None and r["user_email"] is not None for r in got)
    assert len({r["user_id"] for r in got}) == len(got)
