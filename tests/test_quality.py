"""Rule report, account dimensions, list health and tag totals on small rows."""

import datetime as dt

from plumline.plans import email as em
from plumline.plans import quality as qa
from plumline.plans import social as so
from plumline.plans import video as vi

from collected import rows


def test_each_kind_of_violation_is_found_once(spark):
    accounts = spark.createDataFrame(
        [(1, "a", "x" * 256), (2, "b", "fine"), (2, "c", None), (None, "d", "no key")],
        "account_id long, account_ext_id string, account_name string")
    campaigns = spark.createDataFrame(
        [(1, "p", "a", "n", "active"), (2, "p", "gone", "n", "active"), (3, "q", None, "n", "active")],
        "campaign_id long, campaign_ext_id string, account_ext_id string, campaign_name string, "
        "status string").selectExpr("*", "null start_date_id", "null end_date_id")
    found = qa.constraint_violations({"outreach_account_dim": accounts,
                                      "outreach_campaign_dim": campaigns})
    assert sorted((r["table_name"], r["rule"], r["columns"], r["row_key"]) for r in rows(found)) == [
        ("outreach_account_dim", "max_length", "account_name", '{"account_id":1}'),
        ("outreach_account_dim", "primary_key", "account_id", '{"account_id":2}'),
        ("outreach_account_dim", "primary_key", "account_id", "{}"),
        ("outreach_campaign_dim", "foreign_key", "account_ext_id", '{"account_ext_id":"gone"}'),
        ("outreach_campaign_dim", "not_null", "account_ext_id", '{"campaign_id":3}'),
        ("outreach_campaign_dim", "unique", "campaign_ext_id", '{"campaign_ext_id":"p"}')]


def test_missing_references_are_reported_once_with_their_rows(spark):
    pages = spark.createDataFrame([("p", 1)], "page_ext_id string, date_id int")
    posts = spark.createDataFrame([(str(i), 1, page) for i, page in enumerate(["p", "q", "q", None, "r"])],
                                  "post_ext_id string, date_id int, page_ext_id string")
    found = rows(qa.constraint_violations({"facebook_page_daily": pages, "facebook_post_daily": posts})
                 .where("rule = 'foreign_key'"), ["row_key"])
    assert [(r["row_key"], r["detail"]) for r in found] == [
        ('{"page_ext_id":"q"}', "2 rows, no matching facebook_page_daily row"),
        ('{"page_ext_id":"r"}', "1 rows, no matching facebook_page_daily row")]


def test_weekly_boards_are_checked(spark):
    dates = spark.createDataFrame([(20250106, dt.date(2025, 1, 6))], "date_id int, date date").selectExpr(
        "*", "'' month_name", "'' day_name", "'' holiday_name")
    board = spark.createDataFrame(
        [(20250106, "p", "x", "reach", 1.0, 1, 1), (20250106, "p", "x", "reach", 2.0, 2, 2),
         (20250113, "p", "y", "reach", None, 1, 1)],
        "week_start_date_id int, page_ext_id string, post_ext_id string, metric_name string, "
        "metric_value double, rank_desc int, rank_asc int")
    found = rows(qa.constraint_violations({"dim_date": dates, "facebook_post_rank_weekly": board}))
    assert sorted((r["rule"], r["columns"]) for r in found) == [
        ("foreign_key", "week_start_date_id"), ("not_null", "metric_value"),
        ("primary_key", "week_start_date_id,page_ext_id,post_ext_id,metric_name")]


def test_accounts_take_the_name_of_their_newest_landing(spark):
    at = dt.datetime(2025, 1, 1)
    social = spark.createDataFrame(
        [(1, at, "linkedin", "A", " Old"), (2, at, "linkedin", "A", None),
         (1, at, "linkedin", "a", "Other "), (3, at, "facebook", "F", "Page")],
        "landing_id long, landed_at timestamp, platform string, account_ext_id string, "
        "account_name string")
    got = rows(so.linkedin_account_dim(social), ["account_ext_id"])
    assert [(r["account_ext_id"], r["account_name"], r["account_url"]) for r in got] == [
        ("A", None, None), ("a", "Other ", None)]
    assert len({r["account_id"] for r in got} - {None}) == 2


def test_list_health_keeps_months_without_campaigns(spark):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    growth = spark.createDataFrame(
        [(1, 2, jan, 7, 100, 5, 1), (1, 2, jan, 8, 999, 9, 9), (1, 2, feb, 9, 0, 1, 0)],
        "user_id long, audience_id long, month_start_date date, audience_monthly_id long, "
        "subscribers_total long, unsubscribes long, cleaned long")
    monthly = spark.createDataFrame(
        [(1, 2, jan, 250), (1, 3, jan, 10)],
        "user_id long, audience_id long, month_start_date date, emails_sent long")
    lists = spark.createDataFrame([(1, 2, "L")], "user_id long, audience_id long, list_id string")
    got = rows(em.campaign_list_health(growth, monthly, lists), ["month_start_date"])
    assert [tuple(r.values())[2:] for r in got] == [
        (jan, "L", 100, 5, 1, 0.05, 0.01, 250, 2.5), (feb, "L", 0, 1, 0, None, None, None, None)]


def test_a_video_counts_once_under_each_of_its_tags(spark):
    pages = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "C", ([("v", ([" Ärger", "ärger ", "a,b", "", None],)),
                                            ("w", (["ÄRGER"],)), ("u", (None,))],))],
        "landing_id long, landed_at timestamp, channel_id string, "
        "body struct<items: array<struct<id: string, snippet: struct<tags: array<string>>>>>")
    daily = spark.createDataFrame([("v", 3, 0.5, 1), ("v", 1, 0.5, 1)],
                                  "video_id string, views long, watch_time_hours double, "
                                  "engagements_total long")
    got = rows(vi.tag_performance(daily, pages), ["tag"])
    assert [tuple(r.values()) for r in got] == [
        ("C", "a,b", 1, 4, 1.0, 2, 0.5), ("C", "ärger", 2, 4, 1.0, 2, 0.5)]
