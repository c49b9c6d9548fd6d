import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from plumline.plans import load_audit
from plumline.plans import video as vi
from plumline.sources.landed import schema_of

from collected import rows


def report(landing, video, headers, values, family="core"):
    """A landed report made up for the test."""
    at = dt.datetime(2025, 3, landing, tzinfo=dt.timezone.utc)
    day = dt.date(2025, 1, 1)
    return (landing, at, "channel", video, family, day, day, 1,
            ([(h, None, None) for h in headers], values, None))


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([
        report(1, "a", ["day", "views", "likes"], [["2025-01-01", "1", "x \"y\""], ["2025-01-02", None]]),
        report(2, None, ["video", "views", "day"], [["b", "5", "2025-01-01"], ["a", "7", "2025-01-01"]]),
        report(3, None, ["day", "views"], [["2025-01-01", "9"], ["no day", "8"]], "channel"),
        report(4, "c", ["day", "views"], []),
    ], schema_of("report_pages"))


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_packed_days_hold_the_values_of_the_unpacked_rows(spark, pages):
    key = ["landing_id", "row_no", "metric_name"]
    want = vi.report_values(pages).where("day IS NOT NULL")
    got = vi.report_days(pages).selectExpr("*", "inline(metrics)").select(*want.columns)
    assert rows(got, key) == rows(want, key)


def test_lifetime_totals_shuffle_reports_once(spark, pages):
    daily = vi.video_daily_metrics(pages)
    assert shuffles(daily.groupBy("video_id", "channel_id").sum("views")) == 1


def test_restatements_shuffle_no_unpacked_values(spark, pages):
    found = vi.report_restatements(vi.report_days(pages).selectExpr("*", "inline(metrics)"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert shuffles(found) == 1 and plan.index("inline(metrics") < plan.index("Exchange hashpartitioning")


def test_partitions_grow_with_the_rows_to_unpack(spark, pages, monkeypatch):
    assert vi.reports_by(pages, "video_id").rdd.getNumPartitions() == 4
    monkeypatch.setattr(vi, "ROWS_PER_PARTITION", 1)
    assert vi.reports_by(pages, "video_id").rdd.getNumPartitions() == 6


def test_rows_of_other_days_are_not_shuffled(spark, pages):
    day = dt.date(2025, 1, 2)
    moved = vi.reports_by(pages, "video_id", days=(day, day))
    assert [r["_rows"] for r in moved.collect()] == [[["2025-01-02", None]]]
    want = vi.video_daily_rows(pages).where(F.col("date") == day)
    assert rows(vi.video_daily_rows(pages, (day, day))) == rows(want) != []


def test_load_audit_shuffles_no_whole_responses(spark, pages):
    once, twice = (load_audit.report_load_audit(p) for p in (pages, pages.union(pages)))
    assert shuffles(once) == 2
    key = ["channel_id", "family", "start_date", "fate"]
    assert rows(twice, key) == rows(once, key) != []
