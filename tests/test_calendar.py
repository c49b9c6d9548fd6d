import datetime as dt

from pyspark.sql import functions as F

from plumline.plans import calendar as cal

from collected import rows


def test_calendar_weeks_and_holidays(spark):
    bounds = spark.range(1).select(F.lit(dt.date(2022, 12, 30)).alias("start"),
                                   F.lit(dt.date(2025, 1, 2)).alias("end"))
    days = {r["date"]: r for r in rows(cal.calendar_days(bounds))}
    d = days[dt.date(2023, 1, 1)]
    assert (d["week_of_year"], d["iso_week"], d["day_of_week"], d["week_start_date"],
            d["is_holiday"], d["holiday_name"], d["day_name"], d["date_id"]) == \
        (1, 52, 7, dt.date(2022, 12, 26), True, "New Year's Day", "Sunday", 20230101)
    d = days[dt.date(2024, 1, 1)]
    assert (d["week_of_year"], d["iso_week"], d["day_of_week"], d["is_weekend"]) == (0, 1, 1, False)
    d = days[dt.date(2024, 12, 30)]
    assert (d["week_of_year"], d["iso_week"], d["week_end_date"]) == (52, 1, dt.date(2025, 1, 5))
    assert days[dt.date(2024, 7, 4)]["holiday_name"] == "Independence Day"
    assert days[dt.date(2024, 11, 28)]["is_holiday"] is False
    assert len(days) == (dt.date(2025, 1, 2) - dt.date(2022, 12, 30)).days + 1
    empty = spark.range(1).select(F.lit(dt.date(2025, 1, 2)).alias("start"),
                                  F.lit(dt.date(2025, 1, 1)).alias("end"))
    assert cal.calendar_days(empty).count() == 0
    plain = cal.calendar_days(bounds, holidays=[])
    assert plain.where("is_holiday").count() == 0


def test_month_chunks_tile_the_window(spark):
    windows = spark.createDataFrame(
        [("c1", dt.date(2023, 12, 15), dt.date(2024, 3, 2)),
         ("c2", dt.date(2024, 5, 3), dt.date(2024, 5, 3)),
         ("c3", dt.date(2024, 6, 1), dt.date(2024, 5, 1))],
        "channel_id string, window_start date, window_end date")
    got = rows(cal.month_chunks(windows), ["channel_id", "chunk_start"])
    assert [r["chunk_key"] for r in got] == [
        "2023-12-15_to_2023-12-31", "2024-01-01_to_2024-01-31", "2024-02-01_to_2024-02-29",
        "2024-03-01_to_2024-03-02", "2024-05-03_to_2024-05-03"]


def test_eligible_videos_by_publish_day(spark):
    windows = spark.createDataFrame([("c1", dt.date(2024, 1, 1), dt.date(2024, 3, 10))],
                                    "channel_id string, window_start date, window_end date")
    chunks = cal.month_chunks(windows)
    videos = spark.createDataFrame(
        [("v1", "c1", dt.date(2024, 1, 31)), ("v2", "c1", dt.date(2024, 2, 1)),
         ("v3", "c1", None), ("v4", "c2", dt.date(2024, 1, 1)),
         ("v5", "c1", dt.date(2024, 3, 11))],
        "video_id string, channel_id string, publish_date date")
    got = rows(cal.eligible_videos(chunks, videos, dt.date(2024, 3, 10)), ["chunk_start",
                                                                           "video_id"])
    assert [(r["chunk_key"][:7], r["video_id"]) for r in got] == [
        ("2024-01", "v1"), ("2024-02", "v1"), ("2024-02", "v2"), ("2024-03", "v1"),
        ("2024-03", "v2")]


def test_backfill_window_defaults_to_a_year(spark):
    channels = spark.createDataFrame([("c1",), ("c2",)], "channel_id string")
    videos = spark.createDataFrame([("v1", "c1", dt.date(2020, 5, 1)), ("v2", "c1", None),
                                    ("v3", "c2", None)],
                                   "video_id string, channel_id string, publish_date date")
    got = {r["channel_id"]: r for r in rows(cal.backfill_window(channels, videos,
                                                                dt.date(2026, 1, 10)))}
    assert got["c1"]["window_start"] == dt.date(2020, 5, 1)
    assert got["c2"]["window_start"] == dt.date(2025, 1, 10)
    assert got["c2"]["window_end"] == dt.date(2026, 1, 10)
