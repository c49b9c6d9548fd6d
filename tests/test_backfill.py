import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from plumline import tables as T
from plumline.plans import backfill as bf
from plumline.plans import calendar as cal
from plumline.plans import video as vi
from plumline.sources.landed import Landing

from collected import rows

FACT_KEY = ["video_id", "date_id"]


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def one_shot(spark, root, tmp_path_factory):
    job = bf.VideoBackfill(spark, root, str(tmp_path_factory.mktemp("one-shot")), T.AS_OF)
    facts = rows(job.run(), FACT_KEY)
    return job, facts


def test_resumed_backfill_equals_an_uninterrupted_one(spark, root, one_shot, scratch):
    job, facts = one_shot
    resumed = bf.VideoBackfill(spark, root, scratch, T.AS_OF)
    resumed.run(chunk_filter=F.col("chunk_end") < F.lit(dt.date(2025, 1, 1)))
    partial_versions = resumed.wh.versions(bf.VIDEO_FACTS)
    first_months = resumed.wh.month_versions(bf.VIDEO_FACTS)
    assert first_months and max(first_months) < 202501
    again = rows(resumed.run(), FACT_KEY)
    assert again == facts
    # The resumed run wrote only the months of its own chunks, all in one version.
    newest = resumed.wh.month_versions(bf.VIDEO_FACTS)
    rewritten = {m: v for m, v in newest.items() if v not in partial_versions}
    assert rewritten and min(rewritten) >= 202501
    assert len(resumed.wh.versions(bf.VIDEO_FACTS)) == len(partial_versions) + 1
    assert {m: v for m, v in newest.items() if m < 202501} == first_months
    merged = resumed.wh.read_appended(bf.LEDGER, bf.LEDGER_SCHEMA).where("state = 'merged'")
    assert merged.count() == merged.select("channel_id", "chunk_key").distinct().count()
    assert rows(resumed.wh.read(bf.CHANNEL_FACTS), ["channel_id", "date_id"]) == \
        rows(job.wh.read(bf.CHANNEL_FACTS), ["channel_id", "date_id"])
    for name in bf.DIMENSION_KEYS:
        assert rows(resumed.wh.read(name), bf.DIMENSION_KEYS[name]) == \
            rows(job.wh.read(name), bf.DIMENSION_KEYS[name])


class Stopped(Exception):
    pass


def test_a_run_stopped_between_batches_keeps_the_merged_ones(spark, root, one_shot, scratch,
                                                             monkeypatch):
    _, facts = one_shot
    monkeypatch.setattr(bf, "BATCH_ROWS", len(facts) // 6)
    job = bf.VideoBackfill(spark, root, scratch, T.AS_OF)
    merge_months, merged = job.merge_months, []

    def stop_after_three(fresh, months):
        if len(merged) == 3:
            raise Stopped
        merge_months(fresh, months)
        merged.append(months)

    monkeypatch.setattr(job, "merge_months", stop_after_three)
    with pytest.raises(Stopped):
        job.run()
    assert max(map(len, merged)) > 1
    before = job.wh.month_versions(bf.VIDEO_FACTS)
    assert before and set(before) <= {m for months in merged for m in months}
    resumed = bf.VideoBackfill(spark, root, scratch, T.AS_OF)
    staged = []
    stage = resumed._stage_months
    monkeypatch.setattr(resumed, "_stage_months",
                        lambda *args: staged.extend(args[-1]) or stage(*args))
    assert rows(resumed.run(), FACT_KEY) == facts
    assert staged and min(staged) > merged[-1][-1]
    after = resumed.wh.month_versions(bf.VIDEO_FACTS)
    assert {m: after[m] for m in before} == before


def test_rerun_without_new_landings_changes_no_fact_table(spark, root, one_shot):
    job, facts = one_shot
    before = job.wh.versions(bf.VIDEO_FACTS)
    assert rows(job.run(), FACT_KEY) == facts
    assert job.wh.versions(bf.VIDEO_FACTS) == before


def test_ledger_records_all_eligible_work(spark, root, one_shot):
    job, _ = one_shot
    land = Landing(spark, root)
    videos = vi.video_dim(land.video_pages)
    chunks = cal.month_chunks(cal.backfill_window(vi.channel_dim(land.channel_responses),
                                                  videos, T.AS_OF))
    expected = bf.progress_rows(cal.eligible_videos(chunks, videos, T.AS_OF), chunks).distinct()
    order = ["channel_id", "chunk_key", "video_id", "state"]
    assert rows(job.wh.read_appended(bf.LEDGER, bf.LEDGER_SCHEMA), order) == \
        rows(expected, order)


def test_backfill_facts_are_enriched_rows_inside_chunks(spark, root, one_shot):
    _, facts = one_shot
    enriched = {(r["video_id"], r["date_id"]): r for r in rows(T.enrich_video_facts(spark, root))}
    assert facts
    for r in facts:
        assert enriched[(r["video_id"], r["date_id"])] == r


def test_pending_work_skips_merged_chunks_and_done_videos(spark):
    eligible = spark.createDataFrame(
        [("c", "k1", "a"), ("c", "k1", "b"), ("c", "k2", "a"), ("c", "k2", "b"),
         ("c", "k3", "a")], "channel_id string, chunk_key string, video_id string")
    ledger = spark.createDataFrame(
        [("c", "k1", None, "merged"), ("c", "k2", "a", "done")],
        "channel_id string, chunk_key string, video_id string, state string")
    got = {(r["chunk_key"], r["video_id"]) for r in rows(bf.pending_work(eligible, ledger))}
    assert got == {("k2", "b"), ("k3", "a")}
    recorded = bf.record_progress(ledger, eligible.where("chunk_key = 'k2'"),
                                  eligible.select("channel_id", "chunk_key").distinct()
                                  .where("chunk_key = 'k2'"))
    twice = bf.record_progress(recorded, eligible.where("chunk_key = 'k2'"),
                               eligible.select("channel_id", "chunk_key").distinct()
                               .where("chunk_key = 'k2'"))
    order = ["chunk_key", "video_id", "state"]
    assert rows(twice, order) == rows(recorded, order)


def test_months_stored_for_the_first_time_are_not_gathered_again(spark, root, scratch, monkeypatch):
    job = bf.VideoBackfill(spark, root, scratch, T.AS_OF)
    facts = spark.createDataFrame([("c", 20250131, 5), ("c", 20250201, 6)],
                                  "channel_id string, date_id int, channel_views bigint")
    monkeypatch.setattr(job.wh, "write_months", None)
    job._merge_months(bf.CHANNEL_FACTS, bf.CHANNEL_FACT_SCHEMA, facts, bf.upsert_channel_daily, [202501, 202502])
    assert set(job.wh.month_versions(bf.CHANNEL_FACTS)) == {202501, 202502}
    assert rows(job.wh.read(bf.CHANNEL_FACTS).select(*facts.columns), ["date_id"]) == rows(facts, ["date_id"])


def test_pending_days_span_whole_months():
    assert bf.month_days(202312, 202402) == (dt.date(2023, 12, 1), dt.date(2024, 2, 29))


def test_chunk_rows_are_picked_without_shuffling_daily_rows_by_month(spark):
    day = dt.date
    per_video, bulk = True, False
    daily = spark.createDataFrame(
        [("a", "c", day(2025, 1, 9), per_video), ("a", "c", day(2025, 1, 10), per_video),
         ("a", "c", day(2025, 2, 1), per_video), ("a", "c", day(2025, 2, 2), bulk),
         ("a", "c", day(2025, 3, 1), bulk), ("unknown", "c", day(2025, 2, 3), bulk),
         ("unknown", "c", day(2025, 2, 4), per_video), ("a", "other", day(2025, 2, 5), bulk)],
        "video_id string, channel_id string, date date, per_video boolean").repartition(4, "video_id")
    daily = daily.select("*", *[F.lit(1).alias(c) for c in vi.VIDEO_FACT_COLUMNS if c not in (
        "video_id", "channel_id", "date_id", "content_length_category", "unique_views", "is_live")])
    dim = spark.createDataFrame([("a", 30, False)], "video_id string, duration_seconds int, is_live boolean")
    chunks = spark.createDataFrame(
        [("c", "jan", day(2025, 1, 10), day(2025, 1, 31)), ("c", "feb", day(2025, 2, 1), day(2025, 2, 28))],
        "channel_id string, chunk_key string, chunk_start date, chunk_end date")
    listed = spark.createDataFrame([("c", "jan", "a")], "channel_id string, chunk_key string, video_id string")
    facts = bf.chunk_video_facts(daily, daily.select("video_id", "channel_id").distinct(), dim, chunks, listed)
    assert [(r["video_id"], r["date_id"]) for r in rows(facts, FACT_KEY)] == [
        ("a", 20250110), ("a", 20250202), ("unknown", 20250203)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = facts.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("_month" in k for k in keys)


def test_reported_videos_come_from_both_report_layouts(spark, root):
    pages = Landing(spark, root).report_pages
    want = vi.report_values(pages.where("family = 'core'")).where("video_id IS NOT NULL")
    key = ["video_id", "channel_id"]
    assert rows(vi.reported_videos(pages), key) == rows(want.select(*key).distinct(), key) != []
