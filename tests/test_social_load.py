from pyspark.sql import functions as F

from plumline import tables as T
from plumline.operators.keys import new_keys
from plumline.plans.social_load import PAGE_TABLES, QUARANTINE, SocialLoad
from plumline.sources.landed import Landing

from collected import rows

KEYED = {"linkedin_account_daily": ["account"], "linkedin_post_daily": ["account", "content"],
         "linkedin_post_rank_weekly": ["account", "content"], "outreach_campaign_daily": ["account", "campaign"],
         "outreach_campaign_rank_weekly": ["account", "campaign"]}


def test_keys_stay_and_never_clash(spark):
    ids = spark.createDataFrame([(x,) for x in ["b", "a", None, "a", "c", "d"]], "ext_id string")
    none = spark.createDataFrame([], "ext_id string, key long")
    # All ids fall into one bucket, as if their hashes were equal.
    first = new_keys(none, ids, bucket=F.lit(7))
    keys = {r["ext_id"]: r["key"] for r in rows(first)}
    assert sorted(keys) == ["a", "b", "c", "d"] and sorted(keys.values()) == [1, 2, 3, 4]
    more = ids.union(spark.createDataFrame([("e",), ("f",)], "ext_id string"))
    for bucket in (None, F.length("ext_id"), F.ascii("ext_id") % 2):
        later = {r["ext_id"]: r["key"] for r in rows(new_keys(first, more, bucket=bucket))}
        assert sorted(later) == ["e", "f"] and sorted(later.values()) == [5, 6]


def test_load_links_every_table_and_repeats_nothing(spark, data_root, scratch):
    root = f"{data_root}/odd"
    job = SocialLoad(spark, root, scratch)
    counts = rows(job.run(), ["table_name", "account_ext_id"])
    assert len(job.names) == 12
    land = Landing(spark, root)
    nameless = land.social_metrics.where("grain = 'post' AND post_ext_id IS NULL").count()
    assert job.wh.read(QUARANTINE).count() == nameless
    for name in job.names:
        stored = job.wh.read(name)
        account = "page_ext_id" if name in PAGE_TABLES else "account_ext_id"
        assert {r[account]: r["count"] for r in rows(stored.groupBy(account).count())} == \
            {r["account_ext_id"]: r["row_count"] for r in counts if r["table_name"] == name}
        # Daily tables hold the same rows as when built alone; only the keys are new.
        if name.endswith("_daily"):
            plain = getattr(T, name)(spark, root)
            if "post_ext_id" in plain.columns:
                plain = plain.where("post_ext_id IS NOT NULL")
            assert rows(stored.select(plain.columns).exceptAll(plain)) == []
            assert stored.count() == plain.count()
        for entity in KEYED.get(name, []):
            dim = job.wh.read(f"{name.split('_')[0]}_{entity}_dim").select(f"{entity}_id")
            assert dim.count() == dim.distinct().count()
            assert stored.where(f"{entity}_id IS NULL").count() == 0
            assert stored.join(dim, f"{entity}_id", "left_anti").count() == 0

    before = {of: rows(job.keys(of), ["key"]) for of in ("linkedin_content", "outreach_campaign")}
    again = SocialLoad(spark, root, scratch)
    assert rows(again.run(), ["table_name", "account_ext_id"]) == counts
    assert {of: rows(again.keys(of), ["key"]) for of in before} == before
