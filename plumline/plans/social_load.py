"""Load job of the social and outreach warehouse: dimensions, daily facts and weekly boards.

Facts and boards of the professional network and the outreach tool carry the
generated keys of their dimensions.  The keys are stored beside the tables, so
a later load keeps them.  Each table is replaced as a whole by a new version;
loading the same landings twice gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumline.operators.keys import new_keys
from plumline.plans import social as so
from plumline.sources.landed import Landing
from plumline.sources.warehouse import Warehouse

QUARANTINE = "social_quarantine"
KEY_SCHEMA = "ext_id STRING, key BIGINT"
# The external id that names a table's account.
PAGE_TABLES = ("facebook_page_daily", "facebook_post_daily", "facebook_post_rank_weekly")


class SocialLoad:
    """One load of the landings under ``root`` into the warehouse under ``warehouse_root``."""

    def __init__(self, spark: SparkSession, root: str, warehouse_root: str):
        self.land = Landing(spark, root)
        self.wh = Warehouse(spark, warehouse_root)
        self.names: list[str] = []

    def run(self) -> DataFrame:
        """Load all tables, dimensions first; returns their row counts per account."""
        nameless = F.col("post_ext_id").isNull() & F.coalesce(F.col("grain") == "post", F.lit(False))
        self.wh.write(QUARANTINE, self.land.social_metrics.where(nameless))
        social, activity = self.land.social_metrics.where(~nameless), self.land.outreach_activity

        self._dimension("linkedin_account_dim", so.linkedin_account_dim(social), "account")
        self._dimension("linkedin_content_dim", so.linkedin_content_dim(social), "content", "post_ext_id")
        self._dimension("outreach_account_dim", so.outreach_account_dim(activity), "account")
        self._dimension("outreach_campaign_dim", so.outreach_campaign_dim(activity), "campaign")

        self._store("linkedin_account_daily", so.linkedin_account_daily(social), "linkedin_account")
        self._store("linkedin_post_daily", so.linkedin_post_daily(social), "linkedin_account",
                    "linkedin_content")
        self._store("facebook_page_daily", so.facebook_page_daily(social))
        self._store("facebook_post_daily", so.facebook_post_daily(social))
        self._store("outreach_campaign_daily", so.outreach_campaign_daily(activity), "outreach_account",
                    "outreach_campaign")

        daily = self.wh.read
        self._store("linkedin_post_rank_weekly", so.linkedin_post_rank_weekly(
            daily("linkedin_post_daily")), "linkedin_account", "linkedin_content")
        self._store("facebook_post_rank_weekly", so.facebook_post_rank_weekly(
            daily("facebook_post_daily")))
        self._store("outreach_campaign_rank_weekly", so.outreach_campaign_rank_weekly(
            daily("outreach_campaign_daily")), "outreach_account", "outreach_campaign")
        return self.row_counts()

    def keys(self, of: str) -> DataFrame:
        """Stored keys of a dimension, such as ``linkedin_account``."""
        return self.wh.read_appended(f"{of}_keys", KEY_SCHEMA)

    def _dimension(self, name: str, rows: DataFrame, entity: str, ext_id: str | None = None) -> None:
        """Give new external ids a key, then store the dimension with its stored keys."""
        of, ext_id = name.removesuffix("_dim"), ext_id or f"{entity}_ext_id"
        self.wh.append(f"{of}_keys", new_keys(self.keys(of), rows.select(F.col(ext_id).alias("ext_id"))))
        key = f"{entity}_id"
        keyed = rows.drop(key).join(self.keys(of).withColumnsRenamed({"ext_id": ext_id, "key": key}), ext_id)
        self._write(name, keyed.select(*rows.columns))

    def _store(self, name: str, rows: DataFrame, *dimensions: str) -> None:
        """Store a fact table or board with the keys of its dimensions."""
        for of in dimensions:
            entity = of.split("_")[1]
            ext_id = "post_ext_id" if entity == "content" else f"{entity}_ext_id"
            rows = rows.join(self.keys(of).withColumnsRenamed({"ext_id": ext_id, "key": f"{entity}_id"}),
                             ext_id, "left")
        self._write(name, rows)

    def _write(self, name: str, rows: DataFrame) -> None:
        self.wh.write(name, rows)
        self.names.append(name)

    def row_counts(self) -> DataFrame:
        """Rows of every loaded table per account (or page)."""
        counts = [self.wh.read(name).groupBy(
            F.lit(name).alias("table_name"),
            F.col("page_ext_id" if name in PAGE_TABLES else "account_ext_id").alias("account_ext_id")
        ).agg(F.count(F.lit(1)).alias("row_count")) for name in self.names]
        return reduce(DataFrame.unionByName, counts)
