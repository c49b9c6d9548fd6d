"""Generated keys that stay with their external ids.

Keys are whole numbers, given out once and stored as (id, key) rows.  A later
run looks known ids up and numbers only new ones, after the highest key in use.
New ids are dealt into buckets; a bucket's keys start after the keys of the
buckets before it, so no task sorts more than one bucket and no two ids can
share a key, whatever they hash to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumline.operators.sequence import number_in_order

BUCKET_IDS = 100_000


def new_keys(known: DataFrame, ids: DataFrame, bucket: Column | None = None) -> DataFrame:
    """(ext_id, key) rows for the ids (column ``ext_id``) that ``known`` does not hold.

    NULL ids get no key; repeated ids get one.  ``bucket`` replaces the choice
    of an id's bucket.
    """
    fresh = ids.select("ext_id").where("ext_id is not null").distinct().join(
        known.select("ext_id"), "ext_id", "left_anti")
    highest, n = known.agg(F.coalesce(F.max("key"), F.lit(0))).head()[0], fresh.count()
    if bucket is None:
        bucket = F.pmod(F.xxhash64("ext_id"), F.lit(n // BUCKET_IDS + 1))
    numbered = number_in_order(fresh.withColumn("bucket", bucket), [], ["bucket"], ["ext_id"], "n")
    return numbered.select("ext_id", (F.col("n") + highest).alias("key"))
