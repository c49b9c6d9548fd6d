"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot n has the golden
ratio point frac(n * 0.618...), and the source into whose share of the
cumulative targets the point falls.  These points spread evenly, so any stretch
of the mix holds each source close to its share.  A source's documents, in a
shuffled order that depends on their ids alone, form blocks of one slot's
size; its k-th slot takes its k-th block, starting over after the last one.

NULL and empty texts have size 0 and are never taken.  Documents without a
source form a source of their own, last in order.  Repeated rows each count.
An empty table gives an empty mix.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.llm.common import document_key, repeated, stored, words_of

# Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words of the mix for each word of the documents.
SHARE = 1.5
# Times that a document may be used.
MOST_USES = 2
# Words in a slot.
SLOT_WORDS = 64
# Part of the golden ratio after the point, in 2^-32 parts.
GOLDEN = 2654435769
# Buckets that a source's documents are shuffled into; slots numbered together.
BUCKETS = 1024
SLOT_PAGE = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_uses: int = MOST_USES) -> DataFrame:
    """Words that the mix takes of each source: in proportion to its weight, up to a limit.

    What exceeds a source's limit is shared out again by weight.  In order of
    limit per unit of weight, the sources up to some place stand at their
    limits, and the rest share what is left.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(ordered) - 1).withColumns(
        {"weight": F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)),
         "limit": most_uses * F.col("source_size").cast("double")})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = per_source.withColumn("level", (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before),
                                                                   F.lit(0.0)))
        / F.sum("weight").over(onward))
    # The first source whose limit lies above the level sets it for all that follow.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    return filled.select("source", "source_no", "source_size", F.least(
        F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def slot_sources(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """The schedule: slot number, its source's number, and its rank among the source's slots.

    ``targets`` has one row per source; sources are few, and their shares are
    read to the driver.
    """
    shares = targets.select("source_no", "target").orderBy("source_no").collect()
    until = list(accumulate(r.target for r in shares))
    total = until[-1] if until else 0.0
    # Slot number times GOLDEN modulo 2^32, in halves that do not overflow.
    low, high = F.col("id").bitwiseAND(0xFFFF), F.shiftright("id", 16).bitwiseAND(0xFFFF)
    point = (low * GOLDEN + F.shiftleft((high * GOLDEN).bitwiseAND(0xFFFF), 16)
             ).bitwiseAND(0xFFFFFFFF) / 2.0**32 * total
    passed = F.filter(F.array(*map(F.lit, until[:-1])).cast("array<double>"), lambda u: u <= point)
    slots = targets.sparkSession.range(round(total / slot_words)).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / SLOT_PAGE).alias("page"),
        F.get(F.array(*[F.lit(r.source_no) for r in shares]).cast("array<int>"),
              F.size(passed)).alias("source_no"))
    return running_sum(slots, F.lit(1), "page", "slot").select(
        "slot", "source_no", (F.col("until") - 1).alias("source_rank"))


def running_sum(df: DataFrame, size: Column, bucket: str, *order: str) -> DataFrame:
    """Add ``until``, the running sum of ``size`` over each source by bucket and order.

    Sums run inside a bucket, and over one row per bucket, so that no task sees
    all rows of a large source.
    """
    inside = Window.partitionBy("source_no", bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("source_no").orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = df.groupBy("source_no", bucket).agg(F.sum(size).alias("_sum")).select(
        "source_no", bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    return df.withColumn("_inside", F.sum(size).over(inside)).join(
        starts, ["source_no", bucket]).withColumn(
        "until", F.col("_start") + F.col("_inside")).drop("_inside", "_start")


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
          most_uses: int = MOST_USES, slot_words: int = SLOT_WORDS) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it.

    ``taken`` counts repeated words again.
    """
    return _taken(documents, weights, share, most_uses, slot_words).drop("id", "hash", "uses")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, whole, once for each time that it takes their beginning."""
    uses = _taken(documents, WEIGHTS, SHARE, MOST_USES, SLOT_WORDS)
    return repeated(documents, uses.groupBy("id", "hash").agg(F.sum("uses").alias("times")))


def _taken(documents: DataFrame, weights: tuple[float, ...], share: float, most_uses: int,
           slot_words: int) -> DataFrame:
    words = F.coalesce(F.size(words_of(F.col("text"))), F.lit(0))
    sizes = stored(documents.select(
        *document_key(), "doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(words).cast("long")
        .alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most_uses), "source-targets")
    of_source = targets.withColumnRenamed("source", "_source")
    sizes = sizes.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    shuffled = running_sum(
        sizes.where("size > 0").withColumn("_hash", F.xxhash64("doc_id"))
        .withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS))),
        F.col("size"), "_bucket", "_hash", "doc_id", "size")
    first = F.floor((F.col("until") - F.col("size")) / slot_words)
    blocks = shuffled.withColumn(
        "block", F.explode(F.sequence(first, F.floor((F.col("until") - 1) / slot_words)))
    ).withColumn("_words", F.least("until", (F.col("block") + 1) * slot_words)
                 - F.greatest(F.col("until") - F.col("size"), F.col("block") * slot_words))

    n_blocks = F.ceil(F.col("source_size") / slot_words)
    uses = slot_sources(targets, slot_words).join(
        targets.select("source_no", n_blocks.alias("_blocks")), "source_no").where(
        F.col("source_rank") < most_uses * F.col("_blocks")).groupBy(
        "source_no", (F.col("source_rank") % F.col("_blocks")).alias("block")).agg(
        F.count(F.lit(1)).alias("_uses"))

    times = F.coalesce("_uses", F.lit(0))
    columns = ["id", "hash", "doc_id", "source", "size", "source_size", "target"]
    taken = blocks.join(uses, ["source_no", "block"], "left").groupBy(
        "source_no", "until", *columns).agg(
        F.sum(F.col("_words") * times).alias("taken"),
        F.min_by(times, "block").cast("int").alias("uses"))
    return taken.select(*columns, "taken", "uses").unionByName(
        sizes.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"),
                                       F.lit(0).alias("uses")))
