"""Merkle fingerprints of documents over their passages and sections.

A text is cut into passages after each line break and each full stop.  A passage
is cut further where a hash rolling over its last two words is a multiple of
LEAF_WORDS, and these parts are the leaves of the tree.  A section is a run of
leaves that ends where a leaf's hash is a multiple of SECTION_LEAVES.  So an edit
moves no borders but its own, and a long passage keeps the leaves that it leaves
alone.  The root is a digest of the sections' hashes: equal roots
mean equal texts, and unequal sections show where two texts differ.

NULL has the fingerprint of empty text, which has one empty leaf.  Rows that
repeat a document exactly get the same result row each.  Several texts under
one id, or without an id, are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.llm.common import document_key, let, stored, text_or_empty

# Leaves in a section, and words in a leaf of a long passage, on average.
SECTION_LEAVES = 8
LEAF_WORDS = 8
PASSAGE_END = r"(?<=\n|\. )"
# Scripts without blanks have a word for each character, and punctuation splits unbroken text.
WORD_END = (r"(?<=[\s\p{IsPunctuation}\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
            r"(?!\z)")


def leaves(text: Column) -> Column:
    """Hashes of the leaves of a text, in order."""
    def cut(words: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: (i == F.size(words)) | (
            (i > 1) & (F.xxhash64(F.get(words, i - 2), F.get(words, i - 1)) % LEAF_WORDS == 0)))
        return let(ends, lambda e: F.transform(e, lambda end, k: let(
            F.when(k > 0, F.get(e, k - 1)).otherwise(0),
            lambda start: F.xxhash64(F.slice(words, start + 1, end - start)))))

    return F.flatten(F.transform(F.split(text, PASSAGE_END), lambda x: let(
        F.split(x, WORD_END), cut)))


def sections(tree: Column) -> Column:
    """Per section: its first leaf (from 0), its number of leaves, and its hash."""
    def between(ends: Column) -> Column:
        def one(end: Column, k: Column) -> Column:
            return let(F.when(k > 0, F.get(ends, k - 1)).otherwise(0), lambda start: F.struct(
                start.alias("first"), (end - start).alias("leaves"),
                F.xxhash64(F.slice(tree, start + 1, end - start)).alias("hash")))
        return F.transform(ends, one)

    last = F.size(tree)
    return let(F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
        F.get(tree, i - 1) % SECTION_LEAVES == 0)), between)


def root(tree: Column) -> Column:
    """The fingerprint: SHA-256 (hex) over the hashes of the sections."""
    return F.sha2(F.array_join(F.transform(sections(tree), lambda s: s["hash"]), " "), 256)


def likeness(one: Column, other: Column) -> Column:
    """Shared leaves of two trees as a part of the larger tree's distinct leaves (0 to 1)."""
    return F.size(F.array_intersect(one, other)) / F.greatest(
        F.size(F.array_distinct(one)), F.size(F.array_distinct(other)))


def changed_sections(one: Column, other: Column) -> Column:
    """Sections of the first tree that the second tree does not hold."""
    return let(F.transform(sections(other), lambda s: s["hash"]), lambda known: F.filter(
        sections(one), lambda s: ~F.array_contains(known, s["hash"])))


def _previous(keys: DataFrame) -> DataFrame:
    """Each key with the key before it in ascending order; the first follows the last.

    Keys are sorted over all tasks by range.  Only one row per range is needed
    to join the ranges up.
    """
    row = F.struct("id", "hash", "n_chars")
    ranges = stored(keys.repartitionByRange("id", "hash").withColumn(
        "range", F.spark_partition_id()), "document-order")
    everything = Window.orderBy("range")
    ends = ranges.groupBy("range").agg(F.max(row).alias("end"))
    before = ends.select("range", F.coalesce(
        F.lag("end").over(everything), F.last("end").over(
            everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .alias("end"))
    return ranges.withColumn("before", F.lag(row).over(
        Window.partitionBy("range").orderBy("id", "hash"))).join(before, "range").select(
        "id", "hash", F.coalesce("before", "end").alias("before"))


def compared_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare the two.

    The edited text has the last half of the code points replaced by the first
    ones of the next document by id (after the last comes the first).  The
    likeness to the edited text and to the next document shows how fingerprints
    tell a revision from another text.
    """
    text = text_or_empty()
    # Both sides of the join below read these columns as they are, and so share one shuffle.
    texts = documents.select(
        *document_key(), text.alias("text")
    ).repartition("id", "hash")
    n_chars = F.length("text").cast("long")
    order = _previous(documents.select(
        *document_key(), F.length(text).cast("long").alias("n_chars")).distinct())

    copy = F.row_number().over(Window.partitionBy("id", "hash").orderBy("hash"))
    following = texts.withColumn("copy", copy).where("copy = 1").join(order, ["id", "hash"]).select(
        F.col("before.id").alias("id"), F.col("before.hash").alias("hash"),
        F.expr("substring(text, 1, int(before.n_chars div 2))").alias("next_start"),
        leaves(F.col("text")).alias("next_tree"))
    edited = texts.join(following, ["id", "hash"]).select(
        F.nullif("id", F.lit(-2**63)).alias("doc_id"), n_chars.alias("n_chars"),
        leaves(F.col("text")).alias("tree"), "next_tree", F.concat(
            F.expr("substring(text, 1, length(text) - length(text) div 2)"), "next_start")
        .alias("edited")).withColumn("edited_tree", leaves(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        root(F.col("tree")).alias("fingerprint"),
        root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"))
