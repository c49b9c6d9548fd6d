"""Remove runs of lines that repeat across the corpus, found by content-defined chunks.

A text is cut into chunks of lines.  A chunk ends where a hash rolling over the
last two lines' hashes is a multiple of CHUNK_LINES, so equal passages are cut
alike wherever they stand.  Every two neighbouring lines with words are a small
chunk as well.  These overlap, so together they cover a repeated run of two or
more lines from its first line to its last, wherever the larger chunks end.

Chunks are grouped by hash over the whole corpus; the first by document id and
place stays.  Others are removed once their bytes are found equal to the first
one's.  A chunk that overlaps the first one in the same text stays too.

NULL counts as empty text.  Rows that repeat a document exactly count as one
document, and each gets the same result.  Documents are kept even when no line
is left of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.llm.common import WORD, keyed, let, stored, text_or_empty

# Lines in a chunk on average.
CHUNK_LINES = 3
# Lines with words in a small chunk; larger chunks have more.
MIN_LINES = 2


def chunks(text: Column) -> Column:
    """Chunks of a text: first line (from 0), number of lines, and hash of their bytes."""
    def ends(hashes: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(hashes)), lambda i: (i == F.size(hashes)) | (
            (i > 1) & (F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1)) % CHUNK_LINES == 0)))

    def cut(lines: Column) -> Column:
        return let(ends_of(lines), lambda e: F.transform(e, lambda end, k: let(
            F.when(k > 0, F.get(e, k - 1)).otherwise(0), lambda first: F.struct(
                first.alias("first"), (end - first).alias("lines"),
                F.xxhash64(chunk_text(lines, first, end - first)).alias("digest"),
                F.size(F.filter(F.slice(lines, first + 1, end - first),
                                lambda x: x.rlike(WORD))).alias("filled")))))

    def ends_of(lines: Column) -> Column:
        return let(F.transform(lines, lambda x: F.xxhash64(x)), ends)

    def small(lines: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.size(lines) - 1),
                          lambda i: F.get(lines, i).rlike(WORD))
        return let(filled, lambda at: F.transform(
            F.slice(at, MIN_LINES, F.size(at)), lambda last, k: let(F.get(at, k), lambda first: F.struct(
                first.alias("first"), (last - first + 1).alias("lines"),
                F.xxhash64(chunk_text(lines, first, last - first + 1)).alias("digest"),
                F.lit(MIN_LINES).alias("filled")))))

    return let(F.split(text, "\n"), lambda lines: F.concat(
        F.filter(cut(lines), lambda c: c["filled"] > MIN_LINES), small(lines)))


def chunk_text(lines: Column, first: Column, n: Column) -> Column:
    """The given lines as one text."""
    return F.array_join(F.slice(lines, first + 1, n), "\n")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """All documents with all columns, less repeated chunks of lines.

    ``text`` and ``n_chars`` (where there is one) follow the removal, and
    ``removed_lines`` says how many lines went.
    """
    texts = keyed(documents).repartition("id", "hash")
    found = stored(keyed(documents.select("doc_id", "text")).select(
        "id", "hash", F.explode(chunks(text_or_empty("doc.text"))).alias("chunk"))
        .select("id", "hash", "chunk.first", "chunk.lines", "chunk.digest"), "line-chunks")
    place = F.struct("id", "hash", "first", "lines")
    groups = found.groupBy("digest").agg(F.min(place).alias("kept"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1")

    lines = F.split(text_or_empty("doc.text"), "\n")
    kept_text = texts.join(groups.select("kept.*", "digest"), ["id", "hash"]).groupBy(
        "digest").agg(F.min(chunk_text(lines, F.col("first"), F.col("lines"))).alias("bytes"))
    kept = F.col("kept")
    apart = (F.struct("id", "hash") != F.struct(kept["id"], kept["hash"])) | (
        F.col("first") >= kept["first"] + kept["lines"])
    # Chunks inside a larger repeated one add nothing, so their bytes are not fetched.
    before = Window.partitionBy("id", "hash").orderBy("first", F.desc("lines")).rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("first") + F.col("lines")
    repeats = found.join(groups, "digest").where(apart).withColumn(
        "covered", F.max(end).over(before)).where(F.col("covered").isNull() | (end > F.col("covered"))
    ).join(kept_text, "digest").groupBy("id", "hash").agg(
        F.collect_set(F.struct("first", "lines", "bytes")).alias("repeats"))

    def left(own: Column) -> Column:
        equal = F.filter("repeats", lambda r: chunk_text(own, r["first"], r["lines"]) == r["bytes"])
        gone = F.flatten(F.transform(equal, lambda r: F.sequence(
            r["first"], r["first"] + r["lines"] - 1)))
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), gone),
                           lambda i: F.get(own, i))

    joined = texts.join(repeats, ["id", "hash"], "left").withColumn(
        "left", F.when(F.col("repeats").isNotNull(), let(lines, left)))
    text = F.when(F.col("left").isNull(), F.col("doc.text")).otherwise(F.array_join("left", "\n"))
    new = {"text": text, "n_chars": F.when(F.col("left").isNull(), F.col("doc.n_chars"))
           .otherwise(F.length(text)) if "n_chars" in documents.columns else None}
    return joined.select(
        *[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in documents.columns
          if c != "removed_lines"],
        F.when(F.col("left").isNull(), 0).otherwise(F.size(lines) - F.size("left"))
        .alias("removed_lines"))
