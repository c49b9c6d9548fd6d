"""Remove passages that repeat anywhere in the corpus, keeping the first of each.

A text is cut into short pieces.  A piece ends with its line, or after two words
whose hash says so.  Such ends depend on nothing but the words there, so
a passage falls into the same pieces wherever it stands, also in the middle of a
long line.  The units are runs of UNIT_PIECES neighbouring pieces, pieces of
MIN_WORDS words, and texts of fewer pieces.  They are normalised (lower case, single blanks) and grouped by digest
over the whole corpus.  Of each group the first occurrence by document id and place
stays, and so does one that overlaps it.  Where others follow on each other and have
MIN_WORDS words together, they are cut out, and their offsets in the original text
are kept beside the result.

NULL counts as empty text, which has no pieces.  Rows that repeat a document
exactly count as one document, and each gets the same result.  Documents
without an id come first in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.llm.common import keyed, let, stored, text_or_empty
from plumline.llm.words import BASE, mix, slices, span_hashes, word_spans

# Shorter passages, such as headings and licence notes, repeat alone in clean texts too.
MIN_WORDS = 25
# Words in a piece of a long line, on average.
PIECE_WORDS = 8
UNIT_PIECES = 2
COLUMNS = ["piece", "from_word", "to_word", "start", "stop"]
UNITS = f"id long, hash long, {', '.join(f'{c} int' for c in COLUMNS)}, digest long, check long"


def text_units(texts: pa.Array) -> dict[str, np.ndarray]:
    """The units of all texts in order: two digests, and the places of first and last.

    ``text``, ``piece`` and words count from 0.  ``start`` and ``stop`` are code points
    of the text; a piece reaches to the next one, or to the end of its line.
    """
    data, offsets, start, end = word_spans(texts)
    if not len(start):
        return {c: np.zeros(0, np.int64) for c in ("text", *COLUMNS, "digest", "check")}
    hashes = span_hashes(data, start, end)
    text = np.searchsorted(offsets, start, "right") - 1
    lines = np.r_[0, np.cumsum(data == 10)]
    line = lines[start]
    apart = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    last = np.r_[apart, True]
    pair = mix(np.r_[np.uint64(0), hashes[:-1]] + (hashes << np.uint64(1)))
    # The first word of a line makes no pair with what stands before it.
    inner = np.r_[False, ~apart] & (pair % np.uint64(PIECE_WORDS) == 0)
    ends = np.flatnonzero(last | inner)
    first = np.r_[0, ends[:-1] + 1]
    words = np.diff(np.r_[first, len(start)])
    within = (np.arange(len(start)) - np.repeat(first, words)).astype(np.uint64)
    digests = [mix(np.add.reduceat(mix(hashes + (within + np.uint64(1)) * np.uint64(k)), first))
               for k in (BASE, 2 * BASE + 1)]
    # A piece reaches to the next word of its line, else past the line feed after it.
    feeds = np.r_[np.flatnonzero(data == 10) + 1, len(data)]
    line_end = np.minimum(feeds[lines[start[ends]]], offsets[text[ends] + 1])
    stop = np.where(last[ends], line_end, start[np.minimum(ends + 1, len(start) - 1)])
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    own = text[first]
    begin = np.searchsorted(own, own)  # the first piece of each piece's text
    piece = np.arange(len(own)) - begin
    left = np.searchsorted(own, own, "right") - np.arange(len(own))
    size = np.where(words >= MIN_WORDS, 1, UNIT_PIECES)
    units = np.flatnonzero((left >= size) | (piece == 0))
    to = units + np.minimum(left, size)[units] - 1
    with np.errstate(over="ignore"):
        whole = [digest[units] for digest in digests]
        for k in range(1, UNIT_PIECES):
            inside = units + k <= to
            whole = [mix(w * np.uint64(BASE) + np.where(inside, d[np.minimum(units + k, to)], k))
                     for w, d in zip(whole, digests)]
    base, word = points[offsets[own[units]]], first[begin[units]]
    return {"text": own[units], "piece": piece[units], "from_word": first[units] - word,
            "to_word": ends[to] + 1 - word, "start": points[start[first[units]]] - base,
            "stop": points[stop[to]] - base,
            "digest": whole[0].view(np.int64), "check": whole[1].view(np.int64)}


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            found = text_units(texts)
            rows = pa.array(found["text"] + at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("hash").take(rows),
                 *[pa.array(found[c].astype(np.int32)) for c in COLUMNS],
                 pa.array(found["digest"]), pa.array(found["check"])],
                ["id", "hash", *COLUMNS, "digest", "check"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text less the given spans (sorted, apart, in code points from 0)."""
    def before(span: Column, k: Column) -> Column:
        start = F.when(k > 0, F.get(spans, k - 1)["stop"]).otherwise(0)
        return let(start, lambda a: F.substring(text, (a + 1).cast("int"),
                                                (span["start"] - a).cast("int")))

    end = F.element_at(spans, -1)["stop"]
    rest = F.substring(text, (end + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, before), ""), rest)
                  ).otherwise(text)


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its text less repeated passages.

    ``removed`` lists what was cut out: the span in the original text and the
    document that holds the first occurrence of its first piece.
    """
    texts = keyed(documents.select("doc_id", text_or_empty().alias("text")))
    units = stored(texts.select("id", "hash", "doc.text").mapInArrow(_units, UNITS), "text-units")
    # Most units occur once, and only their digests are shuffled.
    often = stored(units.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests")
    common = stored(units.join(often, "digest"), "repeated-units")
    groups = stored(common.groupBy("digest", "check").agg(
        F.min(F.struct("id", "hash", "piece")).alias("first")), "first-units")
    apart = (F.struct("id", "hash") != F.struct("first.id", "first.hash")) | (
        F.col("piece") >= F.col("first.piece") + UNIT_PIECES)
    again = common.join(groups, ["digest", "check"]).where(apart).groupBy("id", "hash", "piece").agg(
        *[F.first(c).alias(c) for c in (*COLUMNS[1:], "first")])
    # A run goes on as long as no piece is left out between two units.
    order = Window.partitionBy("id", "hash").orderBy("piece")
    opens = F.coalesce(F.col("piece") > F.lag("piece").over(order) + UNIT_PIECES, F.lit(True))
    runs = again.withColumn("opens", opens.cast("int")).withColumn(
        "run", F.sum("opens").over(order)).groupBy("id", "hash", "run").agg(
        (F.max("to_word") - F.min("from_word")).alias("words"), F.min("start").alias("start"),
        F.max("stop").alias("stop"), F.min_by("first.id", "piece").alias("first_id")
    ).where(F.col("words") >= min_words)
    # Stored, so that Spark knows its size and shuffles the texts only if it is large.
    spans = stored(runs.groupBy("id", "hash").agg(F.sort_array(F.collect_list(F.struct(
        "start", "stop", F.nullif("first_id", F.lit(-2**63)).alias("first_doc_id")))).alias("removed")),
        "repeated-spans")
    none = F.array().cast(spans.schema["removed"].dataType)
    return texts.join(spans, ["id", "hash"], "left").select(
        "doc.doc_id", "doc.text", F.coalesce("removed", none).alias("removed")).select(
        "doc_id", without_spans(F.col("text"), F.col("removed")).alias("text"),
        F.size("removed").alias("n_removed"), "removed")
