"""Bigram language model in a log-frequency Bloom filter.

Counts of all words and word pairs come from the whole corpus.  Those that make
up at least MIN_SHARE of all tokens go to every worker: there are at most
1 / MIN_SHARE of either, whatever the size of the corpus.  Pair counts are
quantised on a logarithmic scale, and a pair with level n is entered into the
Bloom filter n times, as (pair, 1) to (pair, n).  A lookup probes level after
level until one is missing.  All rarer words and pairs, down to those seen once,
are joined in from their tables, which are spread over all tasks.  A word or pair
scores the same by either way, so scores do not depend on where the border lies.

A word's probability after a history is the pair's discounted relative frequency
plus the word's smoothed frequency times what the discounts have left over, so
the words after a history add up to 1.

NULL and empty texts hold only the end token.  Repeated rows and ids count and
score as documents of their own.  Without training texts, all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored
from plumline.llm.words import BASE, mix, slices, word_hashes

MIN_SHARE = 2e-7
# Ratio of neighbouring count levels, bits for each entry, and probes of each lookup.
LEVEL_RATIO, BITS_PER_ENTRY, PROBES = 1.5, 10, 7
DISCOUNT = 0.75
END = mix(np.array([1], np.uint64))[0]
HIGH = np.uint64(0xFFFFFFFF00000000)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, and tokens per text."""
    words, counts = word_hashes(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def pairs(sequence: np.ndarray) -> np.ndarray:
    """For each token, the pair of the token before it (first the end token) and itself."""
    before = np.r_[END, sequence[:-1]]
    return (before & HIGH) | (sequence >> np.uint64(32))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens(t)[0] for _, t in slices(batch.column("text"))]
        if parts:
            sequence = np.concatenate(parts)
            for is_pair, grams in ((False, sequence), (True, pairs(sequence))):
                gram, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(gram), is_pair)), pa.array(gram.view(np.int64)),
                     pa.array(n.astype(np.int64))], ["is_pair", "gram", "n"])


class Bloom:
    """Bloom filter that holds a level for each pair."""

    def __init__(self, grams: np.ndarray, levels: np.ndarray):
        """Enter each pair once for every level up to its own."""
        marked = np.zeros(max(64, int(levels.sum()) * BITS_PER_ENTRY) // 8 * 8, bool)
        self.size = np.uint64(len(marked))
        for level in range(1, int(levels.max(initial=0)) + 1):
            entries, step = self._entries(grams[levels >= level], level)
            for k in range(PROBES):
                marked[(entries + np.uint64(k) * step) % self.size] = True
        self.bits = np.packbits(marked)

    @staticmethod
    def _entries(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        entries = mix(grams + np.uint64(level * BASE % 2**64))
        return entries, mix(entries) | np.uint64(1)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each pair: the last one before a probe finds nothing."""
        found = np.zeros(len(grams), np.int64)
        left, level = np.arange(len(grams)), 0
        while len(left):
            level += 1
            entries, step = self._entries(grams[left], level)
            for _ in range(PROBES):
                at = entries % self.size
                on = (self.bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1
                on = on.astype(bool)
                left, entries, step = left[on], (entries + step)[on], step[on]
            found[left] = level
        return found


def level_of(n: np.ndarray) -> np.ndarray:
    """Level (from 0) of a count on the logarithmic scale."""
    return np.floor(np.log(n) / np.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def discounted(n: Column) -> Column:
    """The least count on the level of ``n``, less the discount."""
    level = F.floor(F.log(n) / F.log(F.lit(LEVEL_RATIO)) + 1e-9)
    return F.ceil(F.pow(F.lit(LEVEL_RATIO), level) - 1e-9) - DISCOUNT


class PairModel:
    """Frequent words with their counts and left-over shares, and the filter of pair counts."""

    def __init__(self, words: pd.DataFrame, frequent_pairs: pd.DataFrame, total: int, distinct: int):
        words = words.assign(gram=words["gram"].to_numpy(np.int64).view(np.uint64)
                             ).sort_values("gram")
        self.words = words["gram"].to_numpy()
        self.counts = words["n"].to_numpy(float)
        self.left = words["left"].to_numpy(float)
        self.smoothed = (self.counts + 0.5) / (total + 0.5 * (distinct + 1))
        levels = level_of(frequent_pairs["n"].to_numpy(float))
        self.least = levels.min() if len(levels) else 0
        self.filter = Bloom(frequent_pairs["gram"].to_numpy(np.int64).view(np.uint64),
                            levels - self.least + 1)

    def pair_count(self, levels: np.ndarray) -> np.ndarray:
        """Discounted count that a level of the filter stands for: the least one on it."""
        return np.ceil(LEVEL_RATIO ** (levels + self.least - 1.0) - 1e-9) - DISCOUNT

    def score(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it and its pair are frequent, its base log10 probability, and the model's.

        What rare words add, as a word and as the history of the next one, and
        what rare pairs add is left out.
        """
        if not len(self.words):
            return (np.zeros(len(sequence), bool), np.ones(len(sequence), bool),
                    np.zeros(len(sequence)), np.zeros(len(sequence)))
        place = np.minimum(np.searchsorted(self.words, sequence), len(self.words) - 1)
        frequent = self.words[place] == sequence
        base = np.where(frequent, np.log10(self.smoothed[place]), 0.0)
        before = np.r_[np.searchsorted(self.words, END), place[:-1]]
        known_before = np.r_[True, frequent[:-1]]
        model = base + np.where(known_before, np.log10(self.left[before]), 0.0)
        both = np.flatnonzero(frequent & known_before)
        levels = self.filter.levels(pairs(sequence)[both])
        both, levels = both[levels > 0], levels[levels > 0]
        model[both] = np.log10(np.minimum(1.0, self.pair_count(levels) / self.counts[before[both]]
                                          + self.left[before[both]] * self.smoothed[place[both]]))
        paired = np.zeros(len(sequence), bool)
        paired[both] = True
        return frequent, paired, base, model


def _lists(values: np.ndarray, chosen: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The chosen values of each text as a list."""
    ends = np.cumsum(np.add.reduceat(chosen, first, dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                    pa.array(values[chosen].view(np.int64)))


PARTS = ("n_tokens long, n_frequent long, base double, model double, rare array<long>, "
         "rare_pairs array<long>")


def scored(documents: DataFrame, held_out: Column, min_share: float = MIN_SHARE) -> DataFrame:
    """Every document's log10 probability by single words and by the pair model.

    Counts come from the documents that are not held out.
    """
    texts = documents.select("doc_id", "text").withColumn("held_out", held_out)
    counts = texts.where(~F.col("held_out")).select("text").mapInArrow(
        _counts, "is_pair boolean, gram long, n long").groupBy("is_pair", "gram").agg(
        F.sum("n").alias("n"))
    counts = stored(counts, "token-counts")
    pair_counts = counts.where("is_pair").select("gram", "n")
    total, distinct = counts.where("not is_pair").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()

    def smoothed(n: Column) -> Column:
        return (F.coalesce(n, F.lit(0)) + 0.5) / (total + 0.5 * (distinct + 1))

    # Pairs name their words by the upper half of the hash.
    before, after = F.shiftrightunsigned("gram", 32), F.col("gram").bitwiseAND(0xFFFFFFFF)
    used = pair_counts.groupBy(before.alias("half")).agg(F.sum(discounted(F.col("n"))).alias("used"))
    words = stored(counts.where("not is_pair").select("gram", "n", before.alias("half")).join(
        used, "half").withColumn("left", F.greatest(1 - F.col("used") / F.col("n"), F.lit(1e-9))),
        "word-counts").select("half", "gram", "n", "left")
    floor = min_share * total
    end = int(END.view(np.int64))
    model = PairModel(words.where((F.col("n") >= floor) | (F.col("gram") == end)).toPandas(),
                      pair_counts.where(F.col("n") >= floor).toPandas(), total, distinct)
    halves = words.groupBy("half").agg(F.max(F.struct("n", "left")).alias("word"))
    # What a pair adds to the score of its word after a history that was not seen before it.
    gains = pair_counts.where(F.col("n") < floor).select(
        "gram", before.alias("before"), after.alias("after"), discounted(F.col("n")).alias("n")).join(
        halves.select(F.col("half").alias("before"), (F.col("word.n") * F.col("word.left"))
                      .alias("spare")), "before").join(
        halves.select(F.col("half").alias("after"), smoothed(F.col("word.n")).alias("plain")),
        "after").select("gram", F.log10(1 + F.col("n") / (F.col("spare") * F.col("plain")))
                        .alias("gain"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("text")):
                sequence, n = tokens(part)
                known, paired, base, own = shared.value.score(sequence)
                first = np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(start, len(part)) for c in ("doc_id", "held_out")],
                     pa.array(n), pa.array(np.add.reduceat(known, first, dtype=np.int64)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(own, first)),
                     _lists(sequence, ~known, first),
                     _lists(pairs(sequence), ~paired & (floor > 1), first)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_frequent", "base", "model", "rare", "rare_pairs"]
    parts = stored(texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, {PARTS}").withColumn(
        "row", F.monotonically_increasing_id()), "partial-scores")
    rare = parts.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left").groupBy(
        "row").agg(F.sum(F.log10(smoothed(F.col("n")))).alias("rare_base"),
                   F.sum(F.log10(F.coalesce("left", F.lit(1.0)))).alias("rare_left"),
                   F.count("n").alias("n_rare"))
    paired = parts.select("row", F.explode("rare_pairs").alias("gram")).join(gains, "gram").groupBy(
        "row").agg(F.sum("gain").alias("gain"))

    def extra(column: str) -> Column:
        return F.coalesce(column, F.lit(0.0))

    return parts.drop("rare", "rare_pairs").join(rare, "row", "left").join(
        paired, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + extra("rare_base")).alias("base_score"),
        (F.col("model") + extra("rare_base") + extra("rare_left") + extra("gain")).alias("score"))
