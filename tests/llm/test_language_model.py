"""Language-model scores against exact word counts, and the filter's own promises."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumline.llm import language_model as lm
from plumline.llm import queries


def test_counts_and_base_scores_match_brute_force(spark):
    rng = random.Random(9)
    phrase = "the old mill by the river stood still"
    texts = [None, "", "  ", "Ümlaut ÜMLAUT\tA\x0bb"] + [
        " ".join(rng.choice([phrase, phrase.upper(), f"w{rng.randrange(60)}"]) for _ in range(12))
        for _ in range(150)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                               "doc_id long, text string, n int")

    def split(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return [w.decode() for w in lower.encode().split()] + [None]

    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for share in (lm.MIN_SHARE, 0.01):
        got = lm.scored(df, queries.in_fold(5, 1), share).collect()
        assert len(got) == len(texts)
        for r in got:
            words = split(texts[r.doc_id])
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
                r.doc_id in held, len(words), sum(counts[w] > 0 for w in words), total)
            assert r.base_score == pytest.approx(base) and r.score <= 0
        # Phrases make the next word likely, which only pairs can tell.
        assert sum(r.score for r in got if r.held_out) > 0.8 * sum(
            r.base_score for r in got if r.held_out)


def test_every_pair_counts_wherever_the_border_lies(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(30))
             for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = {i: [None, *t.split(), None] for i, t in enumerate(texts)}
    train = [split[i] for i in split if i >= 10]
    words = Counter(w for t in train for w in t[1:])
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    # The least count on each level of the scale, less the discount.
    own = {p: max(m for m in (1, 2, 3, 4, 6, 8, 12, 18, 26, 39, 58) if m <= n) - 0.75
           for p, n in pairs.items()}
    used = Counter()
    for (before, _), n in own.items():
        used[before] += n

    def probability(before, word):
        return own.get((before, word), 0) / words[before] + (
            1 - used[before] / words[before]) * (words[word] + 0.5) / total

    want = {i: sum(math.log10(probability(*p)) for p in zip(t, t[1:])) for i, t in split.items()}
    for share in (1.0, 0.002, lm.MIN_SHARE):
        got = {r.doc_id: r.score for r in lm.scored(df, F.col("doc_id") < 10, share).collect()}
        # The filter takes a few unseen pairs for seen ones.
        close = sum(got[i] == pytest.approx(want[i], abs=1e-6) for i in want)
        assert close >= (60 if share == 1.0 else 40)
        assert sum(got.values()) == pytest.approx(sum(want.values()), rel=0.02)


def test_filter_never_understates_a_level():
    grams = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    levels = np.arange(10_000) % 9 + 1
    found = lm.Bloom(grams[:10_000], levels).levels(grams)
    assert (found[:10_000] >= levels).all() and (found[:10_000] == levels).mean() > 0.97
    assert (found[10_000:] > 0).mean() < 0.03


def test_null_ids_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert lm.scored(df, F.lit(False)).count() == 3
    unseen = lm.scored(df, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens) for r in unseen} == {(0, 0)}
    assert lm.scored(df.limit(0), F.lit(False)).count() == 0
