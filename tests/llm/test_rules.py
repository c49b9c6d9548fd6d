"""Quality rules against a brute-force count over small texts."""

import math
import random
import re
from collections import Counter

import pytest

from plumline.llm import rules

SCHEMA = "doc_id long, text string, lang string, words string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a a a", "\n\nx\nx\n x\n", "é|ß #<>"]
    texts += ["".join(rng.choices(["a", "b ", " ", "\n", "ß", "#", "c\x0b"], k=rng.randint(1, 90)))
              for _ in range(150)]
    df = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in rules.judged(df).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                r.n_repeat_words) == counted(text), repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_prose_stays_and_shouting_tables_go(spark):
    rng = random.Random(4)
    nouns = ["river", "stone", "market", "winter", "letter", "garden", "engine", "harbour"]
    small = rules.COMMON_WORDS["en"]
    # Made-up prose: every other word is a function word.
    prose = [" ".join(rng.choice(small) + " " + rng.choice(nouns) + rng.choice("abcdefgh")
                      for _ in range(150)) + "." for _ in range(40)]
    junk = " ".join(f"{rng.choice(nouns).upper()}{i} |" for i in range(200))
    df = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(prose)]
                               + [(99, junk, None, None), (100, None, None, None)], SCHEMA)
    kept = {r.doc_id: r.kept for r in rules.judged(df).collect()}
    assert all(kept[i] for i in range(40)) and not kept[99] and not kept[100]
    assert rules.judged(df.limit(0)).count() == 0
    assert rules.judged(df.where("lang is null")).where("kept").count() == 1


def test_languages_without_a_reference_are_not_judged_by_words(spark):
    rng = random.Random(7)

    def prose(small):
        """Made-up prose: every other word is a function word."""
        return " ".join(rng.choice(small) + " " + "".join(rng.choices("abcdefgh", k=6))
                        for _ in range(150)) + "."

    polish = ["nie", "jest", "na", "się", "jak", "czy", "przez", "dla", "ale", "tak"]
    df = spark.createDataFrame(
        [(i, prose(rules.COMMON_WORDS["en"]), "en", None) for i in range(20)]
        + [(50, prose(polish), "pl", None), (51, prose(polish), "en", None)], SCHEMA)
    kept = {r.doc_id: r.kept for r in rules.judged(df).collect()}
    assert kept[50] and not kept[51]


def distance(counts, reference):
    p = [n / sum(counts) for n in counts]
    m = [(a + b) / 2 for a, b in zip(p, reference)]
    return math.sqrt(max(0.0, sum(x * math.log2(x / y) for side in (p, reference)
                                  for x, y in zip(side, m) if x) / 2))


def test_divergence_from_the_nearest_reference(spark):
    references = [[0.5, 0.5, 0.0], [0.1, 0.2, 0.7]]
    histograms = [[1, 1, 0], [3, 0, 0], [0, 0, 4], [2, 3, 5], [0, 0, 0]]
    df = spark.createDataFrame([(h,) for h in histograms], "h array<long>")
    got = [r[0] for r in df.select(rules.nearest_divergence(df.h, references)).collect()]
    for h, d in zip(histograms[:-1], got):
        assert d == pytest.approx(min(distance(h, r) for r in references), abs=1e-9)
    assert got[-1] is None
    assert df.select(rules.nearest_divergence(df.h, [])).head()[0] is None
