"""Fingerprints against texts edited by hand."""

import hashlib
import random

from pyspark.sql import functions as F

from plumline.llm import fingerprints as fp


def test_edited_texts_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "é", "ab", "same. text", "same. text"] + [
        "".join(rng.choices(["ab ", "ß", "\n", ". ", "x"], k=rng.randint(1, 80)))
        for _ in range(60)]
    ids = rng.sample(range(10**6), len(texts))
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)],
                               "doc_id long, text string, hash string")
    got = {r.doc_id: r for r in fp.compared_with_edits(df).collect()}
    order = sorted((i, t or "") for i, t in zip(ids, texts))
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text),
                                                hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (edited == text)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert len(got) == len({r.doc_id for r in got.values()}) == len(texts)
    assert len({r.fingerprint for r in got.values()}) == len({t or "" for t in texts})


def test_a_long_passage_is_like_its_edited_version(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(1000)) for _ in range(8)]
    texts += ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1000)) for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in fp.compared_with_edits(df).collect():
        assert 0.25 < r.near_edited < 0.75 and r.near_next < 0.05


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a. b"), (1, "a. b"), (1, "c"), (None, "d"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = fp.compared_with_edits(df).collect()
    assert len(got) == 5 and len(set(map(str, got))) == 4
    assert fp.compared_with_edits(df.limit(0)).count() == 0


def test_changed_sections_hold_the_edit(spark):
    lines = [f"line {i}\n" for i in range(200)]
    df = spark.createDataFrame([("".join(lines), "".join(lines[:90] + ["new\n"] + lines[91:]))],
                               "old string, new string")
    trees = df.select(fp.leaves(F.col("old")).alias("a"), fp.leaves(F.col("new")).alias("b"))
    changed = trees.select(fp.changed_sections(F.col("a"), F.col("b"))).head()[0]
    assert 1 <= len(changed) <= 2
    assert any(s["first"] <= 90 < s["first"] + s["leaves"] for s in changed)
