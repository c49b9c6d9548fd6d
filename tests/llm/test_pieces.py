"""Encoding and decoding against the sentencepiece library."""

import os
import random

import sentencepiece

from plumline.llm import pieces, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
# Made up for the test: blanks, markup, rare characters and long runs.
ODD = ["", " ", "  a  b ", "\ta\nb\r\n", "ﬁ ｆｕｌｌ １", "a b", "\x00z", "<s> hi </s><0x0A>", "▁x ▁",
       "𝔘😀﻿q", " " * 700 + "end", "ab" * 900, "=" * 1000, "x" * 300 + " " + "é" * 300, "\n" * 400]


def test_ids_and_texts_match_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    model = pieces.PieceModel.load(MODEL)
    rng = random.Random(5)
    letters = "aaeinrst  thé ß\n\t,.!01ab—漢字ゼ"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(600)]
    ids, sizes = pieces.TextEncoder(model).encode(texts)
    at = 0
    for text, n in zip(texts, sizes.tolist()):
        assert ids[at:at + n].tolist() == library.encode(text, add_eos=True), repr(text[:80])
        at += n
    assert model.decode(ids, sizes) == [library.decode(library.encode(t)) for t in texts]


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    model = pieces.PieceModel.load(MODEL)
    df = spark.createDataFrame([(1, "to be", "x"), (1, "to be", "x"), (None, None, None)],
                               "doc_id long, text string, ids string")
    tokens = pieces.encode_texts(df, model)
    assert tokens.columns == ["doc_id", "ids"]
    assert sorted(map(str, tokens.collect()))[0] == "Row(doc_id=1, ids=[298, 347, 2])"
    got = pieces.token_digests(df, model).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3]
    assert pieces.token_digests(df.limit(0), model).count() == 0
