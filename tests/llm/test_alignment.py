"""Token alignment against both tokenizer libraries and a byte-by-byte comparison."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from plumline.llm import alignment, queries

BLANK = "▁"


def tokens(text):
    """Per side, each token's id and end in bytes; None where a side changes the text."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text or BLANK in text:
        return None
    spans = left.encode(" " + text, add_special_tokens=False)
    ends, at = [[], []], 0
    for i in spans.ids:
        at += len(left.id_to_token(i))
        ends[0].append((i, at))
    at = 0
    for i in right.encode(text):
        at += 1 if right.is_byte(i) else len(right.id_to_piece(i).replace(BLANK, " ").encode())
        ends[1].append((i, at))
    return ends


def by_hand(texts):
    rows, links = {}, {}
    for doc, text in texts.items():
        found = tokens(text)
        if found is None:
            rows[doc], links[doc] = (0, 0, 0, ""), []
            continue
        a, b = found
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, e in side if start < e <= cut)
                                   for side in (a, b)))
            start = cut
        links[doc] = [(i, j) for i, e in a for j, f in b if e == f]
        rows[doc] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for own in links.values() for pair in own)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return {doc: (n_a, n_b, n_groups, len(own), sum(counts[p] == highest[p[1]] for p in own),
                  sum(counts[p] for p in own), digest)
            for (doc, (n_a, n_b, n_groups, digest)), own in zip(rows.items(), links.values())}


def test_groups_links_and_counts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 300)
    rng = random.Random(4)
    words = ["the", "Wörter", "naïve", "don't", "12345", "x\n\n y", "  ", "\t", "你好", "😀", "antidisestablish",
             "<|endoftext|>", "</s>", "é", " ", "\x1c a", "a\x00b", "...", "\r\n"]
    texts = [None, "", " ", "  ", " lead", "trail ", "\n", "a " + BLANK + " b", "<s>", "a  \n b", "　 x"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["".join(rng.choices(words, k=30)) for _ in range(10)] + ["ab" * 2000, "same text", "same text"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, chunk string")
    got = alignment.agreement(df, queries.byte_level_vocabulary(), queries.piece_model())
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_hand(dict(enumerate(texts)))
    assert alignment.agreement(df.limit(0), queries.byte_level_vocabulary(),
                               queries.piece_model()).count() == 0


def test_groups_spell_out_both_sides(spark):
    df = spark.createDataFrame([(None, "unbelievable"), (1, "a b")], "doc_id long, text string")
    rows = alignment.align(df, queries.byte_level_vocabulary(), queries.piece_model()).collect()
    for row, text in zip(rows, ("unbelievable", "a b")):
        sides = [[int(i) for g in row.groups.split(";") for i in g.split("|")[k].split(",")] for k in (0, 1)]
        assert sides == [[i for i, _ in side] for side in tokens(text)]
