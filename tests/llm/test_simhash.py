"""SimHash components against fingerprints and distances computed pair by pair."""

import random

import numpy as np
import xxhash

from plumline.llm import simhash


def by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(prints):
    """Smallest id that each (id, fingerprint) reaches over links of up to four bits."""
    root = [i for i, _ in prints]
    near = [(a, b) for a in range(len(prints)) for b in range(a)
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "One", "one two three", "É A b c", "É a B\vc", "é a b c",
             "a b c d " * 30_000]
    for _ in range(30):
        words = [f"w{rng.randrange(9999)}" for _ in range(rng.randint(5, 400))]
        for _ in range(rng.choice([1, 2, 6])):
            own = list(words)
            own[rng.randrange(len(own))] = "Changed"
            texts.append(" ".join(own))
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, "one", "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, root int")
    prints = [(r[0], by_hand(r[1])) for r in rows]
    expected = sorted((i, f"{p:016x}", c) for (i, p), c in zip(prints, smallest_reachable(prints)))
    assert sorted(map(tuple, simhash.near_components(df).collect())) == expected
    assert len({c for _, _, c in expected}) < len(rows) - 20
    assert simhash.near_components(df.limit(0)).count() == 0


def test_documents_without_ids(spark):
    df = spark.createDataFrame([(None, "x y"), (7, "x y"), (None, "p q r")],
                               "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_components(df).collect()]
    assert sorted(got, key=str) == [(7, 7), (None, 7), (None, None)]


def test_every_close_pair_meets_under_a_key():
    rng = random.Random(8)
    masks = simhash.chains()
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        pair = np.array([a, b], np.uint64)
        keys = [set(simhash.bucket_keys(x.view(np.int64))[0].tolist()) for x in (pair[:1], pair[1:])]
        assert any(list(simhash.connected(pair, masks[key >> 32])) for key in keys[0] & keys[1])


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(20, 40) for b in range(40, 60)}
    values |= {rng.getrandbits(63) for _ in range(300)}
    nodes = spark.createDataFrame([(v,) for v in values], "node long")
    assert nodes.count() == 700
    found = simhash.components(simhash.links(nodes))
    assert found.groupBy("root").count().collect()[0]["count"] == 400
