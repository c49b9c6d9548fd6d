"""The mix against targets filled by hand, and its limits."""

import pytest

from plumline.llm import mixing


def targets_by_hand(sizes, weights=(3, 1, 2)):
    """Share 150% of all sizes out by weight, holding sources at twice their size."""
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 97), source, 7) for source, n in
            [("b", 900), ("a", 60), ("c", 300), ("é", 200), (None, 100), ("", 150)]
            for i in range(n)] + [(None, None, "a", 7), (3, "x", "a", 7), (3, "x", "a", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mixing.mixed(df).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = targets_by_hand(sizes)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source]
                   for r in own)
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.02, abs=200)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    again = mixing.mixed(df.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_targets_of_many_like_sources(spark):
    sizes = {f"s{i}": 1000 + 37 * (i * 7 % 20) for i in range(20)} | {"s0": 9000}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(targets_by_hand(sizes))


def test_empty_tables_and_empty_texts(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mixed(spark.createDataFrame([], schema)).count() == 0
    only = mixing.mixed(spark.createDataFrame([(1, "", "a"), (2, None, None)], schema)).collect()
    assert [(r.size, r.taken, r.target) for r in only] == [(0, 0, 0.0)] * 2
