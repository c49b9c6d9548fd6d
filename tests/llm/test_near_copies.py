"""Near-duplicate classes against all pairs compared by brute force."""

import random

from plumline.llm import near_copies
from plumline.llm.components import components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts):
    """Class and number of links per document, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    near = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
            and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    for _ in texts:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], links[i]) for i in texts}


def test_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    rng = random.Random(2)
    texts = {1: None, 2: "", 3: " \n", 4: "a b", 5: "A  b", 6: "a b c"}
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, 200))]
        for _ in range(rng.choice([1, 2, 3, 40])):
            own = list(words)
            for _ in range(rng.randint(0, len(words) // 40)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            texts[len(texts) + 1] = " ".join(own)
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()],
                               "doc_id long, text string, node int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.classes(df).collect()}
    assert got == by_hand(texts)


def test_a_task_holds_two_blocks_of_a_large_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    around = spark.range(2000).selectExpr("id node", "if(id < 1500, 0, id - id % 5) root")
    pairs = near_copies.block_pairs(around)
    sizes = [r["count"] for r in pairs.groupBy("pack").count().collect()]
    assert max(sizes) <= 4 * near_copies.BLOCK
    # Every two nodes of the large neighbourhood meet in one task.
    large = pairs.where("root = 0").select("node", "pack")
    met = large.where("node < 20").join(large.withColumnRenamed("node", "other"), "pack")
    assert met.select("node", "other").distinct().count() == 20 * 1500


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"),
                                (None, "z z"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_copies.classes(df).collect()), key=str)
    assert got == sorted([(1, 1, 2), (1, 1, 2), (None, 1, 2), (None, None, 0), (None, None, 0)],
                         key=str)
    assert near_copies.classes(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.range(300).selectExpr("(id * 7) % 300 a", "((id + 1) * 7) % 300 b")
    got = components(path.union(spark.createDataFrame([(900, 901)], "a long, b long")))
    assert got.groupBy("root").count().orderBy("root").collect() == [(0, 300), (900, 2)]
