import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumline.operators.aggregates import weighted_mean
from plumline.operators.latest import latest_by
from plumline.operators.ranking import two_sided_ranks
from plumline.operators.sequence import number_in_order, number_within_pages

from collected import rows


def test_page_numbering_matches_a_global_row_number(spark):
    rng = random.Random(7)
    data = []
    # One account holds most pages; page numbers have gaps and land out of order.
    for user, pages in ((1, 60), (2, 3), (3, 1)):
        for page in rng.sample(range(1, 500), pages):
            for pos in range(rng.randint(0, 40)):
                data.append((user, page, pos, rng.random() < 0.3))
    df = spark.createDataFrame(data, "user_id long, page_no int, pos int, flagged boolean")
    got = number_within_pages(df, ["user_id"], ["page_no"], "pos", "position",
                              subsets={"flag_position": F.col("flagged")})
    w = Window.partitionBy("user_id").orderBy("page_no", "pos")
    expected = df.withColumn("position", F.row_number().over(w))
    flagged = df.where("flagged").withColumn("flag_position", F.row_number().over(w))
    assert rows(got.select("user_id", "page_no", "pos", "position"),
                ["user_id", "page_no", "pos"]) == \
        rows(expected.select("user_id", "page_no", "pos", "position"),
             ["user_id", "page_no", "pos"])
    assert rows(got.where("flagged").select("user_id", "page_no", "pos", "flag_position"),
                ["user_id", "page_no", "pos"]) == \
        rows(flagged.select("user_id", "page_no", "pos", "flag_position"),
             ["user_id", "page_no", "pos"])
    assert got.where("NOT flagged AND flag_position IS NOT NULL").count() == 0


def test_latest_by_prefers_newest_landing_and_matches_null_keys(spark):
    df = spark.createDataFrame(
        [("a", None, 1, 10, "old"), ("a", None, 2, 11, "new"), ("a", None, 2, 11, "new"),
         ("a", "v", 5, 3, "only"), ("b", None, 1, 20, "x"), ("b", None, 1, 21, "y")],
        "k string, v string, landed_at long, landing_id long, value string")
    got = rows(latest_by(df, ["k", "v"]), ["k", "v"])
    assert [(r["k"], r["v"], r["value"]) for r in got] == [
        ("a", None, "new"), ("a", "v", "only"), ("b", None, "y")]


def test_two_sided_ranks_cut_and_ties(spark):
    distinct = [("g", f"e{i}", float(i)) for i in range(25)]
    equal = [("h", f"e{i}", 5.0) for i in range(25)]
    noisy = [("n", "a", 0.1 + 0.2), ("n", "b", 0.3), ("n", "c", None), ("n", "d", float("nan"))]
    df = spark.createDataFrame(distinct + equal + noisy, "g string, e string, m double")
    got = two_sided_ranks(df, ["g"], ["e"], ["m"], keep=10)
    assert got.where("g = 'g'").count() == 20
    eq = got.where("g = 'h'")
    assert eq.count() == 25 and eq.where("rank_desc != 1 OR rank_asc != 1").count() == 0
    noise = rows(got.where("g = 'n'"), ["e"])
    assert [(r["e"], r["rank_desc"], r["rank_asc"]) for r in noise] == [("a", 1, 1), ("b", 1, 1)]
    top = rows(got.where("g = 'g' AND rank_desc = 1"))
    assert top[0]["e"] == "e24" and top[0]["rank_asc"] == 25


def _brute_force_ranks(data, keep):
    boards = {}
    for g, e, m1, m2 in data:
        for name, v in (("m1", m1), ("m2", m2)):
            if v is None or v != v:
                continue
            boards.setdefault((g, name), []).append((e, v))
    out = set()
    for (g, name), items in boards.items():
        ordered = sorted({round(v, 10) for _, v in items})
        for e, v in items:
            asc = ordered.index(round(v, 10)) + 1
            desc = len(ordered) - asc + 1
            if asc <= keep or desc <= keep:
                out.add((g, e, name, v, asc, desc))
    return out


def test_two_sided_ranks_match_a_brute_force_on_a_hot_board(spark):
    rng = random.Random(11)
    data = []
    # One group holds most rows, with many repeated values; a NULL group is its own board.
    for g, n in (("hot", 3000), ("small", 15), (None, 12), ("one", 1)):
        for i in range(n):
            m1 = float(rng.randint(0, 400)) if rng.random() > 0.05 else None
            m2 = rng.choice([0.0, 1.5, float("nan"), rng.random() * 100])
            data.append((g, f"e{i}", m1, m2))
    df = spark.createDataFrame(data, "g string, e string, m1 double, m2 double")
    for buckets in (1, 3, 64):
        got = two_sided_ranks(df, ["g"], ["e"], ["m1", "m2"], keep=10, buckets=buckets)
        have = {(r["g"], r["e"], r["metric_name"], r["metric_value"], r["rank_asc"],
                 r["rank_desc"]) for r in got.collect()}
        assert got.count() == len(have)
        assert have == _brute_force_ranks(data, 10)


def test_boards_of_any_size_are_ranked_alike(spark):
    rng = random.Random(5)
    data = [(g, f"e{i}", rng.choice([float(rng.randint(0, 30)), None]), rng.random() - 0.5)
            for g, n in (("large", 60), (None, 50), ("small", 25), ("one", 1)) for i in range(n)]
    df = spark.createDataFrame(data, "g string, e string, m1 double, m2 double")
    for whole_board in (0, 40, 100):
        got = two_sided_ranks(df, ["g"], ["e"], ["m1", "m2"], keep=10, whole_board=whole_board)
        have = [(r["g"], r["e"], r["metric_name"], r["metric_value"], r["rank_asc"], r["rank_desc"])
                for r in got.collect()]
        assert len(have) == len(set(have)) and set(have) == _brute_force_ranks(data, 10)


def test_small_boards_move_as_whole_rows(spark):
    data = [(f"g{i % 9}", f"e{i}", float(i), -float(i), i / 7) for i in range(900)]
    df = spark.createDataFrame(data, "g string, e string, m1 double, m2 double, m3 double")
    ranked = two_sided_ranks(df, ["g"], ["e"], ["m1", "m2", "m3"])
    assert len(ranked.collect()) == 9 * 3 * 20
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    # Neither sorted values nor rows per metric are shuffled.
    assert "Window" not in final and "SortMergeJoin" not in final and "Expand" not in final


def test_weighted_means_of_very_large_and_very_small_values(spark):
    df = spark.createDataFrame([("a", 2e10, 1), ("a", 1.0, 1), ("b", 4e-13, 3), ("b", 4e-13, 1),
                                ("c", None, 1), ("c", 5.0, 0)], "k string, v double, w long")
    got = {r.k: r.m for r in df.groupBy("k").agg(weighted_mean("v", "w").alias("m")).collect()}
    assert got == {"a": (2e10 + 1) / 2, "b": 4e-13, "c": None}


def test_numbering_by_page_matches_a_row_number_when_one_account_holds_most_rows(spark):
    data = [("big", m, a) for m in (3, 1, 2, None) for a in (None, *range(40))]
    data += [("small", 1, 7), ("small", 2, None), (None, 1, 1), (None, 1, 2)]
    df = spark.createDataFrame(data, "user string, month int, audience int")
    last = F.col("audience").asc_nulls_last()
    got = number_in_order(df, ["user"], ["month"], [last], "n")
    plain = df.withColumn("n", F.row_number().over(
        Window.partitionBy("user").orderBy("month", last)).cast("bigint"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
