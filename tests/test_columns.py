import datetime as dt
import math

import numpy as np

from pyspark.sql import functions as F

from plumline.functions import columns as C


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr.alias("r")).first()["r"]


def test_counts_read_text_and_fall_back_to_zero(spark):
    cases = {"12": 12, "12.7": 12, "-12.7": -12, "1e3": 1000, "abc": 0, "": 0, "NaN": 0,
             None: 0, "98765432101234567": 98765432101234567}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", C.count_or_zero("v").alias("c")).collect())
    assert got == cases


def test_count_or_null_keeps_unreadable_as_null(spark):
    df = spark.createDataFrame([("7",), ("x",), (None,), ("3.9",)], "v string")
    got = dict(df.select("v", C.count_or_null("v").alias("c")).collect())
    assert got == {"7": 7, "x": None, None: None, "3.9": 3}


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (1.5,), (100 / 60,), (2.675,)], "v double")
    got = [r[0] for r in df.select(C.round_half_even("v", 2)).collect()]
    # pandas rounds by scaling and rounding half to even, as numpy does.
    assert got == [float(np.round(x, 2)) for x in (0.125, 0.375, 1.5, 100 / 60, 2.675)]
    assert got[:4] == [0.12, 0.38, 1.5, 1.67]


def test_retention_rescales_only_above_one(spark):
    df = spark.createDataFrame([("45.5",), ("1.0",), ("1.5",), ("0.8",), ("150",), (None,),
                                ("n/a",)], "v string")
    got = [r[0] for r in df.select(C.retention_fraction("v")).collect()]
    assert got == [0.455, 1.0, 0.015, 0.8, 1.5, None, None]


def test_iso_durations(spark):
    cases = {"PT59S": 59, "PT10M1S": 601, "P1DT2H3M4S": 93784, "P0D": 0, "P": 0, "PT": 0,
             "PT4M13S": 253, "P1W": None, "PT1.5S": None, "pt1s": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", C.duration_seconds("v").alias("s")).collect())
    assert got == cases


def test_length_buckets(spark):
    df = spark.createDataFrame([(0,), (59,), (60,), (600,), (601,), (None,)], "s int")
    got = [r[0] for r in df.select(C.length_bucket("s")).collect()]
    assert got == ["short", "short", "medium", "medium", "long", None]


def test_instants_keep_offsets_and_reject_partial_text(spark):
    df = spark.createDataFrame([("2025-01-31T23:30:00-05:00",), ("2025-01-01T00:00:00Z",),
                                ("2025-03-01T10:00:00.123456+00:00",), ("2025-03-01T10:00:00",),
                                ("",), ("junk",), ("2025",), (None,)], "v string")
    got = [r[0] for r in df.select(C.parse_instant("v")).collect()]
    assert got[0] == dt.datetime(2025, 2, 1, 4, 30)
    assert got[1] == dt.datetime(2025, 1, 1, 0, 0)
    assert got[2] == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert got[3] == dt.datetime(2025, 3, 1, 10, 0)
    assert got[4:] == [None, None, None, None]


def test_send_month_uses_the_written_date(spark):
    df = spark.createDataFrame([("2025-01-31T23:30:00-05:00",)], "v string")
    got = df.select(C.month_start(C.strict_date("substring(v, 1, 10)"))).first()[0]
    assert got == dt.date(2025, 1, 1)


def test_month_labels(spark):
    df = spark.createDataFrame([("2025-01",), ("2025-1",), ("2025-13",), (None,), ("abcd-ef",)],
                               "v string")
    got = [r[0] for r in df.select(C.month_label_start("v")).collect()]
    assert got == [dt.date(2025, 1, 1), None, None, None, None]


def test_text_helpers(spark):
    emoji = "\U0001F600" * 300
    df = spark.createDataFrame([("", "en", None, [], "True"), ("fr", "en", emoji, ["a", "b"], " YES "),
                                (None, None, "x", None, "1.0")],
                               "a string, b string, t string, tags array<string>, f string")
    got = df.select(C.first_non_empty("a", "b").alias("lang"), C.clip_title("t").alias("title"),
                    C.join_tags("tags").alias("tags"), C.parse_flag("f").alias("flag")).collect()
    assert [r.lang for r in got] == ["en", "fr", None]
    assert got[0].title == "" and got[2].title == "x"
    assert len(got[1].title) == 200
    assert [r.tags for r in got] == [None, "a,b", None]
    assert [r.flag for r in got] == [1, 1, 0]
    flags = spark.createDataFrame([("no",), ("2",), (None,), ("y",), ("t",)], "f string")
    assert [r[0] for r in flags.select(C.parse_flag("f")).collect()] == [0, 0, None, 1, 1]


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    r = df.select(C.date_key("d").alias("k")).select("k", C.key_date("k").alias("d"),
                                                     C.week_start_key("k").alias("w")).first()
    assert (r.k, r.d, r.w) == (20240229, dt.date(2024, 2, 29), 20240226)


def test_ratios(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (None, 2), (3, -1)], "n long, d long")
    got = [tuple(r) for r in df.select(C.safe_ratio("n", "d"), C.nonzero_ratio("n", "d")).collect()]
    assert got[0] == (0.5, 0.5)
    assert got[1] == (None, None)
    assert got[2] == (None, None)
    assert got[3] == (None, -3.0)


def test_numbers_treat_nan_as_missing(spark):
    df = spark.createDataFrame([("NaN",), ("0.25",)], "v string")
    got = [r[0] for r in df.select(C.number_or_null("v")).collect()]
    assert got[0] is None and math.isclose(got[1], 0.25)
    assert df.select(F.lit(1)).count() == 2


def test_unusual_text_is_read_as_its_own_kind_or_not_at_all(spark):
    df = spark.createDataFrame([("P999999999999999D", "12d", "2025-01-01T10:00+00:00"),
                                ("P99999999999999999999D", "0x10p0", "2025"),
                                ("PT1M", " 1e3 ", "2025-01-01T10:00:00Z")], "d string, n string, t string")
    got = df.select(C.duration_seconds("d").alias("d"), C.count_or_zero("n").alias("n"),
                    C.parse_instant("t").cast("long").alias("t")).collect()
    assert [tuple(r) for r in got] == [(None, 0, 1735725600), (None, 0, None),
                                       (60, 1000, 1735725600)]
