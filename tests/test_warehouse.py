import os
import pathlib

from pyspark.sql import functions as F

from plumline.sources.warehouse import MONTH, Warehouse

from collected import rows

SCHEMA = "k STRING, date_id INT, v BIGINT"


def _by_month(df):
    return df.withColumn(MONTH, F.floor(F.col("date_id") / 100).cast("int"))


def test_month_versions_replace_only_the_months_they_hold(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = spark.createDataFrame(
        [("a", 20250105, 1), ("b", 20250220, 2), ("c", 20250301, 3)], SCHEMA)
    wh.write_months("facts", _by_month(first))
    # The second version rewrites February only: b changes and d is new.
    second = spark.createDataFrame([("b", 20250220, 20), ("d", 20250228, 4)], SCHEMA)
    wh.write_months("facts", _by_month(second))

    assert wh.versions("facts") == [1, 2]
    assert wh.month_versions("facts") == {202501: 1, 202502: 2, 202503: 1}
    second_folder = wh.location("facts", 2)
    assert sorted(n for n in os.listdir(second_folder) if n.startswith(MONTH)) == \
        [f"{MONTH}=202502"]
    got = rows(wh.read("facts", SCHEMA), ["k"])
    assert [(r["k"], r["v"]) for r in got] == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    february = rows(wh.read_months("facts", SCHEMA, [202502, 202412]), ["k"])
    assert [r["k"] for r in february] == ["b", "d"]
    assert wh.read_months("facts", SCHEMA, [202412]).count() == 0
    assert wh.read_months("missing", SCHEMA, [202501]).count() == 0


def test_a_version_without_rows_hides_no_month(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.write_months("facts", _by_month(spark.createDataFrame([("a", 20250105, 1)], SCHEMA)))
    wh.write_months("facts", _by_month(spark.createDataFrame([], SCHEMA)))
    assert wh.versions("facts") == [1, 2]
    assert [r["k"] for r in rows(wh.read("facts", SCHEMA))] == ["a"]


def test_a_write_after_an_unfinished_one_takes_the_next_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("t", spark.range(3))
    # A killed write leaves a folder without a success marker.
    (pathlib.Path(scratch) / "t" / "v000002" / "_temporary").mkdir(parents=True)
    assert wh.read("t").count() == 3
    assert wh.write("t", spark.range(5)) == 3
    assert wh.read("t").count() == 5
