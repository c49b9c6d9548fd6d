import os

from plumline import tables as T
from plumline.plans import export as ex

from collected import rows


def test_export_and_reload_round_trip(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    tables = T.email_tables(spark, root)
    folder = ex.export_email_mart(tables, f"{scratch}/export", "20260110T000000Z")
    for name in ex.EMAIL_TABLES:
        files = os.listdir(f"{folder}/{name}")
        assert "_SUCCESS" in files
        assert any(f.startswith("part-") for f in files)
    reloaded = ex.reload_email_warehouse(spark, folder, f"{scratch}/warehouse")
    for name in ex.EMAIL_TABLES:
        order = list(tables[name].columns)
        assert rows(reloaded[name], order) == rows(tables[name].select(*order), order), name


def test_reload_empties_a_table_from_a_header_only_file(spark, scratch):
    empty = spark.createDataFrame([], ex.EMAIL_TABLE_SCHEMAS["campaign_monthly"])
    ex.write_csv_table(empty, f"{scratch}/campaign_monthly")
    wh = ex.Warehouse(spark, f"{scratch}/wh")
    full = spark.createDataFrame([(1, None, 1, None, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0.5, None, None)],
                                 ex.EMAIL_TABLE_SCHEMAS["campaign_monthly"])
    wh.write("campaign_monthly", full)
    got = ex.reload_table(spark, wh, "campaign_monthly", f"{scratch}/campaign_monthly",
                          ex.EMAIL_TABLE_SCHEMAS["campaign_monthly"])
    assert got.count() == 0


def test_reload_fails_on_a_missing_file(spark, scratch):
    wh = ex.Warehouse(spark, f"{scratch}/wh")
    try:
        ex.reload_table(spark, wh, "user_dim", f"{scratch}/nothing-here",
                        ex.EMAIL_TABLE_SCHEMAS["user_dim"])
    except Exception as err:
        assert "nothing-here" in str(err)
    else:
        raise AssertionError("a missing file must fail the reload")


def test_reload_cleans_dates_flags_and_nan(spark, scratch):
    # Hand-made CSV with a bad date, mixed flags and a NaN rate.
    os.makedirs(f"{scratch}/dim")
    with open(f"{scratch}/dim/part-00000.csv", "w") as f:
        f.write("date_id,date,is_weekend,is_holiday,month_name\n"
                "1,2025-01-04, YES ,0,x\n2,not-a-date,1.0,,y\n")
    schema = "date_id INT, date DATE, is_weekend BOOLEAN, is_holiday BOOLEAN, month_name STRING"
    got = rows(ex.reload_table(spark, ex.Warehouse(spark, f"{scratch}/wh"), "dim",
                               f"{scratch}/dim", schema), ["date_id"])
    assert [(r["date"] is None, r["is_weekend"], r["is_holiday"]) for r in got] == [
        (False, True, False), (True, False, None)]
