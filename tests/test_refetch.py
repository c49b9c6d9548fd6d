import datetime as dt
import os

import duckdb

from plumline import tables as T
from plumline.plans.refetch import report_refetch_list
from plumline.plans import sql_statements
from plumline.sources.landed import schema_of

from collected import rows

KEY = ["channel_id", "video_id", "family", "start_date", "end_date", "page_no"]
START, END = dt.date(2025, 3, 1), dt.date(2025, 3, 31)


def landing(number, page, video="v", answered=True, token=None, day=1, family="core"):
    body = {"columnHeaders": None, "rows": None, "nextPageToken": token} if answered else None
    return {"landing_id": number, "landed_at": dt.datetime(2025, 4, day), "channel_id": "c",
            "video_id": video, "family": family, "start_date": START, "end_date": END,
            "page_no": page, "body": body}


def test_failed_pages_and_gaps_are_found_and_nothing_else(spark):
    landed = [
        # Page 1 names page 2, whose calls all failed; a copy counts once.
        landing(1, 1, token="t"), landing(2, 2, answered=False), landing(2, 2, answered=False),
        landing(3, 2, answered=False, day=5),
        # The bulk layout: page 2 names page 3, which never landed; page 5 did.
        landing(4, 1, None, token="t"), landing(5, 2, None, token="t"), landing(6, 5, None),
        # An answered page with a later failed call, and a newest answer without a token.
        landing(7, 1, "w", token="t"), landing(8, 1, "w", token="", day=2),
        landing(9, 1, "w", answered=False, day=3),
        # A failed page names no successor.
        landing(10, 4, "w", answered=False, family="impressions"),
    ]
    got = rows(report_refetch_list(spark.createDataFrame(landed, schema_of("report_pages"))), KEY)
    found = {(r["video_id"], r["family"], r["page_no"]): (r["reason"], r["attempts"], r["last_attempt_at"])
             for r in got}
    assert found == {("v", "core", 2): ("failed", 2, dt.datetime(2025, 4, 5)),
                     (None, "core", 3): ("not_fetched", 0, None),
                     ("w", "impressions", 4): ("failed", 1, dt.datetime(2025, 4, 1))}


def test_list_matches_its_sql(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        root = f"{data_root}/{scale}"
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        path = os.path.join(root, "report_pages.parquet")
        con.execute(f"CREATE VIEW report_pages AS SELECT * FROM read_parquet('{path}')")
        columns = ", ".join([*KEY, "reason", "attempts", "epoch_us(last_attempt_at)"])
        want = con.execute(f"SELECT {columns} FROM ({sql_statements()['report_refetch_list']})").fetchall()
        got = T.report_refetch_list(spark, root).selectExpr(
            *KEY, "reason", "attempts", "unix_micros(last_attempt_at)").collect()
        assert want and sorted(map(tuple, got), key=str) == sorted(want, key=str)
