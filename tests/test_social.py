import math
import os

import duckdb
import pytest

from plumline import tables as T
from plumline.plans import sql_statements

from collected import rows

KEYS = {
    "linkedin_post_daily": ["post_ext_id", "date_id"],
    "facebook_post_daily": ["post_ext_id", "date_id"],
    "linkedin_account_daily": ["account_ext_id", "date_id"],
    "facebook_page_daily": ["page_ext_id", "date_id"],
    "outreach_campaign_daily": ["campaign_ext_id", "date_id"],
}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("name", sorted(KEYS))
def test_daily_tables_match_their_sql(spark, data_root, name):
    root = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("social_metrics", "outreach_activity"):
        path = os.path.join(root, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    sql = sql_statements()[name]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted((dict(zip(cols, r)) for r in cur.fetchall()),
                  key=lambda r: tuple(r[k] for k in KEYS[name]))
    got = rows(getattr(T, name)(spark, root), KEYS[name])
    assert not got or list(got[0]) == cols
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(g[c], w[c]) for c in cols), (g, w)


def brute_board(daily, owner, post, sums, ratio, keep=10):
    weeks = {}
    for r in daily:
        d = r["date_id"]
        import datetime as dt
        day = dt.date(d // 10000, d // 100 % 100, d % 100)
        monday = day - dt.timedelta(days=day.weekday())
        key = (r[owner], int(monday.strftime("%Y%m%d")), r[post])
        acc = weeks.setdefault(key, {m: None for m in sums})
        for m, src in sums.items():
            if r[src] is not None:
                acc[m] = (acc[m] or 0) + r[src]
    out = {}
    for key, acc in weeks.items():
        num, den = ratio
        acc = dict(acc)
        acc["engagement_rate"] = (acc[num] / acc[den]) if acc[den] not in (None, 0) and \
            acc[num] is not None else None
        for m, v in acc.items():
            if v is not None:
                out.setdefault((key[0], key[1], m), []).append((key[2], float(v)))
    result = set()
    for (o, w, m), vals in out.items():
        levels = sorted({round(v, 10) for _, v in vals})
        for p, v in vals:
            asc = levels.index(round(v, 10)) + 1
            desc = len(levels) - asc + 1
            if asc <= keep or desc <= keep:
                result.add((o, w, p, m, desc, asc))
    return result


def test_weekly_post_board_matches_brute_force(spark, data_root):
    root = f"{data_root}/sf0.01"
    daily = rows(T.linkedin_post_daily(spark, root))
    want = brute_board(daily, "account_ext_id", "post_ext_id",
                       {"impressions": "impressions", "engagements_total": "engagements_total",
                        "clicks": "clicks", "reach": "reach"},
                       ("engagements_total", "impressions"))
    got = {(r["account_ext_id"], r["week_start_date_id"], r["post_ext_id"], r["metric_name"],
            r["rank_desc"], r["rank_asc"]) for r in rows(T.linkedin_post_rank_weekly(spark, root))}
    assert got == want


def test_generated_keys_are_distinct_and_stable(spark, data_root):
    root = f"{data_root}/sf0.01"
    first = rows(T.outreach_campaign_dim(spark, root))
    second = rows(T.outreach_campaign_dim(spark, root))
    assert len({r["campaign_id"] for r in first}) == len(first)
    assert {r["campaign_ext_id"]: r["campaign_id"] for r in first} == \
        {r["campaign_ext_id"]: r["campaign_id"] for r in second}
    content = rows(T.linkedin_content_dim(spark, root))
    assert len({r["content_id"] for r in content}) == len(content)
    assert all(r["description"] is None for r in content)
