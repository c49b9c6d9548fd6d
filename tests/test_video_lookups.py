import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from plumline import tables as T

from collected import rows
from test_video import as_day, value


def records(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def once(recs):
    seen, out = set(), []
    for r in recs:
        if r["landing_id"] not in seen:
            seen.add(r["landing_id"])
            out.append(r)
    return out


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def playlist_walk(root):
    pages = sorted(once(records(root, "playlist_pages")),
                   key=lambda p: (p["channel_id"], p["page_no"], p["landed_at"], p["landing_id"]))
    walk = {}
    for p in pages:
        for item in (p["body"] or {}).get("items") or []:
            vid = (item.get("contentDetails") or {}).get("videoId")
            if vid:
                walk.setdefault(p["channel_id"], []).append(vid)
    return walk


def test_playlist_ids_and_recent_uploads(spark, root):
    walk = playlist_walk(root)
    want_ids = set()
    for channel, vids in walk.items():
        seen = []
        for v in vids:
            if v not in seen:
                seen.append(v)
        want_ids |= {(channel, v, i + 1) for i, v in enumerate(seen)}
    got_ids = {(r["channel_id"], r["video_id"], r["first_position"])
               for r in rows(T.playlist_video_ids(spark, root))}
    assert got_ids == want_ids
    want_recent = {(c, i + 1, v) for c, vids in walk.items() for i, v in enumerate(vids[:25])}
    got_recent = {(r["channel_id"], r["position"], r["video_id"])
                  for r in rows(T.recent_uploads(spark, root))}
    assert got_recent == want_recent


def newest(recs, key, holds):
    best = {}
    for r in recs:
        for k, item in holds(r):
            order = (r["landed_at"], r["landing_id"])
            if k is not None and (k not in best or order > best[k][0]):
                best[k] = (order, r, item)
    return best


def first_item(response):
    items = (response["body"] or {}).get("items") or []
    return [(items[0]["id"], items[0])] if items and items[0]["id"] is not None else []


def test_channel_dim_and_handle_resolution(spark, root):
    resp = records(root, "channel_responses")
    first = newest(resp, "id", first_item)
    got = {r["channel_id"]: r for r in rows(T.channel_dim(spark, root))}
    assert set(got) == set(first)
    for cid, (_, _, item) in first.items():
        stats = item.get("statistics") or {}
        want = stats.get("subscriberCount")
        assert got[cid]["subscriber_count"] == (int(want) if want and want.strip().isdigit()
                                                else None)
        assert got[cid]["created_at"] == as_day((item["snippet"]["publishedAt"] or "")[:10])

    searches = records(root, "handle_searches")
    handles = {r["handle"] for r in resp + searches if r["handle"] is not None}
    direct = newest([r for r in resp if r["handle"] is not None and r["body"]
                     and r["body"]["items"]], "handle", lambda r: [(r["handle"], r)])
    search = newest([r for r in searches if r["body"] and r["body"]["items"]], "handle",
                    lambda r: [(r["handle"], r)])
    uploads = newest(resp, "id", lambda r: [(i["id"], i) for i in
                                            ((r["body"] or {}).get("items") or [])])
    got = {r["handle"]: r for r in rows(T.resolve_channels(spark, root))}
    assert set(got) == handles
    for h in handles:
        if h in direct:
            cid, how = direct[h][1]["body"]["items"][0]["id"], "direct"
        elif h in search:
            cid, how = search[h][1]["body"]["items"][0]["snippet"]["channelId"], "search"
        else:
            cid, how = None, None
        assert (got[h]["channel_id"], got[h]["resolved_by"]) == (cid, how), h
        up = uploads.get(cid)
        want_up = up and ((up[2].get("contentDetails") or {}).get("relatedPlaylists") or {}) \
            .get("uploads")
        assert got[h]["uploads_playlist_id"] == want_up


def test_restatements_match_a_brute_force(spark, root):
    per_landing = {}
    for page in once(records(root, "report_pages")):
        body = page["body"]
        if not body or body["rows"] is None:
            continue
        names = [h["name"] for h in body["columnHeaders"]]
        for row in body["rows"]:
            day = as_day(value(row, names, "day"))
            if day is None:
                continue
            video = page["video_id"] or value(row, names, "video")
            for n in names:
                if n in ("day", "video"):
                    continue
                key = (page["channel_id"], video, page["family"], day, n)
                per_landing.setdefault(key, {})[page["landing_id"]] = (
                    page["landed_at"], value(row, names, n))
    want = {}
    for key, landings in per_landing.items():
        if len(landings) < 2 or len({v for _, v in landings.values()}) < 2:
            continue
        order = sorted(landings.items(), key=lambda kv: (kv[1][0], kv[0]))
        want[key] = (order[0][1][1], order[-1][1][1], len(landings))
    got = {(r["channel_id"], r["video_id"], r["family"], r["day"], r["metric_name"]):
           (r["first_value"], r["latest_value"], r["landings"])
           for r in rows(T.report_restatements(spark, root))}
    assert got == want


def test_newest_videos(spark, root):
    best = newest(records(root, "video_pages"), "id",
                  lambda r: [(i["id"], i) for i in ((r["body"] or {}).get("items") or [])])
    got = rows(T.newest_videos(spark, root), ["channel_id", "position"])
    by_channel = {}
    for r in got:
        by_channel.setdefault(r["channel_id"], []).append(r["video_id"])
    for channel, vids in by_channel.items():
        assert len(vids) <= 5
        mine = [(vid, rec) for vid, (_, rec, _) in best.items() if rec["channel_id"] == channel]
        assert len(vids) == min(5, len(mine))
    assert all(isinstance(r["published_at"], (dt.datetime, type(None))) for r in got)
