"""The media job against a brute-force, row-by-row version of its rules in plain Python.

The brute-force version reads the Parquet files with pyarrow, decodes text payloads with a small
evaluator over Python's own literal syntax tree, and applies the matching and write-back rules with
dictionaries. The Spark job must give the same rows on the regular and on the odd tables.
"""

from __future__ import annotations

import ast
import math

import pyarrow.parquet as pq
import pytest

from leadloom.plans import media
from tests.conftest import odd_dir

AS_OF = "2024-07-01T00:00:00"
TEXT_FIELDS = ("type", "mime_type", "thumbnail", "video_url", "url")


def literal(node):
    """Evaluate a literal syntax tree; the bare names None and nan mean NULL."""
    if isinstance(node, ast.Constant):
        return node.value
    if isinstance(node, ast.Name):
        return {"None": None, "nan": None, "True": True, "False": False}[node.id]
    if isinstance(node, (ast.List, ast.Tuple)):
        return [literal(x) for x in node.elts]
    if isinstance(node, ast.Dict):
        return {literal(k): literal(v) for k, v in zip(node.keys, node.values)}
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
        return -literal(node.operand)
    raise ValueError(type(node).__name__)


def decode(text):
    """List of (item or None, valid) per element; [] for an empty list; None when unparsable."""
    try:
        value = literal(ast.parse(text, mode="eval").body)
    except (SyntaxError, ValueError, KeyError):
        return None
    if not isinstance(value, list):
        return None
    out = []
    for element in value:
        if not isinstance(element, dict):
            out.append((None, False))
            continue
        ok = True
        post = element.get("post")
        url = post.get("url") if isinstance(post, dict) else None
        if url is not None and not isinstance(url, str):
            ok, url = False, None
        entries = element.get("media")
        if isinstance(entries, float) and math.isnan(entries):
            entries = None
        media_list = None
        if entries is not None:
            media_list = []
            for m in entries if isinstance(entries, list) else []:
                if not isinstance(m, dict):
                    ok = False
                    continue
                row = {}
                for f in TEXT_FIELDS:
                    v = m.get(f)
                    if v is not None and not isinstance(v, str):
                        ok, v = False, None
                    row[f] = v
                d = m.get("duration")
                if isinstance(d, bool) or (d is not None and not isinstance(d, (int, float))):
                    ok, d = False, None
                row["duration"] = None if d is None or (isinstance(d, float) and math.isnan(d)) else float(d)
                media_list.append(row)
            if not isinstance(entries, list):
                ok = False
        out.append(({"post": {"url": url}, "media": media_list}, ok))
    return out


def strip(url):
    return url.split("?", 1)[0]


def brute_force(folder):
    posts = pq.read_table(f"{folder}/posts.parquet").to_pylist()
    details = pq.read_table(f"{folder}/post_details.parquet").to_pylist()

    media_rows, invalid = [], set()
    for d in details:
        if d["status"] != "SUCCEEDED":
            continue
        key = (d["requested_url"], d["fetched_at"])
        if d["items"] is not None:
            items = list(enumerate(d["items"]))
        elif d["items_text"] is not None:
            decoded = decode(d["items_text"])
            if decoded is None:
                invalid.add(key)
                items = []
            else:
                if not all(ok for _, ok in decoded):
                    invalid.add(key)
                items = [(i, item) for i, (item, ok) in enumerate(decoded) if ok]
        else:
            items = []
        for pos, item in items:
            first = (item.get("media") or [None])[0]
            kind = first.get("type") if first else None
            video = kind == "video"
            media_rows.append({
                "requested_url": d["requested_url"], "fetched_at": d["fetched_at"], "item_pos": pos,
                "post_url": (item.get("post") or {}).get("url"),
                "media_type": kind,
                "duration": first.get("duration") if video else None,
                "mime_type": first.get("mime_type") if video else None,
                "thumbnail": first.get("thumbnail") if video else None,
                "video_url": first.get("video_url") if video else None,
                "image_url": first.get("url") if kind == "image" else None,
            })

    latest = {}
    for d in details:
        cur = latest.get(d["requested_url"])
        if cur is None or d["fetched_at"] > cur["fetched_at"]:
            latest[d["requested_url"]] = d

    queue = [p for p in posts if p["enriched"] is False]
    by_key = {}
    for m in media_rows:
        by_key.setdefault(m["post_url"], []).append(m)
    merged, outcomes = [], {}
    for p in queue:
        landing = latest.get(p["post_url"])
        if landing is None:
            outcomes[p["id"]] = "not_fetched"
            continue
        if landing["status"] != "SUCCEEDED":
            outcomes[p["id"]] = "failed"
            continue
        if (landing["requested_url"], landing["fetched_at"]) in invalid:
            outcomes[p["id"]] = "rejected"
            continue
        matches = by_key.get(strip(p["post_url"]), [])
        for m in matches or [None]:
            merged.append((p, m))
        outcomes[p["id"]] = "updated" if matches else "unmatched"
        if not media_rows:
            outcomes[p["id"]] = "unmarked"

    updates = {}
    if media_rows:
        winner = {}
        for p, m in merged:
            order = (p["id"], m["fetched_at"].isoformat() if m else "", m["item_pos"] if m else -1)
            key = strip(p["post_url"])
            if key not in winner or order > winner[key][0]:
                winner[key] = (order, m)
        for post in posts:
            if post["post_url"] is None or strip(post["post_url"]) not in winner:
                continue
            m = winner[strip(post["post_url"])][1] or {}
            updates[post["id"]] = (
                m.get("media_type"), None if m.get("duration") is None else round(m["duration"], 2),
                m.get("mime_type"), m.get("thumbnail"), m.get("video_url"), m.get("image_url"),
            )
    return media_rows, outcomes, merged, updates


def folders(sf001):
    return [sf001] + ([odd_dir()] if odd_dir() else [])


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_media_job_matches_brute_force(spark, sf001, which):
    found = folders(sf001)
    if which == "odd" and len(found) < 2:
        pytest.skip("no odd tables")
    folder = found[0] if which == "regular" else found[1]
    media_rows, outcomes, merged, updates = brute_force(folder)
    run = media.MediaRun.from_dir(spark, folder)

    got_media = sorted(
        (r["requested_url"], r["fetched_at"], r["item_pos"], r["post_url"], r["media_type"],
         None if r["duration"] is None else round(r["duration"], 2), r["mime_type"], r["thumbnail"],
         r["video_url"], r["image_url"])
        for r in run.media.collect()
    )
    want_media = sorted(
        (m["requested_url"], m["fetched_at"], m["item_pos"], m["post_url"], m["media_type"],
         None if m["duration"] is None else round(m["duration"], 2), m["mime_type"], m["thumbnail"],
         m["video_url"], m["image_url"])
        for m in media_rows
    )
    assert got_media == want_media

    assert {r["id"]: r["outcome"] for r in run.outcomes.collect()} == outcomes
    assert run.merged.count() == len(merged)
    assert run.merged.filter("src_requested_url IS NOT NULL").count() == sum(1 for _, m in merged if m)

    got_updates = {
        r["id"]: (r["media_type"], None if r["duration"] is None else round(r["duration"], 2), r["mime_type"],
                  r["thumbnail"], r["video_url"], r["image_url"])
        for r in run.updates.collect()
    }
    assert got_updates == updates
    assert all(r["enriched"] and r["enriched_time"].isoformat() == AS_OF for r in run.updates.collect())

    counts = run.counts.first().asDict()
    assert counts["queued"] == len(outcomes)
    assert counts["posts_written"] == len(updates)
    assert counts["merged_rows"] == len(merged)


def test_rejected_and_failed_landings_on_built_rows(spark):
    import datetime as dt

    from leadloom import schemas

    # Made-up posts and post-detail lookups: a structured reply, a text reply with a duration that
    # is not a number, an unparsable text reply, a failed lookup, a text reply that decodes cleanly
    # for a URL with a query string, and a post never looked up.
    t0 = dt.datetime(2024, 6, 1)
    url = "https://social.test/posts/p{}".format
    post_cols = "id BIGINT, post_url STRING, enriched BOOLEAN"
    posts = spark.createDataFrame(
        [(1, url(1), False), (2, url(2), False), (3, url(3), False), (4, url(4), False),
         (5, url(5) + "?utm=x", False), (6, url(6), False), (7, url(5), True)],
        post_cols,
    )
    posts = spark.createDataFrame([], schemas.POSTS).unionByName(posts, allowMissingColumns=True)
    video = {"type": "video", "duration": 12.5, "mime_type": "video/mp4", "thumbnail": "t", "video_url": "v", "url": None}
    details = spark.createDataFrame(
        [
            (url(1), "SUCCEEDED", t0, [{"post": {"url": url(1)}, "media": [video]}], None),
            (url(2), "SUCCEEDED", t0, None, "[{'post': {'url': '%s'}, 'media': [{'type': 'video', 'duration': 'abc'}]}]" % url(2)),
            (url(3), "SUCCEEDED", t0, None, "[{'post': {'url': 'broken"),
            (url(4), "FAILED", t0, None, None),
            (url(5) + "?utm=x", "SUCCEEDED", t0, None,
             "[{'post': {'url': '%s'}, 'media': [{'type': 'image', 'url': 'img, \\'quoted\\''}]}]" % url(5)),
        ],
        schemas.POST_DETAILS,
    )
    run = media.MediaRun(posts, details)
    outcomes = {r["id"]: r["outcome"] for r in run.outcomes.collect()}
    assert outcomes == {1: "updated", 2: "rejected", 3: "rejected", 4: "failed", 5: "updated", 6: "not_fetched"}
    written = {r["id"]: r for r in run.updates.collect()}
    # Post 7 shares post 5's URL without the query string, so the media write reaches it too.
    assert set(written) == {1, 5, 7}
    assert written[1]["media_type"] == "video" and abs(written[1]["duration"] - 12.5) < 1e-6
    assert written[5]["image_url"] == "img, 'quoted'" and written[7]["image_url"] == "img, 'quoted'"
    counts = run.counts.first().asDict()
    assert (counts["queued"], counts["rejected"], counts["failed"], counts["not_fetched"]) == (6, 2, 1, 1)
    assert counts["posts_written"] == 3
