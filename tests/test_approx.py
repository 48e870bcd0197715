"""Approximate reports against exact answers, within the error each report promises."""

from __future__ import annotations

import math

import pytest

from leadloom.plans import leads
from tests.conftest import odd_dir
from tests.helpers import duck_connection

WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def folders(sf001):
    return [sf001] + ([odd_dir()] if odd_dir() else [])


@pytest.mark.parametrize("pick", [0, 1])
def test_distinct_people_per_label_within_five_percent(spark, sf001, pick):
    found = folders(sf001)
    if pick >= len(found):
        pytest.skip("no odd tables")
    folder = found[pick]
    exact = dict(
        duck_connection(folder).sql(
            f"""SELECT p.target_audience,
                       count(DISTINCT lower(regexp_replace(e.linkedin_url, '^{WS}+|{WS}+$', '', 'g')))
                FROM engagers e JOIN posts p ON e.post_url = p.post_url
                WHERE contains(e.linkedin_url, '/in/')
                GROUP BY ALL"""
        ).fetchall()
    )
    got = {r["target_audience"]: r["people"] for r in leads.approx_distinct_engagers_by_label(spark, folder).collect()}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.05 * n, (label, got[label], n)


@pytest.mark.parametrize("pick", [0, 1])
def test_quantiles_within_one_percent_of_rank(spark, sf001, pick):
    found = folders(sf001)
    if pick >= len(found):
        pytest.skip("no odd tables")
    folder = found[pick]
    values = sorted(
        v for (v,) in duck_connection(folder).sql("SELECT total_reactions FROM posts WHERE total_reactions IS NOT NULL").fetchall()
    )
    n = len(values)
    rows = {r["q"]: r for r in leads.approx_reaction_quantiles(spark, folder).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, r in rows.items():
        assert r["n"] == n
        target = math.ceil(q * n)
        # Ranks (1-based) that the reported value spans, ties included.
        first = values.index(r["value"]) + 1
        last = n - values[::-1].index(r["value"])
        assert first - 0.01 * n <= target <= last + 0.01 * n, (q, r["value"], first, last, target)


@pytest.mark.parametrize("pick", [0, 1])
def test_heavy_posts_bounds(spark, sf001, pick):
    found = folders(sf001)
    if pick >= len(found):
        pytest.skip("no odd tables")
    folder = found[pick]
    con = duck_connection(folder)
    total = con.sql("SELECT count(*) FROM engagers").fetchall()[0][0]
    exact = dict(con.sql("SELECT post_url, count(*) FROM engagers WHERE post_url IS NOT NULL GROUP BY ALL").fetchall())
    got = {r["post_url"]: r["rows"] for r in leads.approx_heavy_posts(spark, folder).collect()}
    assert {u for u, c in exact.items() if c > 0.01 * total} <= set(got)
    assert all(exact[u] >= 0.009 * total for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * total for u in got)
