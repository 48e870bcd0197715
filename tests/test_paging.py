"""Page helpers: first missing page and chunked page lists, against a direct walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.sources import paging
from leadloom.sources.paging import first_missing_page, list_pages


def test_first_missing_page(spark):
    rows = [(1, 1), (1, 2), (1, 4), (2, 2), (2, 3), (3, 1), (3, 1), (4, 7)]
    got = {r["k"]: r["first_missing"] for r in first_missing_page(
        spark.createDataFrame(rows, "k INT, page_number INT"), ["k"]).collect()}
    assert got == {1: 3, 2: 1, 3: 2, 4: 1}


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(1, 5), st.sets(st.integers(1, 12), min_size=1), min_size=1, max_size=4))
def test_first_missing_page_matches_a_walk(spark, pages):
    rows = [(k, p) for k, ps in pages.items() for p in ps]
    got = {r["k"]: r["first_missing"] for r in first_missing_page(
        spark.createDataFrame(rows, "k INT, page_number INT"), ["k"]).collect()}
    want = {}
    for k, ps in pages.items():
        n = 1
        while n in ps:
            n += 1
        want[k] = n
    assert got == want


def test_list_pages_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(paging, "PAGE_CHUNK", 3)
    frame = spark.createDataFrame(
        [(1, 7, "a"), (2, 1, "b"), (3, 0, "c"), (4, None, "d"), (5, 3, "e")], "k INT, last INT, tag STRING"
    )
    got = sorted((r["k"], r["page_number"], r["tag"]) for r in list_pages(frame, ["k"], "last", "tag").collect())
    want = [(1, p, "a") for p in range(1, 8)] + [(2, 1, "b")] + [(5, p, "e") for p in range(1, 4)]
    assert got == want
