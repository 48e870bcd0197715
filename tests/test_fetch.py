"""Per-key calls to an outside service: one call per distinct key, replies landed once."""

from __future__ import annotations

import tempfile

from leadloom import schemas
from leadloom.operators.fetch import FAILED, fetch_by_key, fetch_pages
from leadloom.plans.enrichment import lookup_profiles, profile_lookup_requests
from leadloom.sources import lookups as K


def test_one_call_per_distinct_key_and_failures_become_rows(spark):
    calls = spark.sparkContext.accumulator(0)

    # A made-up profile service: one URL fails, one returns no items, the rest one profile each.
    def service(url):
        calls.add(1)
        if url.endswith("/boom"):
            raise RuntimeError("service down")
        if url.endswith("/none"):
            return "SUCCEEDED", []
        company = url.rsplit("/", 1)[-1].title()
        return "SUCCEEDED", [
            {"basic_info": {"current_company": company, "headline": None},
             "experience": [{"title": "Founder", "company": company, "is_current": True}]}
        ]

    keys = spark.createDataFrame(
        [("https://social.test/in/acme",), ("https://social.test/in/acme",), ("https://social.test/in/boom",),
         ("https://social.test/in/none",), (None,), ("",)],
        "lookup_url STRING",
    )
    target = tempfile.mkdtemp(prefix="landed-") + "/profiles"
    landed = fetch_by_key(keys, service, schemas.PROFILE_ITEM, target, partitions=3)
    rows = {r["requested_url"]: r for r in landed.collect()}
    assert set(rows) == {"https://social.test/in/acme", "https://social.test/in/boom", "https://social.test/in/none"}
    assert rows["https://social.test/in/boom"]["status"] == FAILED and rows["https://social.test/in/boom"]["items"] is None
    assert rows["https://social.test/in/none"]["items"] == []
    assert calls.value == 3
    # Reading the landing again never calls the service again.
    assert landed.count() == 3 and calls.value == 3

    jobs = {r["requested_url"]: (r["company"], r["title"]) for r in K.extract_current_job(landed).collect()}
    assert jobs["https://social.test/in/acme"] == ("Acme", "Founder")
    assert jobs["https://social.test/in/none"] == (None, None)


def test_profile_lookups_of_an_enrichment_run(spark, sf0001):
    # A made-up service that knows nobody.
    target = tempfile.mkdtemp(prefix="landed-") + "/profiles"
    landed = lookup_profiles(spark, sf0001, lambda url: ("NOT_FOUND", None), target)
    assert landed.count() == profile_lookup_requests(spark, sf0001).count()
    assert {r["status"] for r in landed.collect()} <= {"NOT_FOUND"}


def reaction(url, i):
    """A made-up reaction to ``url``."""
    reactor = {"profile_url": f"https://social.test/in/{i}", "name": f"N{i}", "headline": None, "profile_pictures": {"small": "s"}}
    return {"reaction_type": "LIKE", "reactor": reactor, "_metadata": {"post_url": url, "total_reactions": "250"}}


def test_pages_are_fetched_until_a_short_one_and_failures_end_their_batch_only(spark):
    # A made-up service: the URL tells how many reactions there are and which page fails.
    def service(url, page):
        total, broken = map(int, url.split("-"))
        if page == broken:
            raise RuntimeError("service down")
        if page == -broken:
            return [{"reactor": "no such shape"}]
        return [reaction(url, i) for i in range(total)][100 * (page - 1) : 100 * page]

    urls = ["200-0", "0-0", "4250-0", "250-2", "250--1", "99-0"]
    batches = spark.createDataFrame(list(enumerate(urls)), "batch_id long, requested_url string")
    target = tempfile.mkdtemp(prefix="landed-") + "/pages"
    rows = fetch_pages(batches, service, schemas.REACTION_ITEM, target, partitions=2).collect()
    pages = {url: [(r["page_number"], r["status"], r["items"] and len(r["items"])) for r in sorted(rows, key=lambda r: r["page_number"]) if r["requested_url"] == url] for url in urls}
    assert pages["200-0"] == [(1, "SUCCEEDED", 100), (2, "SUCCEEDED", 100), (3, "SUCCEEDED", [])]
    assert pages["0-0"] == [(1, "SUCCEEDED", [])]
    assert pages["250-2"] == [(1, "SUCCEEDED", 100), (2, FAILED, None)]
    assert pages["250--1"] == [(1, FAILED, None)]
    assert pages["99-0"] == [(1, "SUCCEEDED", 99)]
    assert len(pages["4250-0"]) == 43 and pages["4250-0"][-1][2] == 50


def test_a_task_fetches_neighbouring_batches_in_their_order(spark):
    served = []

    # A made-up service: the reaction type tells how many requests the task made before.
    def service(url, page):
        served.append(url)
        return [reaction(url, 0) | {"reaction_type": str(len(served) - 1)}]

    batches = spark.createDataFrame([(i, f"u{i}") for i in (*range(1, 40, 2), *range(0, 40, 2))], "batch_id long, requested_url string")
    target = tempfile.mkdtemp(prefix="landed-") + "/pages"
    rows = fetch_pages(batches, service, schemas.REACTION_ITEM, target, partitions=3).orderBy("batch_id").collect()
    before = [int(r["items"][0]["reaction_type"]) for r in rows]
    assert len(before) == 40 and before.count(0) <= 3
    assert all(b in (0, a + 1) for a, b in zip(before, before[1:]))
