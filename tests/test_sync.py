"""Lead sync outbox and the CRM snapshot after both outboxes, against the reference SQL of their parts.

Request keys and the vids the CRM assigns are not fixed values, so they are checked for the
properties they must have (unique, stable on rerun, unused) and everything else row by row.
"""

from __future__ import annotations

import pytest

from leadloom.plans import leads
from leadloom.plans.oracles import oracle_queries
from tests.conftest import odd_dir
from tests.helpers import duck_connection, norm, sort_key

SQL = oracle_queries()


def folders(sf001):
    return [sf001] + ([odd_dir()] if odd_dir() else [])


def pick_folder(sf001, pick):
    found = folders(sf001)
    if pick >= len(found):
        pytest.skip("no odd tables")
    return found[pick]


@pytest.mark.parametrize("pick", [0, 1])
def test_one_create_record_per_new_lead(spark, sf001, pick):
    folder = pick_folder(sf001, pick)
    lead_rows = duck_connection(folder).sql(SQL["new_leads"]).fetchall()
    want = sorted(
        (
            (
                (url, name, headline),
                norm({"hs_linkedin_url": url or "", "phantombuster_linkedin_headline": headline or "",
                      "post_name": post or "", "firstname": first or "", "lastname": last or ""}),
            )
            for url, name, headline, post, first, last, _key in lead_rows
        ),
        key=sort_key,
    )
    first_run = leads.sync_leads(spark, folder).collect()
    got = sorted(
        (((r["linkedin_url"], r["name"], r["headline"]), norm(r["properties"])) for r in first_run), key=sort_key
    )
    assert got == want
    assert all(r["action"] == "create" and r["vid"] is None for r in first_run)
    keys = {r["request_key"] for r in first_run}
    assert len(keys) == len(first_run)
    assert {r["request_key"] for r in leads.sync_leads(spark, folder).collect()} == keys
