"""CRM page assembly: offset paging with stop rules, cursor chains with stray pages and loops."""

from __future__ import annotations

from leadloom import schemas
from leadloom.sources import contact_pages as C


def contact(vid, url=None, company=None):
    props = {}
    if url is not None:
        props["hs_linkedin_url"] = (url,)
    if company is not None:
        props["company"] = (company,)
    return (vid, props)


def test_offset_paging_stops_where_the_source_stops(spark):
    rows = [
        # snapshot 1: pages 1-2, page 2 says no more; page 3 is ignored; page 1 landed twice.
        (1, 1, 200, ([contact(1, "u1"), contact(2, "u2", "")], 2, True)),
        (1, 1, 200, ([contact(1, "u1"), contact(2, "u2", "")], 2, True)),
        (1, 2, 200, ([contact(3)], 3, False)),
        (1, 3, 200, ([contact(9)], 4, False)),
        # snapshot 2: page 2 fails, so the snapshot is truncated after page 1.
        (2, 1, 200, ([contact(1)], 1, True)),
        (2, 2, 500, None),
        (2, 3, 200, ([contact(5)], 3, False)),
        # snapshot 3: page 2 missing.
        (3, 1, 200, ([contact(1)], 1, True)),
        (3, 3, 200, ([contact(5)], 3, False)),
        # snapshot 4: the first page fails.
        (4, 1, 503, None),
    ]
    pages = spark.createDataFrame(rows, schemas.CONTACT_PAGES)
    status = {r["snapshot_id"]: r.asDict() for r in C.list_snapshot_pages(pages).collect()}
    assert status[1] == {"snapshot_id": 1, "pages_kept": 2, "contacts": 3, "truncated": False, "stop_status_code": None}
    assert status[2] == {"snapshot_id": 2, "pages_kept": 1, "contacts": 1, "truncated": True, "stop_status_code": 500}
    assert status[3] == {"snapshot_id": 3, "pages_kept": 1, "contacts": 1, "truncated": True, "stop_status_code": None}
    assert status[4] == {"snapshot_id": 4, "pages_kept": 0, "contacts": 0, "truncated": True, "stop_status_code": 503}
    contacts = C.assemble_list_contacts(pages).filter("snapshot_id = 1").orderBy("page_number", "item_pos").collect()
    assert [(r["vid"], r["hs_linkedin_url"], r["company"]) for r in contacts] == [
        (1, "u1", None),
        (2, "u2", ""),
        (3, None, None),
    ]


def cursor_page(snapshot, after, nxt, ids, status=200):
    results = [(i, {"hs_linkedin_url": f"u{i}", "id": "wrong"}) for i in ids]
    return (snapshot, after, status, (results, ((nxt,),) if nxt is not None else None))


def test_cursor_chain_follows_next_pointers_only(spark):
    rows = [
        cursor_page(1, None, "a", ["1", "2"]),
        cursor_page(1, "a", "b", ["3"]),
        cursor_page(1, "a", "b", ["3"]),  # identical repeat
        cursor_page(1, "b", "", ["4"]),  # '' ends the chain
        cursor_page(1, "zz", None, ["99"]),  # stray page off the chain
        # snapshot 2 loops back to an earlier page.
        cursor_page(2, None, "x", ["1"]),
        cursor_page(2, "x", "y", ["2"]),
        cursor_page(2, "y", "x", ["3"]),
        # snapshot 3: the next page failed.
        cursor_page(3, None, "m", ["1"]),
        cursor_page(3, "m", "n", ["2"], status=500),
    ]
    pages = spark.createDataFrame(rows, schemas.CURSOR_CONTACT_PAGES)
    out = C.assemble_all_contacts(pages).orderBy("snapshot_id", "page_seq", "item_pos").collect()
    got = [(r["snapshot_id"], r["page_seq"], r["item_pos"], r["id"]) for r in out]
    assert got == [
        (1, 1, 0, "1"), (1, 1, 1, "2"), (1, 2, 0, "3"), (1, 3, 0, "4"),
        (2, 1, 0, "1"), (2, 2, 0, "2"), (2, 3, 0, "3"),
        (3, 1, 0, "1"),
    ]
    assert out[0]["hs_linkedin_url"] == "u1"


def test_long_chain_ranks_match_a_walk(spark):
    n = 37
    rows = [cursor_page(7, None if i == 0 else f"c{i}", f"c{i + 1}" if i < n - 1 else None, [str(i)]) for i in range(n)]
    pages = spark.createDataFrame(list(reversed(rows)), schemas.CURSOR_CONTACT_PAGES)
    out = C.assemble_all_contacts(pages).collect()
    assert sorted((r["page_seq"], r["id"]) for r in out) == [(i + 1, str(i)) for i in range(n)]


def test_snapshot_changes(spark):
    rows = [
        (1, 1, 200, ([contact(1, "a"), contact(2, "b", "x"), contact(3, "c")], None, None)),
        (2, 1, 200, ([contact(2, "b", "y"), contact(3, "c"), contact(4, "d")], None, None)),
    ]
    pages = spark.createDataFrame(rows, schemas.CONTACT_PAGES)
    out = {r["vid"]: (r["change"], list(r["fields"])) for r in C.snapshot_changes(C.assemble_list_contacts(pages), 1, 2).collect()}
    assert out == {1: ("removed", []), 2: ("changed", ["company"]), 4: ("added", [])}
