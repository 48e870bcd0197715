"""Who is who: profiles of one person against a union-find, merged contacts, and dated reports on hand-written rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from leadloom import schemas
from leadloom.operators import people as P
from leadloom.operators import timeline as T
from leadloom.plans import people
from leadloom.sources.tables import Tables
from tests.conftest import odd_dir

# Python's own white space, which URL keys are stripped of; names and URLs below are made up for the tests.
key = lambda text: None if text is None else "".join(c if c in "İΣ" else c.lower() for c in text.strip()).replace("İ", "i").replace("Σ", "σ")


def people_by_union_find(engagers, contacts):
    parent, marks, crm = {}, defaultdict(list), set()

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for url, name, headline in [*engagers, *((url, None, None) for url in contacts)]:
        k = key(url)
        if k is None or "/in/" not in k:
            continue
        parent.setdefault(k, k)
        marks[k.rstrip("/")].append(k)
        if key(name) and key(headline):
            marks[key(name), key(headline)].append(k)
    crm = {key(url) for url in contacts} & parent.keys()
    for group in marks.values():
        for other in group:
            parent[find(other)] = find(group[0])
    persons = defaultdict(list)
    for k in parent:
        persons[find(k)].append(k)
    return sorted((k, min(group), len(group), bool(crm & set(group))) for group in persons.values() for k in group)


def check_people(engagers, contacts):
    got = P.resolve_people(engagers, contacts).collect()
    rows = engagers.select("linkedin_url", "name", "headline").collect()
    want = people_by_union_find(map(tuple, rows), [r[0] for r in contacts.select("hs_linkedin_url").collect()])
    assert sorted(tuple(r) for r in got) == want


@pytest.mark.parametrize("odd", [False, True])
def test_people_match_a_union_find(spark, sf001, odd):
    folder = odd_dir() if odd else sf001
    if folder is None:
        pytest.skip("no odd tables")
    t = Tables(spark, folder)
    check_people(t.engagers, t.contacts)


def test_people_joined_by_long_chains_and_common_names(spark):
    random.seed(4)
    # Profile i shares one name with i - 1 and another with i + 1; 1,500 others share a common name.
    chain = [(f"https://s/in/{i:03}", f"N{i // 2}", "h") for i in range(0, 200)] + [(f"https://s/in/{i:03}", f"M{(i + 1) // 2}", "h") for i in range(200)]
    common = [(f"https://s/in/c{i}" + "/" * (i % 3), " Common NAME", "Same") for i in range(1500)]
    alone = [("https://s/in/x", None, "h"), ("https://s/in/y", " ", "h"), ("https://s/company/z", "N1", "h"), (None, "N1", "h")]
    rows = chain + common + alone
    random.shuffle(rows)
    engagers = spark.createDataFrame(rows, "linkedin_url string, name string, headline string")
    contacts = spark.createDataFrame([(1, " HTTPS://S/IN/150 "), (2, "https://s/in/only-crm"), (3, None), (4, "")], "vid long, hs_linkedin_url string")
    check_people(engagers, contacts)
    check_people(engagers.where("false"), contacts.where("false"))


def test_merged_contacts(spark, sf001):
    contacts = [
        (1, "https://s/in/a", None, "CEO", "", "Lost"),
        (2, "https://s/in/a/", "Acme", "CTO", "Other", None),
        (3, "https://s/in/b", "", None, None, "Kept"),
        (4, None, "No", "Url", None, None),
        (5, None, "No", "Url", None, None),
    ]
    contacts = spark.createDataFrame(contacts, schemas.CONTACTS)
    engagers = spark.createDataFrame([], schemas.ENGAGERS)
    merged = P.merge_contacts(contacts, P.resolve_people(engagers, contacts))
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "https://s/in/a", "Acme", "CEO", "Other", None, [2]),
        (3, "https://s/in/b", "", None, None, "Kept", []),
        (4, None, "No", "Url", None, None, []),
        (5, None, "No", "Url", None, None, []),
    ]
    assert [r["merged_vid"] for r in P.merge_requests(merged).collect()] == [2]
    again = P.merge_contacts(merged.drop("merged_vids"), P.resolve_people(engagers, merged))
    assert sorted(tuple(r)[:6] for r in again.collect()) == sorted(tuple(r)[:6] for r in merged.collect())
    # Every contact of a whole CRM appears once.
    vids = [v for r in people.merge_crm_contacts(spark, sf001).collect() for v in (r["vid"], *r["merged_vids"])]
    assert sorted(vids) == sorted(r["vid"] for r in Tables(spark, sf001).contacts.select("vid").collect())


def test_first_touch_settles_ties_and_ignores_undated_rows(spark):
    scrapes = [(1, "p", "2024-01-31 10:00:00"), (2, "p", "2024-03-01 10:00:00"), (3, "p", None)]
    scrapes = spark.createDataFrame(scrapes, "id long, post_url string, ran_at string").selectExpr("id", "post_url", "cast(ran_at as timestamp_ntz) ran_at")
    rows = [
        (11, 1, "u/in/a", "p2"), (10, 1, " U/in/a", "p1"), (12, 2, "u/in/a", "p2"),  # a tie: the lower id came first
        (5, 3, "u/in/b", "p1"), (6, None, "u/in/b", "p1"), (7, 2, "u/in/b", "p2"),  # two undated rows
        (8, 1, "u/in/c", "gone"), (9, 2, "u/in/c", "p2"),  # the first post isn't tracked
        (13, 1, "u/company/d", "p1"), (14, 1, "u/in/e", None),
    ]
    engagers = spark.createDataFrame(rows, "id long, scrape_id long, linkedin_url string, post_url string")
    posts = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3"), (4, None)], "id long, post_url string")
    contacts = spark.createDataFrame([(1, "U/IN/B")], "vid long, hs_linkedin_url string")
    touched = T.first_touch_by_post(engagers, scrapes, posts, contacts)
    assert sorted(tuple(r) for r in touched.collect()) == [(1, "p1", 1, 0, 0), (2, "p2", 1, 2, 1)]
    cohorts = {(str(r[0]), r[1]): tuple(r)[2:] for r in T.engager_cohorts(engagers, scrapes).collect()}
    assert cohorts == {("2024-01-01", 0): (2, 2, 1.0), ("2024-01-01", 2): (2, 2, 1.0), ("2024-03-01", 0): (1, 1, 1.0)}
