"""Sharding, the prefix trie and ranked search against plain Python on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from leadloom.llm import prefix_trie, ranked_search, sharding

DOCS = "doc_id long, text string, group string, row string, shard string, size string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "g", "r", "s", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_even_and_keep_copies_together(spark):
    random.seed(1)
    texts = [f"copy {random.randrange(40)}" if i % 3 else f"own {i}" for i in range(600)] + ["hot"] * 300 + [None, "", None]
    rows = sharding.shard_documents(documents(spark, enumerate(texts)), 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        slots[r["shard"]].append(r["slot"])
        places[text].add(r["shard"])
        assert r["size"] == len(text.encode()) + 16
    assert set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(places.pop("hot")) <= 5  # more than two shards' worth
    assert sum(len(p) > 1 for p in places.values()) <= 4


def test_shards_of_rows_in_several_groups(spark):
    # Chains of rows, each linked with the next: most links should end up inside one shard.
    rows = spark.range(1, 401).withColumnRenamed("id", "row")
    links = [(i, f"{i}") for i in range(1, 401)] + [(i + 1, f"{i}") for i in range(1, 400) if i % 10]
    placed = sharding.shard_rows(rows, spark.createDataFrame(links, "row long, group string"), 4)
    at = {r["row"]: r["shard"] for r in placed.collect()}
    assert len(at) == 400 and set(Counter(at.values()).values()) == {100}
    kept = sum(at[i] == at[i + 1] for i in range(1, 400) if i % 10)
    assert kept > 0.5 * 360  # a quarter would stay together by chance


@pytest.mark.parametrize("texts", [[], [(1, "one")], [(5, "a"), (5, "a"), (5, "b"), (None, None)]])
def test_shards_of_few_rows(spark, texts):
    rows = sharding.shard_documents(documents(spark, texts), 3).collect()
    assert len(rows) == len(texts)
    assert all(r["slot"] <= 1 for r in rows)


def trie(conversations):
    """Node rows by definition: conversations is {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("queued", [1, prefix_trie.QUEUED])
def test_trie_matches_its_definition(spark, queued):
    random.seed(2)
    # Made-up turns; the long conversation spans several tasks.
    told = {i: [(random.choice("ua"), random.choice(["x", "yé", ""])) for _ in range(random.randrange(5))] for i in range(60)}
    told[7] = told[3] + [("u", str(i % 7)) for i in range(90)]
    told[8] = told[7][:70]
    rows = [(c, None if n == 0 else n, role or None, text or None, "d") for c, turns in told.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "nobody's", "d")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, queued).collect()
    assert sorted(tuple(r) for r in got) == trie(told)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []
    alone = prefix_trie.prefix_trie(turns, spark.range(2).withColumnRenamed("id", "conv_id")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in alone] == [(0, 0, 2, 1)]


def ranking(docs, queries, k):
    """The ranking by definition, every document scored for every query."""
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
    counts = [(i, Counter(words(text))) for i, text in docs]
    total, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = []
    for query, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * total // max(length, 1)
            parts = (math.floor(1000 * math.log((2 * total + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(words(text)) if c[w])
            scores.append((-sum(parts), i))
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(out)


def test_ranked_search_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)  # several passes
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 300)
    random.seed(3)
    vocabulary = ["Älp", "ÉCOLE", "the", "The", "kK", "x1", "İ", "　", *(f"w{i}" for i in range(60))]
    text = lambda n: random.choice([" ", "-", "\x7f"]).join(random.choices(vocabulary, [9] * 8 + [1] * 60, k=n))
    docs = [(i, text(random.randrange(1, 30))) for i in range(500)] + [(500, None), (501, ""), (502, " .. "), (503, text(20_000))]
    docs += [(i, docs[i % 7][1]) for i in range(504, 540)]  # copies tie
    queries = [(i, text(random.randrange(1, 12))) for i in range(20)] + [(20, None), (21, "absent"), (22, "the THE w1")]
    found = ranked_search.ranked_search(documents(spark, docs), spark.createDataFrame([(*q, 0) for q in queries], "query_id long, text string, score int"), 10)
    assert sorted(tuple(r) for r in found.collect()) == ranking(docs, queries, 10)


def test_ranked_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, query_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert ranked_search.ranked_search(none, some).collect() == []
    assert ranked_search.ranked_search(some, none).collect() == []
    assert [tuple(r)[:3] for r in ranked_search.ranked_search(some, some).collect()] == [(1, 1, 1)]
