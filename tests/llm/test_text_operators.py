"""The text operators against brute force, other libraries, round trips and held-out rows.

All rows are made up here: random words, edited copies and odd texts.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import struct

import numpy as np
import pytest

import corpus_pipeline
from leadloom.llm import byte_bpe, fingerprints, language, lattice, licences, packing, quality, shingle_join, top_k, toxicity
from leadloom.llm.common import tokenizer_file

ODD = [None, "", "   ", "\n", "one", "two words", "...", "naïve Ünïcode 漢字 😀", "a\x00b\x1cc\x85d", "x" * 5000, "word " * 3000, " lead", "trail ", "a  b\t\nc"]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def odd_documents(spark):
    """Odd texts, a repeated row, and extra columns with names that the operators use inside."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)]
    return table(spark, [*rows, rows[5]], "doc_id long, text string, score string, word int")


@pytest.mark.parametrize("width", [1, 3, 16])
def test_top_k_equals_brute_force(spark, width):
    draw = np.random.default_rng(width)
    vectors = [(i, draw.integers(-4, 5, width).tolist()) for i in range(300)]  # many ties
    rows = table(spark, vectors, "id long, vector array<long>")
    got = sorted(map(tuple, top_k.top_k(rows.where("id % 20 = 0"), rows, 4).collect()))
    want = []
    for q, x in vectors[::20]:
        best = sorted((-int(np.dot(x, y)), i) for i, y in vectors if i != q)[:4]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == sorted(want)


def test_top_k_moves_blocks_by_shuffle_and_keeps_lengths_apart(spark, monkeypatch):
    # Small blocks, so that queries fill several groups and each part of the candidates has many blocks.
    for name, value in {"CANDIDATES": 20, "QUERIES": 8, "HELD": 100, "PARTS": 3}.items():
        monkeypatch.setattr(top_k, name, value)
    draw = np.random.default_rng(0)
    vectors = [(i, draw.integers(-400, 500, 2 + i % 3 % 2).tolist()) for i in range(300)]
    rows = table(spark, vectors, "id long, vector array<long>")
    found = top_k.top_k(rows.where("id % 5 = 0"), rows, 4)
    want = []
    for q, x in vectors[::5]:
        best = sorted((-int(np.dot(x, y)), i) for i, y in vectors if i != q and len(x) == len(y))[:4]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_top_k_leaves_out_unusable_vectors(spark):
    rows = table(spark, [(0, [0.5]), (1, None), (2, [None]), (3, [math.nan]), (4, [math.inf]), (5, [-0.001]), (None, [1.0])], "vec_id long, v array<double>")
    usable = top_k.integer_vectors(rows, "vec_id", "v", 256)
    assert sorted(map(tuple, usable.collect())) == [(0, [128]), (5, [-1])]
    assert [tuple(r) for r in top_k.top_k(usable.where("id = 0"), usable, 5).collect()] == [(0, 1, 5, -128)]
    assert top_k.top_k(usable.where("false"), usable, 5).count() == 0


@needs_tokenizers
def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_bpe.Encoder(ranks, byte_bpe.PATTERN), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("abcthe ing  \n\t'sé漢😀.,!?12aaaa") for _ in range(draw.randint(0, 40)))
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == reference.encode_ordinary(text)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_documents(spark), path), path).collect()
    assert sorted((r["doc_id"], r["decoded"]) for r in decoded) == sorted((i, t or "") for i, t in [*enumerate(ODD), (5, ODD[5])])


def test_streaming_decoder_waits_for_whole_characters():
    data = "é漢😀".encode()
    assert list(byte_bpe.decode_stream(data[i : i + 1] for i in range(len(data)))) == ["é", "漢", "😀"]


@needs_tokenizers
def test_packing_fills_sequences_and_keeps_every_id(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = table(spark, [*enumerate(ODD), (99, "<|endoftext|> Don't! it's 2nd")])
    pieces = packing.pack_documents(docs, path, capacity=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], bytes(p["token_ids"])))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text in docs.collect():
        ids = b"".join(x for _, x in sorted(by_doc[doc_id]))
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 64 and filled & (filled - 1) == 0  # so nothing is padded


def made_up_documents() -> list[tuple[int, str]]:
    """Random texts, edited and exact copies, a passage that many share, and odd texts."""
    draw = random.Random(3)
    word = lambda: draw.choice("abcdefgh") + str(draw.randint(0, 60))
    passage = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(draw.randint(3, 60))]
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(passage + " " + " ".join(word() for _ in range(20)))
    return list(enumerate([*texts, *(t for t in ODD if t != "x" * 5000)], start=7))


def groups_by_brute_force(docs: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    """Number of shingles and component of each document, from all pairs."""
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def found_groups(spark, docs: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(table(spark, docs)).collect()}


def test_shingle_join_equals_brute_force(spark):
    docs = made_up_documents()
    assert found_groups(spark, docs) == groups_by_brute_force(docs)


@pytest.mark.parametrize("seed", [1, 2, 52, 228, 409, 728, 744, 893])
def test_shingle_join_of_few_overlapping_excerpts(spark, seed):
    """With most of these seeds, an excerpt without links leads all shingles that two linked ones list."""
    draw = random.Random(seed)
    words = [f"w{draw.randint(0, 9999)}" for _ in range(40)]
    docs = []
    for i in range(6):
        at = draw.randint(0, 20)
        docs.append((i, " ".join(words[at : at + draw.randint(8, 20)])))
    assert found_groups(spark, docs) == groups_by_brute_force(docs)


def test_shingle_join_across_blocks_of_long_lists(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    docs = made_up_documents()
    assert found_groups(spark, docs) == groups_by_brute_force(docs)


def test_shingle_join_moves_the_set_of_copies_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = table(spark, [(i, text) for i in range(40)]).repartition(4).selectExpr("doc_id", "cast(text as binary) as text")
    known = shingle_join.describe_sets(docs).where("counts is null")
    assert shingle_join.whole_sets(docs, known, known.select("set").distinct()).count() == 1


def test_shingle_join_sends_no_pair_for_each_two_texts_with_a_common_passage(spark, monkeypatch):
    """Made-up texts that share most of their words, but too few for a link."""
    passage = " ".join(f"p{i}" for i in range(60))
    docs = [(i, passage + "".join(f" own{i}x{k}" for k in range(12))) for i in range(150)]
    sent, verify = [], shingle_join.verify
    monkeypatch.setattr(shingle_join, "verify", lambda pairs, sets: sent.append(pairs.count()) or verify(pairs, sets))
    assert found_groups(spark, docs) == {i: (68, i) for i in range(150)}
    assert sum(sent) < 4 * len(docs)


def test_shingle_join_sends_no_long_texts_for_a_common_passage(spark):
    """Made-up long texts that share a passage. Only the last two are near copies."""
    passage = " ".join(f"p{i}" for i in range(3000))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(4000)) for i in range(8)]
    rows = list(enumerate([*texts, texts[7] + " end"]))
    assert {i: group for i, (_, group) in found_groups(spark, rows).items()} == {i: min(i, 7) for i in range(9)}

    docs = table(spark, rows).selectExpr("doc_id", "cast(text as binary) as text")
    known = shingle_join.describe_sets(docs).where("counts is null")
    sets = shingle_join.whole_sets(docs, known, known.select("set").distinct())
    names = [r["set"] for r in known.select("set").orderBy("doc_id").collect()]
    pairs = table(spark, list(itertools.combinations(names, 2)), "lead long, member long")
    assert [tuple(r) for r in shingle_join.possible(pairs, sets).collect()] == [tuple(names[7:])]


def test_long_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(8)
    for size, other in [(2100, 2100), (4000, 4200), (4096, 4097), (5000, 9000)]:
        common = draw.integers(0, 1 << 63, size - 500).astype(np.uint64)
        a, b = (np.unique(np.append(common, draw.integers(0, 1 << 63, n - len(common)).astype(np.uint64))) for n in (size, other))
        differ = shingle_join.differing(shingle_join.long_sketch(a), shingle_join.long_sketch(b))
        assert 0 < differ <= len(np.setxor1d(a, b))


def test_t_occurrence_search_equals_counting():
    draw = np.random.default_rng(4)
    query = np.unique(draw.integers(0, 10_000, 80).astype(np.uint64))
    members = [np.unique(np.append(draw.choice(query, draw.integers(40, len(query))), draw.integers(0, 10_000, draw.integers(0, 12)).astype(np.uint64))) for _ in range(200)]
    want = [i for i, m in enumerate(members) if 100 * len(np.intersect1d(m, query)) >= 75 * len(np.union1d(m, query))]
    assert sorted(shingle_join.occur_often(query, members)) == want


def test_licence_scan(spark):
    texts = ["Released under the MIT License. And UNDER the mit-license", "Apache License, Version 2.0", "cc by nc cc by nc", "the mit licence", "licensed under the GNU General Public License, version 3", None, ""]
    got = [(r["n_words"], r["phrase_starts"], r["phrase_labels"], "gpl-3" in r["notice_labels"]) for r in licences.scan_licences(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert got == [(10, [1, 6], ["mit", "mit"], False), (5, [0], ["apache-2"], False), (6, [0, 3], ["cc-by-nc"] * 2, False), (3, [], [], False), (9, [], [], True), (0, [], [], False), (0, [], [], False)]


def test_licence_notices_need_more_than_their_key_phrase(spark):
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
        "Licensed under the Mozilla Public License, version 2.0": ["mpl-2"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 1.1": [],
        "Mozilla Public License 1.1": [],
        "some write cc by sa where others write nothing": [],
        "photo: CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC0 1.0 Universal": ["cc0"],
        "the GNU Lesser General Public License is long": [],
        "you may use it under the terms of the GNU General Public License version 3": ["gpl-3"],
        "cc by sa, then " + "under the " * 50 + "cc by sa 4 0": ["cc-by-sa"],
    }
    found = licences.scan_licences(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r["notice_labels"] for r in found] == list(texts.values())


def test_licence_index_equals_looking_everywhere():
    """Made-up word salads of two phrases and a notice."""
    draw = random.Random(9)
    phrases, notices = [("x", "a b a"), ("y", "b c")], [("z", "c a b a d b", "a b a")]
    index = licences.Index(phrases, notices, {b"a": 3, b"b": 1})
    for _ in range(2000):
        words = [draw.choice("aabbcde").encode() for _ in range(draw.randint(0, 60))]
        at = lambda i, text: 0 <= i and words[i : i + len(text)] == text
        want = sorted((i, label) for label, text in phrases for i in range(len(words)) if at(i, text.encode().split()))
        near = [sum(at(i + k, [w]) for k, w in ((-1, b"c"), (3, b"d"), (4, b"b"))) for i, label in want if label == "x"]
        assert index.scan(words)[:2] == (want, {"z"} if any(n >= 2 for n in near) else set())


def test_fingerprints_depend_on_the_text_alone(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdef ") for _ in range(draw.randint(0, 900))) for _ in range(60)] + [t or "" for t in ODD]
    together = fingerprints.fingerprints(texts)
    assert together == [fingerprints.fingerprints([t])[0] for t in texts]
    text = texts[max(range(60), key=lambda i: len(texts[i]))]
    moved = fingerprints.fingerprints([text, "xyz" + text, texts[1]])
    assert fingerprints.likeness(moved[0], moved[1]) > 0.8 > 0.2 > fingerprints.likeness(moved[0], moved[2])


def test_fingerprints_follow_ascending_ids(spark):
    texts = {i * 3: f"text number {i} " * (i % 7) for i in range(50)}
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(table(spark, list(texts.items())), 4).collect()}
    ids = sorted(texts)
    for a, b in zip(ids, ids[1:] + ids[:1], strict=True):
        cut = len(texts[a]) // 4
        edited = texts[a][: len(texts[a]) - cut] + texts[b][:cut]
        assert rows[a]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def labelled(spark, good, bad, count=150):
    """Made-up texts of two kinds; ids divisible by five are held out."""
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(bad if i % 3 == 0 else good) for _ in range(40)), int(i % 3 != 0)) for i in range(count)]
    docs = table(spark, [r[:2] for r in rows])
    return docs, table(spark, [(i, y) for i, _, y in rows if i % 5] + [(None, 1), (1, None)], "doc_id long, label int"), {i: y for i, _, y in rows if i % 5 == 0}


def test_quality_of_held_out_texts(spark):
    docs, labels, held_out = labelled(spark, ["plain", "words", "of", "prose."], ["BUY!!", "$$$", "NOW!!", "|"])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.union(table(spark, [(-1, None), (-2, "")])), labels).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, y in held_out.items())
    assert 0 <= scores[-1] == scores[-2] <= 1
    assert {r["score"] for r in quality.score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_calibration_never_falls():
    at, share = quality.isotonic(np.arange(5.0), np.ones(5), np.array([0, 1, 0, 1, 1.0]))
    assert share.tolist() == [0, 0.5, 1] and (np.diff(at) > 0).all()


def test_twins_keep_neutral_mentions_of_groups_clean(spark):
    """Made-up sentences in which an insult mostly meets one group: the group's name must not count."""
    draw = random.Random(7)
    filler = ["we", "met", "some", "friendly", "people", "today", "near", "town"]
    rows = []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if toxic and i % 8 else "christians" if i % 3 else "jews"
        rows.append((i, " ".join([*draw.sample(filler, 5), group, *(["scumbags"] if toxic and i % 5 else [])]), toxic))
    docs = table(spark, [r[:2] for r in rows])
    labels = table(spark, [(i, y) for i, _, y in rows], "doc_id long, label int")
    asked = table(spark, [(0, "we met muslims today"), (1, "we met christians today"), (2, "such scumbags"), (3, None)])
    score = toxicity.scorer(docs, labels)
    fair = {r[0]: r[1] for r in asked.select("doc_id", score(asked["text"])).collect()}
    score = toxicity.scorer(docs, labels, [])
    plain = {r[0]: r[1] for r in asked.select("doc_id", score(asked["text"])).collect()}
    assert fair[2] > 0.5 and abs(fair[0] - fair[1]) < 0.5 * abs(plain[0] - plain[1])


def test_languages(spark):
    words = {"en": "the house and then with that", "de": "das haus und dann mit dem", "fr": "la maison et puis avec une", "es": "la casa y luego con los"}
    draw = random.Random(8)
    make = lambda lang: " ".join(draw.choice(words[lang].split()) for _ in range(12))
    examples = table(spark, [(make(lang), lang) for lang in words for _ in range(40)] + [("x", None), (None, "en")], "text string, lang string")
    asked = {i: lang for i, lang in enumerate(list(words) * 5)}
    docs = table(spark, [(i, make(lang)) for i, lang in asked.items()] + [(100, None), (101, "12 ... 34")])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, examples).collect()}
    assert got == asked | {100: "und", 101: "und"}


def test_languages_of_many_copies(spark, monkeypatch):
    """A language whose rows are all copies of a few texts is learned, and each text is sampled once."""
    german = [f"das haus und dann mit dem {word}" for word in ("mann", "kind", "hund", "baum")]
    examples = table(spark, [(t, "de") for t in german for _ in range(3000)] + [(f"the house and then with that {i}", "en") for i in range(50)], "text string, lang string")
    monkeypatch.setattr(language, "Model", lambda shares, langs: langs.tolist())
    assert collections.Counter(language.learn(examples)) == {"de": 4, "en": 50}


@needs_tokenizers
def test_lattice_adds_up_all_segmentations():
    pieces, log_p = lattice.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = lattice.Lattice(pieces, log_p)

    def all_paths(text):
        return 1.0 if not text else sum(math.exp(log_p[pieces[text[:n]]]) * all_paths(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)

    words = ["the", "thing", "banana"]
    assert model.score([w.encode() for w in words]) == pytest.approx([math.log10(all_paths("▁" + w)) for w in words])


@needs_tokenizers
@pytest.mark.parametrize("frequent", [500_000, 3])
def test_likelihoods_count_words_right(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT", frequent)  # with few frequent words, the others are joined
    texts = {i: t for i, t in made_up_documents()}
    docs = table(spark, [(i, t, i % 4 > 0) for i, t in texts.items()], "doc_id long, text string, train boolean")
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i in words if i % 4 for w in words[i])
    n, kinds = sum(counts.values()), len(counts)
    # The same fit in one process: all distinct training words at once.
    known = [w for w in counts if w is not None]
    model = lattice.Lattice(*lattice.read_pieces(tokenizer_file("piece_bpe_32k.model")))
    for _ in range(lattice.ROUNDS):
        seen = model.expected(known) + 0.01
        model = lattice.Lattice(model.pieces, np.log(seen / seen.sum()))
    go_on, stop = (math.log10((k + 1) / (n + 2)) for k in (n - counts[None], counts[None]))
    for r in lattice.score_texts(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in own))
        assert r["score"] == pytest.approx(sum(model.score(own[:-1])) + go_on * (len(own) - 1) + stop, rel=1e-4)
        assert math.isfinite(r["mixed_score"]) and r["mixed_score"] < 0


@needs_tokenizers
def test_odd_and_empty_tables(spark):
    """Every operator gives one row per document for odd texts, and none for an empty table."""
    labels = table(spark, [(0, 1), (4, 0), (5, 1), (7, 0)], "doc_id long, label int")
    model = tokenizer_file("piece_bpe_32k.model")
    operators = [
        lambda d: byte_bpe.encode_documents(d, tokenizer_file("byte_bpe_50k.tiktoken")),
        lambda d: quality.score_quality(d, labels),
        lambda d: toxicity.score_toxicity(d, labels),
        lambda d: lattice.score_texts(d.selectExpr("*", "doc_id % 2 = 0 as train"), model),
        fingerprints.compare_with_edits,
        shingle_join.near_duplicates,
        licences.scan_licences,
    ]
    docs = odd_documents(spark)
    for operator in operators:
        assert operator(docs).count() == len(ODD) + 1
        assert operator(docs.where("false")).count() == 0


def test_pipeline_keeps_unrelated_texts_that_share_an_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    docs = table(spark, [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, d), (None, b + " end"), (None, "alone"), (None, "alone"), (4, None), (5, "")])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, a), (2, b), (3, c), (3, d), (None, "alone"), (4, None), (5, "")])


@needs_tokenizers
def test_memory_stays_bounded_for_unbroken_text(monkeypatch):
    import tiktoken
    import tracemalloc

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoder = byte_bpe.Encoder(ranks, byte_bpe.PATTERN)
    monkeypatch.setattr(byte_bpe, "KEPT_STATES", 5_000)
    letters = random.Random(6).choices("abcdefgh", k=300_000)
    text = "".join(letters)
    tracemalloc.start()
    ids = encoder.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(encoder.transducer.states) <= 5_001 and peak < 60_000_000
    part = "".join(letters[:20_000])  # the other library takes quadratic time
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(part)
    assert encoder.encode(part) == struct.pack(f"<{len(exact)}I", *exact)
    assert ids[: 4 * 3000] == encoder.encode(part)[: 4 * 3000]
    assert byte_bpe.decode(ids, encoder.transducer.token) == text


@needs_tokenizers
def test_packing_gives_the_librarys_ids_for_marks_after_any_letter(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    words = packing.WordIds(tokenizer)
    random.seed(7)
    for text in ["BİLGİ.", *("".join(random.choices("abİIıß.,!?;: AÉσΣ̇'1", k=12)) for _ in range(3000))]:
        assert words.encode(text) == packing.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids), text


@needs_tokenizers
def test_packing_encodes_latin_words_and_their_marks_by_the_vocabulary_alone():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    exact = lambda text: packing.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
    draw = random.Random(8)
    words = packing.WordIds(tokenizer)
    for _ in range(5000):
        text = "".join(draw.choices("abSsÉñÿßĲŉǅº²İ$&'.-|<_ 1e\u0301", k=9))
        assert words.encode(text) == exact(text), text
    words = packing.WordIds(tokenizer)
    words.encode("$$$ ,")
    words.tokenizer = None
    assert words.encode("Été$$$ déjà, plain$$$") == exact("Été$$$ déjà, plain$$$")


def test_fingerprints_are_made_from_small_batches_in_one_pass(spark):
    """Made-up long texts."""
    import pyarrow as pa

    rows = [(i, "long text " * 20_000, 0, 0) for i in range(20)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["doc_id", "text", "part", "copy"])
    sizes = [sum(map(len, b.column(1).to_pylist())) for b in fingerprints.with_next([batch])]
    assert sum(sizes) == 19 * 200_000 and max(sizes) <= 1_200_000
    plan = fingerprints.compare_with_edits(table(spark, [(1, "a"), (2, "b")]), 2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
