"""Licence scan with a positional index of the templates' words.

Every word of the templates is indexed with its positions. The rarest words of a template's mandatory
phrase are looked up in a file, and each occurrence implies where the template would begin; beginnings
that all of the phrase's words imply are kept. A notice counts there if enough of its other words stand
at their places, too.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Notices: label, text, and the phrase that must be present word for word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("mpl-2", "licensed under the mozilla public license version 2 0", "mozilla public license version 2"),
    ("mpl-2", "licensed under the mozilla public license 2 0", "mozilla public license 2"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0", "licensed under cc0 1 0 universal", "cc0 1 0 universal"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0 universal"),
]

#: The share of a notice's words outside its mandatory phrase that must stand at their places.
ENOUGH = 0.5

#: ASCII letters in lower case and digits stay, as does all that isn't ASCII; the rest separates words.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "doc_id long, n_words long, phrase_starts array<int>, phrase_labels array<string>, notice_labels array<string>, score double"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Index:
    """Templates by word. ``share`` maps each of their words to the number of files that have it."""

    def __init__(self, phrases: list, notices: list, share: dict[bytes, int]):
        self.templates = []  # label, words, where the mandatory phrase begins and ends, whether it names the licence by itself
        for number, (label, text, key) in enumerate([*((label, text, text) for label, text in phrases), *notices]):
            words, key_words = text.encode().split(), key.encode().split()
            lead = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
            self.templates.append((label, words, lead, lead + len(key_words), number < len(phrases)))
        self.postings = defaultdict(list)  # word: (template, place)
        for number, (_, words, *_) in enumerate(self.templates):
            for place, word in enumerate(words):
                self.postings[word].append((number, place))
        self.rank = {w: i for i, w in enumerate(sorted(self.postings, key=lambda w: (share.get(w, 0), -len(w), w)))}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], set[str], float]:
        """Places and labels of phrases, labels of notices, and the best share of a template found."""
        phrases, notices, best = [], set(), 0.0
        present = defaultdict(list)  # template: places of those of its words that the file has, rarest first
        for word in sorted(self.postings.keys() & set(words), key=self.rank.__getitem__):
            for number, place in self.postings[word]:
                present[number].append(place)
        positions = {}
        for number, places in present.items():
            label, text, first, end, exact = self.templates[number]
            key = [p for p in places if first <= p < end]
            if len(key) < end - first:
                continue
            starts = None
            for place in key:
                if starts is None or len(starts) > 8:
                    if text[place] not in positions:
                        positions[text[place]] = positions_of(text[place], words)
                    implied = {at - place for at in positions[text[place]]}
                    starts = implied if starts is None else starts & implied
                else:  # few are left, so looking at their places is shorter than listing the word's
                    starts = {s for s in starts if 0 <= s + place < len(words) and words[s + place] == text[place]}
            for start in starts:
                if exact:
                    phrases.append((start, label))
                    best = 1.0
                    continue
                agree = sum(0 <= start + p < len(words) and words[start + p] == text[p] for p in places)
                best = max(best, agree / len(text))
                if agree - len(key) >= ENOUGH * (len(text) - len(key)):
                    notices.add(label)
        return sorted(phrases), notices, best


def positions_of(word: bytes, words: list[bytes]) -> list[int]:
    found, at = [], -1
    for _ in range(words.count(word)):
        found.append(at := words.index(word, at + 1))
    return found


def word_shares(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts each word of a small vocabulary stands."""

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(word): n for word, n in found.groupBy("word").agg(F.sum("n")).collect()}


def scan_licences(docs: DataFrame, phrases: list = PHRASES, notices: list = NOTICES) -> DataFrame:
    """Licences named in every whole text of ``docs`` (doc_id, text).

    ``phrase_starts`` and ``phrase_labels`` list all places where a phrase's words stand consecutively,
    by position; ``notice_labels`` are the labels of notices of which enough stands around their mandatory
    phrase; ``score`` is the largest share of a template found around one. NULL and empty texts have no words and score 0.
    """
    vocabulary = {w for _, text, *_ in [*phrases, *notices] for w in text.encode().split()}
    index = Index(phrases, notices, word_shares(docs, vocabulary))

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                places, found, score = index.scan(words)
                rows.append((len(words), [p for p, _ in places], [x for _, x in places], sorted(found), score))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names=[f.split()[0] for f in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, FOUND)
