"""Toxicity scores that don't depend on who is spoken about.

A logistic model over words and word beginnings. Each labelled text that names a group of people gets a
twin in which the group is exchanged for another; the fit penalises every change of the score between
the twins, so that neutral mentions of a group don't raise it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import WordTable, stored

#: Terms for groups of people. Within a line, a term is exchanged for the next one.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"],
    ["disabled", "deaf", "blind"],
    ["old", "young"],
]
#: Labelled texts to learn from, for each label (those with the smallest hashes); features to choose from.
SAMPLE, VOCABULARY = 15_000, 20_000
#: Weight of the penalty on score changes between twins, and of the penalty on the size of weights.
TWINS, SPARSE = 1.0, 2e-4
#: Texts in which a feature must stand to be learned from.
LEAST = 3
BEGINNINGS = (4, 5)


def letters_of(word: bytes) -> str:
    text = word.decode("utf-8", "replace").lower()
    return text if text.isalpha() else "".join(c for c in text if c.isalpha())


def features_of(word: str) -> list[str]:
    """The word, and its first letters, which inflected and compounded forms share."""
    return [word, *(word[:n] + "~" for n in BEGINNINGS if len(word) > n)] if word else []


def swapped(words: list[str], terms: list[list[str]]) -> list[str]:
    after = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1], strict=True)}
    return [after.get(w, w) for w in words]


def fit(texts: list[list[int]], labels: np.ndarray, twins: list[tuple[int, list[int]]], size: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Sparse logistic weights and constant. ``texts`` lists each text's features, ``twins`` the texts
    that have a twin, with the twin's features. Accelerated proximal gradient descent."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = np.array([f for t in texts for f in t], np.int64)
    # A pair's difference in features: what the text has, less what its twin has.
    pair = np.array([i for i, (t, twin) in enumerate(twins) for _ in range(len(texts[t]) + len(twin))], np.int64)
    pair_col = np.array([f for t, twin in twins for f in [*texts[t], *twin]], np.int64)
    sign = np.array([s for t, twin in twins for s in [1.0] * len(texts[t]) + [-1.0] * len(twin)])
    share = np.where(labels > 0, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))

    def gradient(w, b):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[col], len(texts)) + b, -30, 30)))
        error = share * (p - labels)
        g = np.bincount(col, error[row], size)
        if len(twins):
            change = np.bincount(pair, sign * w[pair_col], len(twins))
            g = g + 2 * TWINS / len(twins) * np.bincount(pair_col, sign * change[pair], size)
        return g, error.sum()

    # The mean squared norm of a text bounds the curvature.
    most = 1 + np.bincount(row, minlength=len(texts)).max(initial=1)
    step = 1 / (0.25 * most + (4 * TWINS * np.bincount(pair).max() if len(twins) else 0))
    w = ahead = np.zeros(size)
    b = ahead_b = 0.0
    t = 1.0
    for _ in range(rounds):
        g, gb = gradient(ahead, ahead_b)
        new = ahead - step * g
        new = np.sign(new) * np.maximum(np.abs(new) - step * SPARSE, 0)
        new_b = ahead_b - step * gb
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = new + (t - 1) / after * (new - w), new_b + (t - 1) / after * (new_b - b)
        w, b, t = new, new_b, after
    return w, b


def learn(docs: DataFrame, labels: DataFrame, terms: list[list[str]]) -> tuple[dict[str, float], float]:
    """Weights of features, and the constant."""
    known = labels.where("label is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("label").cast("int"))
    order = (F.xxhash64("id"), "id", "label")
    chosen = known.where("label = 1").orderBy(*order).limit(SAMPLE).union(known.where("label = 0").orderBy(*order).limit(SAMPLE))
    # At most 2 * SAMPLE small rows, so they can be sent to every task.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary")).join(F.broadcast(chosen), "id")

    def to_words(batches):
        for batch in batches:
            words = [sorted({w for w in map(letters_of, (t.as_py() or b"").split()) if w}) for t in batch.column(0)]
            yield pa.record_batch([batch.column(1), pa.array(words, pa.list_(pa.string()))], names=["label", "words"])

    rows = stored(texts.select("text", "label").mapInArrow(to_words, "label int, words array<string>"), "toxicity-sample")

    def to_features(batches):
        for batch in batches:
            found = [sorted({f for w in words for f in features_of(w)}) for words in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["label", "features"])

    counts = rows.mapInArrow(to_features, "label int, features array<string>").select("label", F.explode("features").alias("feature"))
    counts = counts.groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}, 4.0 if sizes.get(1) else -4.0
    named = [t for line in terms for t in line]
    ratio = F.col("toxic") / sizes[1] / ((F.col("clean") + 0.5) / sizes[0])
    telling = counts.where((F.col("toxic") >= LEAST) & (ratio > 3) | F.col("feature").isin(named)).orderBy(F.desc("toxic"), "feature").limit(VOCABULARY)
    number = {r["feature"]: i for i, r in enumerate(telling.select("feature").collect())}

    def to_numbers(batches):
        pick = lambda words: sorted({number[f] for w in words for f in features_of(w) if f in number})
        for batch in batches:
            plain, twin = [], []
            for words in batch.column(1).to_pylist():
                other = swapped(words, terms)
                plain.append(pick(words))
                twin.append(pick(other) if other != words else None)
            yield pa.record_batch([batch.column(0), pa.array(plain, pa.list_(pa.int32())), pa.array(twin, pa.list_(pa.int32()))], names=["label", "plain", "twin"])

    sample = rows.mapInArrow(to_numbers, "label int, plain array<int>, twin array<int>").collect()
    sample.sort(key=lambda r: (r["label"], r["plain"], r["twin"] or []))
    twins = [(i, r["twin"]) for i, r in enumerate(sample) if r["twin"] is not None]
    weights, constant = fit([r["plain"] for r in sample], np.array([r["label"] for r in sample], float), twins, len(number))
    return {f: float(weights[i]) for f, i in number.items() if weights[i]}, float(constant)


def scorer(docs: DataFrame, labels: DataFrame, terms: list[list[str]] = IDENTITY_TERMS) -> Callable[[Column], Column]:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0/1) marks, and
    return a function from a text column to scores from 0 to 1. NULL labels are ignored; NULL and empty
    texts have no words and get the score of none."""
    weights, constant = learn(docs, labels, terms)
    names = list(weights)
    number, values = {f: i for i, f in enumerate(names)}, np.array([*weights.values(), 0.0])

    def describe(words: list[bytes]) -> np.ndarray:
        out = np.full((len(words), 1 + len(BEGINNINGS)), len(names), np.int32)
        for row, word in zip(out, words, strict=True):
            for i, feature in enumerate(features_of(letters_of(word))):
                row[i] = number.get(feature, len(names))
        return out

    shared = docs.sparkSession.sparkContext.broadcast({})

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        words = shared.value.get("words") or shared.value.setdefault("words", WordTable(describe))
        sums = []
        for at in range(0, len(texts), 500):
            found, table = words.look_up([(t or b"").split() for t in texts.iloc[at : at + 500]])
            telling = (table < len(names)).any(axis=1)
            sums += [values[np.unique(table[rows[telling[rows]]])].sum() for rows in found]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + constant, -30, 30))))

    return lambda text: score(text.cast("binary"))


def score_toxicity(docs: DataFrame, labels: DataFrame, terms: list[list[str]] = IDENTITY_TERMS) -> DataFrame:
    """doc_id and ``score`` of every whole text of ``docs``; see ``scorer``."""
    return docs.select(F.col("doc_id").cast("long"), scorer(docs, labels, terms)(F.col("text")).alias("score"))
