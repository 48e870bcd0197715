"""Language identification in two steps: the language family, then the language within it.

Texts are described by the letter sequences of their words. A linear classifier for each family picks
the family; within it, a linear support vector machine for each pair of languages votes.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import WordTable

#: Language families by code; a language that isn't listed forms a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk"],
}
#: Different texts to learn from for each language, about (chosen by hash), and letter-sequence buckets.
SAMPLE, BUCKETS = 1000, 4096
#: Words whose letters are looked at together.
AT_ONCE = 20_000
UNKNOWN = "und"


def letter_sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all sequences of one to four letters, with a mark for a word's ends, and where each word
    starts. There is a row per length and a column per letter or mark; BUCKETS stands for no sequence."""
    text = b"\n".join([b"", *words, b""]).decode("utf-8", "replace").lower()
    symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    present = np.flatnonzero(np.bincount(symbols))
    kept = np.zeros(present[-1] + 1, bool)
    kept[present] = [c == 10 or chr(c).isalpha() for c in present.tolist()]
    symbols = symbols[kept[symbols]]
    mark = symbols == 10
    last = len(symbols) - 1
    out = np.full((4, last), BUCKETS, np.int32)
    # A sequence may begin or end with a mark, but has none inside and isn't made of marks alone.
    usable = [~mark[:last], ~(mark[:-1] & mark[1:]), ~mark[1:-1], ~(mark[1:-2] | mark[2:-1])]
    names = np.zeros(len(symbols), np.uint32)
    for n, use in enumerate(usable):
        names = (names[: len(symbols) - n] + symbols[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        names ^= names >> np.uint32(15)
        found = names[: len(use)] % np.uint32(BUCKETS)
        out[n, : len(use)][use] = found[use]
    return out, np.flatnonzero(mark[:last])


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights (constant last) of a linear support vector machine with squared hinge loss and equal
    weight for both classes, by accelerated gradient descent. ``y`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(10):  # the largest curvature sets the step
        v = x.T @ (share * (x @ v))
        curvature = np.linalg.norm(v)
        v /= curvature
    step = 1 / (2 * curvature + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * (x.T @ (share * y * slack)))
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


class Model:
    """Linear functions over letter sequences: one for each family, one for each pair within it."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        self.langs = sorted(set(langs))
        families = np.array([family_of(x) for x in langs])
        self.families = {f: [x for x in self.langs if family_of(x) == f] for f in sorted(set(families))}
        self.pairs = [pair for within in self.families.values() for pair in itertools.combinations(within, 2)]
        weights = [svm(x, np.where(families == f, 1, -1).astype(x.dtype)) for f in self.families] if len(self.families) > 1 else [np.ones(x.shape[1] + 1)]
        for a, b in self.pairs:
            both = (langs == a) | (langs == b)
            weights.append(svm(x[both], np.where(langs[both] == a, 1, -1).astype(x.dtype)))
        weights = np.array(weights, np.float32).T
        self.weights, self.constants = weights[:-1], weights[-1]

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Each word's sums for all functions; the last column counts its letter sequences."""
        # The row after the last bucket is for no sequence.
        table = np.zeros((BUCKETS + 1, len(self.constants) + 1), np.float32)
        table[:-1, :-1], table[:-1, -1] = self.weights, 1
        out = np.zeros((len(words), table.shape[1]), np.float32)
        for at in range(0, len(words), AT_ONCE):
            found, starts = letter_sequences(words[at : at + AT_ONCE])
            out[at : at + AT_ONCE] = np.add.reduceat(sum(table[row] for row in found), starts, axis=0)
        return out

    def predict(self, sums: np.ndarray) -> tuple[str, float]:
        margins = SCALE * sums[:-1] / max(sums[-1], 1) + self.constants
        sure = 1 / (1 + np.exp(-4 * np.clip(margins.astype(float), -20, 20)))
        family, within = max(zip(range(len(self.families)), self.families.values(), strict=True), key=lambda f: margins[f[0]])
        votes = dict.fromkeys(within, 0.0)
        for (a, b), p in zip(self.pairs, sure[len(self.families) :], strict=True):
            if a in votes:
                votes[a] += (p > 0.5) + p
                votes[b] += (p <= 0.5) + 1 - p
        best = max(within, key=votes.__getitem__)
        share = votes[best] / (2 * (len(within) - 1)) if len(within) > 1 else 1.0
        return best, float(sure[family] * share)


#: Shares of letter sequences are small numbers; scaled so that the penalty suits them.
SCALE = 50.0


def learn(texts: DataFrame) -> Model | None:
    """Fit on about SAMPLE different texts of each language of ``texts`` (text, lang), or on all if there
    are fewer. Copies of a text count once."""
    known = texts.where("lang is not null and text is not null").select(F.col("text").cast("binary").alias("text"), "lang").withColumn("hash", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in known.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    # Hash thresholds that let about SAMPLE texts of each language through, before any text moves.
    room = 1 << 20
    chosen = F.coalesce(*(F.when(F.col("lang") == lang, F.pmod("hash", F.lit(room)) < math.ceil(room * min(1.0, SAMPLE / n))) for lang, n in counts.items()))

    def run(batches):
        for batch in batches:
            rows = np.zeros((len(batch), BUCKETS), np.float32)
            for row, text in zip(rows, batch.column(0), strict=True):
                words = text.as_py().split()
                for at in range(0, len(words), AT_ONCE):
                    row += np.bincount(letter_sequences(words[at : at + AT_ONCE])[0].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                row *= SCALE / max(1, row.sum())
            yield pa.record_batch([batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary())], names=["lang", "shares"])

    rows = known.where(chosen).dropDuplicates(["lang", "hash"]).select("text", "lang").mapInArrow(run, "lang string, shares binary").orderBy("lang", F.xxhash64("shares")).collect()
    return Model(np.frombuffer(b"".join(r["shares"] for r in rows), np.float32).reshape(-1, BUCKETS), np.array([r["lang"] for r in rows]))


def identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every whole text of ``docs``.

    Learns from ``examples`` (text, lang; NULLs are ignored). The prediction is ``und`` with score 0 for
    texts that are NULL or have no letter, and for all texts if there is no example.
    """
    model = learn(examples)
    shared = docs.sparkSession.sparkContext.broadcast({"langs": getattr(model, "langs", None)})

    def run(batches):
        state = shared.value
        if model is not None:
            words = state.get("words") or state.setdefault("words", WordTable(model.describe))
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            for at in range(0, len(texts), 500):
                out = []
                if model is not None:
                    found, table = words.look_up([t.split() for t in texts[at : at + 500]])
                    for rows in found:
                        sums = table[rows].sum(axis=0, dtype=np.float64) if len(rows) else np.zeros(1)
                        out.append(model.predict(sums) if sums[-1] else (UNKNOWN, 0.0))
                else:
                    out = [(UNKNOWN, 0.0)] * len(texts[at : at + 500])
                langs, scores = zip(*out, strict=True)
                yield pa.record_batch([batch.column(0).slice(at, 500), pa.array(langs), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, lang_pred string, score double")
