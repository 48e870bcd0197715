"""Quality scores from document statistics.

Each text is described by a few statistics of its words and lines. Random Fourier features of these
approximate a Gaussian kernel; every partition of labelled rows adds up its part of the normal
equations, which give ridge weights; isotonic regression turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import WordTable, stored

#: Random features, their seed, the kernel's width in standard deviations and the ridge penalty per row.
FEATURES, SEED, WIDTH, PENALTY = 192, 7, 3.0, 1e-4
#: Steps into which raw scores are sorted for calibration.
STEPS = 1000
STATISTICS = 18


def describe_words(words: list[bytes]) -> np.ndarray:
    """Per word: characters, letters, capitals, digits, ASCII marks; whether it is all capitals, ends in
    two marks, has no letter, is long, or ends a sentence."""
    out = np.zeros((len(words), 10), np.float32)
    for row, word in zip(out, words, strict=True):
        text = word.decode("utf-8", "replace")
        plain = text.isascii() and text.isalpha()
        letters = len(text) if plain else sum(map(str.isalpha, text))
        marks = 0 if plain else sum(not c.isalnum() and c.isascii() for c in text)
        upper = 0 if text.islower() else sum(map(str.isupper, text))
        row[:] = (len(text), letters, upper, len(text) - letters - marks, marks, upper > 1 and upper == letters, marks > 1 and not text[-2:].isalnum(), letters == 0, len(text) > 15, text[-1] in ".!?")
    return out


def statistics_of(text: bytes, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The statistics of one text whose words have these ``rows`` in the table."""
    out = np.zeros(STATISTICS)
    n = len(rows)
    if not n:
        return out
    out[:10] = table[rows].mean(axis=0)
    out[1:5] /= max(out[0], 1)
    same = np.unique(rows).size
    lines = text.split(b"\n")
    out[10] = np.log1p(n)
    out[11] = np.log(same + 1) / np.log(n + 1.5)
    out[12] = np.count_nonzero(rows[1:] == rows[:-1]) / n
    out[13] = np.count_nonzero(rows[2:] == rows[:-2]) / n
    out[14] = len(set(lines)) / len(lines)
    out[15] = np.log1p(len(text) / len(lines))
    out[16] = same / n
    out[17] = np.bincount(np.unique(rows, return_inverse=True)[1]).max() / n if n < 5000 else np.bincount(rows).max() / n
    return out


def text_statistics(docs: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to its statistics; a NULL text counts as empty, with zeros throughout."""
    shared = docs.sparkSession.sparkContext.broadcast({})

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        words = shared.value.get("words") or shared.value.setdefault("words", WordTable(describe_words))
        out = []
        for at in range(0, len(texts), 500):
            part = [t or b"" for t in texts.iloc[at : at + 500]]
            found, table = words.look_up([t.split() for t in part])
            out += [statistics_of(t, rows, table) for t, rows in zip(part, found, strict=True)]
        return pd.Series(out, dtype=object)

    return lambda text: describe(text.cast("binary"))


class Kernel:
    """Random Fourier features of standardised statistics, with a constant in front."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.turn = draw.normal(size=(len(mean), FEATURES)) / WIDTH
        self.shift = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.deviation, -6, 6)
        return np.hstack([np.ones((len(z), 1)), np.sqrt(2 / FEATURES) * np.cos(z @ self.turn + self.shift)])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_ridge(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Ridge weights for ``rows`` (stats, label). Each partition sends its sums, a row for each feature."""

    def run(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = kernel(matrix(batch.column(0)))
            total += z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.FixedSizeListArray.from_arrays(total.ravel(), FEATURES + 2).cast(pa.list_(pa.float64()))], names=["feature", "sums"])

    parts = rows.select("stats", F.col("label").cast("double")).mapInArrow(run, "feature long, sums array<double>")
    summed = parts.groupBy("feature").agg(*(F.sum(F.col("sums")[i]).alias(str(i)) for i in range(FEATURES + 2)))
    equations = np.array([r[1:] for r in sorted(summed.collect())], float)
    left, right = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(left + (PENALTY * left[0, 0] + 1e-9) * np.eye(len(left)), right)


def isotonic(score: np.ndarray, count: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and non-decreasing shares of positives: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for s, n, p in zip(score, count, positive, strict=True):
        pools.append([s * n, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:], strict=True)]]
    weight, n, p = np.array(pools).T
    return weight / n, p / n


def learn(stats: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Fit to the rows of ``stats`` (doc_id, stats) that ``labels`` (doc_id, label 0/1) marks, and return
    a function from statistics to calibrated probabilities. NULL labels are ignored; without any label,
    every score is 0.5."""
    known = labels.where("label is not null").select(F.col("doc_id").cast("long"), "label")
    rows = stored(stats.join(known, "doc_id").select("stats", "label"), "quality-labelled")
    sums = rows.agg(F.count("*"), *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    if not sums[0]:
        return lambda _: F.lit(0.5)
    kernel = Kernel(np.array(sums[1 : STATISTICS + 1], float), np.array(sums[STATISTICS + 1 :], float))
    weights = fit_ridge(rows, kernel)

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(kernel(np.stack(stats.to_numpy())) @ weights if len(stats) else [], dtype=float)

    step = F.round(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), raw("stats"))) * STEPS)
    counts = rows.groupBy(step.alias("step")).agg(F.count("*"), F.sum(F.col("label").cast("double")))
    at, share = isotonic(*np.array(sorted(counts.collect()), float).T)  # at most 2 * STEPS + 1 rows

    @F.pandas_udf("double")
    def calibrated(stats: pd.Series) -> pd.Series:
        return pd.Series(np.interp(kernel(np.stack(stats.to_numpy())) @ weights * STEPS, at, share) if len(stats) else [], dtype=float)

    return calibrated


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score``, the probability that a text is good, for every row of ``docs``. The score
    depends on the text alone. See ``learn``."""
    stats = stored(docs.select(F.col("doc_id").cast("long"), text_statistics(docs)(F.col("text")).alias("stats")), "quality-statistics")
    return stats.select("doc_id", learn(stats, labels)(F.col("stats")).alias("score"))


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to quality scores, for filters that keep whole rows."""
    describe = text_statistics(docs)
    score = learn(docs.select(F.col("doc_id").cast("long"), describe(F.col("text")).alias("stats")), labels)
    return lambda text: score(describe(text))
