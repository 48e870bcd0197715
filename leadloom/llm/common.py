"""Helpers shared by the text operators."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.session import scratch_path

#: Keys with a larger share of the rows than this are joined by broadcast; 1 / HOT of them exist at most.
HOT = 1e-4
#: Words a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str | Column, folds: int) -> Column:
    """The remainder of crc32(id as text): a split that any engine can repeat. NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds, F.lit(0))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back, so that it is computed once and
    a lost executor costs nothing."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hot_keys(counts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Keys whose ``count`` is a large share of ``total`` rows, so that there are few of them."""
    return stored(counts.where(F.col(count) > max(1000, HOT * total)).select(key), "hot-keys")


def meet(rows: DataFrame, groups: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the one row of ``groups`` that has their ``key``. Keys listed in ``hot`` are broadcast,
    so that their rows stay spread over all tasks."""
    few = F.broadcast(groups.join(F.broadcast(hot), key))
    others = rows.join(F.broadcast(hot), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(groups, key))


class Rows(dict):
    """Numbers words in order of appearance; ``new`` lists those not yet described by a table."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, word):
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class WordTable:
    """Numbers for each word, computed once per worker: ``describe(words)`` gives a row per word."""

    def __init__(self, describe):
        self.describe, self.rows, self.values = describe, Rows(), None

    def look_up(self, texts: list[list]) -> tuple[list[np.ndarray], np.ndarray]:
        """Row numbers of each text's words, and the table they point into."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.values = Rows(), None
        found = [self.rows.of(words) for words in texts]
        if self.rows.new or self.values is None:
            fresh = self.describe(self.rows.new)
            self.rows.new = []
            used = 0 if self.values is None else self.used
            if self.values is None or used + len(fresh) > len(self.values):
                grown = np.zeros((max(1024, 2 * (used + len(fresh))), *fresh.shape[1:]), fresh.dtype)
                if used:
                    grown[:used] = self.values[:used]
                self.values = grown
            self.values[used : used + len(fresh)] = fresh
            self.used = used + len(fresh)
        return found, self.values


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
