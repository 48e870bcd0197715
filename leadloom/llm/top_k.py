"""Exact top-k search by inner product, reading sorted lists only in order.

Every dimension of a block of vectors is a list sorted by value. A query reads all lists in step, each
from the end that suits the sign of its own component. For every vector it keeps a lower bound (what
was read, and for the unread lists the worst value they hold) and an upper bound (for the unread lists
the value last read). Once few enough vectors can still reach the k-th best lower bound, reading stops
and the scores of those few are resolved exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.common import stored

#: Vectors in a block of candidates, and in a block of queries.
CANDIDATES, QUERIES = 4096, 1024
#: Bytes of queries that a task holds while candidates pass by, and the most parts that candidates are dealt into.
HELD, PARTS = 32 << 20, 64
BLOCK = "block long, width long, ids binary, vectors binary"
FOUND = "query_row long, query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """id and floor(scale * x) of every component x, computed in double precision. Vectors that are
    NULL or hold a NULL or non-finite component, and rows without an id, are left out."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(usable)
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of each query.

    Both inputs have an ``id`` and an integer ``vector``; sums must stay below 2^53. Ties go to the
    smaller id. A query meets every candidate row but those with its own id, and only vectors of its own
    length. Repeated candidate rows count one by one; a repeated query row gets an answer of its own.
    An empty input gives no rows.
    """
    asked, offered = blocks(queries, QUERIES, "query"), blocks(candidates, CANDIDATES, "candidate")
    size, n_asked = asked.agg(F.coalesce(F.sum(F.length("vectors")), F.lit(0)), F.count("*")).first()
    n_offered = offered.count()
    if not n_asked or not n_offered:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Each group of queries meets each part of the candidates in a task of its own. There the queries come
    # first and are held, and the candidates are read block by block.
    groups, parts = math.ceil(size / HELD), min(n_offered, PARTS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(F.lit(0).alias("side"), (F.col("block") % groups).cast("int").alias("group"), every(parts).alias("part"), "*")
    right = offered.select(F.lit(1).alias("side"), every(groups).alias("group"), (F.col("block") % parts).cast("int").alias("part"), "*")
    met = left.union(right).repartitionById(groups * parts, (F.col("group") * parts + F.col("part"))).sortWithinPartitions("side")

    def run(batches):
        held = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = unpacked(row["vectors"], len(ids), row["width"])
            if row["side"] == 0:
                held.append(Best(row["block"], ids, row["vectors"], row["width"], k))
                continue
            lists = sorted_lists(vectors)
            for best in held:
                if best.width == row["width"]:
                    best.meet(vectors, ids, lists)
        for best in held:
            query, vec_ids, scores = best.found
            yield pa.record_batch([pa.array(x) for x in ((best.block << 32) + query, best.ids[query], vec_ids, scores)], names=["query_row", "query_id", "vec_id", "score"])

    found = met.select("side", "block", "width", "ids", "vectors").mapInArrow(run, FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def blocks(vectors: DataFrame, size: int, label: str) -> DataFrame:
    """Up to ``size`` vectors of one length a row, with the number of the block."""
    tasks = min(max(1, math.ceil(vectors.count() / size)), 512)

    def run(batches):
        by_width: dict[int, tuple[list, list]] = {}
        number = TaskContext.get().partitionId()

        def block(width, ids, rows):
            return pa.record_batch([[number], [width], [np.array(ids, np.int64).tobytes()], [packed(np.concatenate(rows))]], names=["block", "width", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, rows = by_width.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                rows.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == size:
                    yield block(len(vector), *by_width.pop(len(vector)))
                    number += tasks
        for width, (ids, rows) in by_width.items():
            yield block(width, ids, rows)
            number += tasks

    return stored(vectors.select("id", "vector").repartition(tasks).mapInArrow(run, BLOCK), f"{label}-blocks")


def packed(numbers: np.ndarray) -> bytes:
    """Integers in as few bytes each as the largest needs."""
    numbers = numbers.astype(np.int64)
    least, most = numbers.min(initial=0), numbers.max(initial=0)
    kind = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max)
    return numbers.astype(kind).tobytes()


def unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    size = len(data) // (rows * width) if width else 8
    return np.frombuffer(data, f"i{size}").astype(np.int64).reshape(rows, width)


class Best:
    """A block of queries and the best vectors found for each of them so far."""

    def __init__(self, block: int, ids: np.ndarray, vectors: bytes, width: int, k: int):
        self.block, self.ids, self.vectors, self.width, self.k = block, ids, vectors, width, k
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))  # query, id and score, the best of a query first

    def meet(self, vectors: np.ndarray, ids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> None:
        query, known, scores = self.found
        least = np.full(len(self.ids), -np.inf)
        full = np.flatnonzero(np.bincount(query, minlength=len(self.ids)) == self.k)
        least[full] = scores[np.searchsorted(query, full, "right") - 1]
        new, vector, new_scores = search(unpacked(self.vectors, len(self.ids), self.width), self.ids, vectors, ids, self.k, lists, least)
        found = np.append(query, new), np.append(known, ids[vector]), np.append(scores, new_scores)
        kept = first_k(*found, self.k)
        self.found = tuple(x[kept] for x in found)


def first_k(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k entries of each query with the highest scores are, ties to the smaller id; the best first."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each dimension's values in order, and every vector's place in that order."""
    order = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(vectors))[:, None], axis=0)
    return np.take_along_axis(vectors, order, axis=0), place


def search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, lists: tuple[np.ndarray, np.ndarray], enough: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the k best vectors of one block for each query of another, but for those that
    score below ``enough``, a number per query."""
    (lists, place), total = lists, len(vectors)
    known, waiting, depth, out = vectors.astype(np.float64), np.arange(len(queries)), max(1, total // 8), []
    while len(waiting) and total:
        depth = min(total, 2 * depth)
        top, bottom = place >= total - depth, place < depth  # what has been read, from either end
        asked = queries[waiting].astype(np.float64)
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        bound = lambda high, low, up=up, down=down, top=top, bottom=bottom: up @ np.where(top, known, high).T + down @ np.where(bottom, known, low).T
        lower, upper = bound(lists[0], lists[-1]), bound(lists[total - depth], lists[depth - 1])
        own = query_ids[waiting][:, None] == ids
        lower[own] = upper[own] = -np.inf
        least = np.partition(lower, total - k, axis=1)[:, total - k] if total > k else np.full(len(waiting), -np.inf)
        least = np.maximum(least, enough[waiting])
        open_ = (upper >= least[:, None]) & ~own
        done = (open_.sum(axis=1) <= max(4 * k, total // 16)) | (depth == total)
        row, vector = np.nonzero(open_[done])
        query = waiting[done][row]
        scores = np.einsum("ij,ij->i", queries[query], vectors[vector])
        best = first_k(query, ids[vector], scores, k)
        out.append((query[best], vector[best], scores[best]))
        waiting = waiting[~done]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*out, strict=True) if out else [()] * 3))
