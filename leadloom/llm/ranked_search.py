"""Ranked lexical search: the best documents for each query, exactly.

Documents are searched in blocks. For every query term a block has a posting list with the term's impact on
each document's score and a sparse table for range maxima. A query starts with all documents of the block as
one interval, whose bound is the sum of its terms' maxima there. The interval with the highest bound is split
at the document where its strongest term peaks; that document is scored, and both sides get bounds of their
own. Intervals that can't reach the query's best scores so far are dropped unread.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.common import stored

#: Query text read at once. More queries are searched in several passes over the documents.
QUERY_BYTES = 4_000_000
#: Postings of a block; bounds a task's memory.
BLOCK_POSTINGS = 1_000_000
#: Intervals of at most this many documents are scored whole.
LEAF = 128
#: Intervals taken from each query's queue at once.
TAKEN = 8
#: Every byte that ends a term becomes a space, and A-Z become small. Bytes above 7F are parts of letters.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(FOLDED).split()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class Block:
    """Posting lists of some documents: ``impacts`` in the order of term and document."""

    def __init__(self, size: int, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        keys = terms * size + docs
        order = np.argsort(keys)
        self.size, self.keys, self.docs, self.impacts = size, keys[order], docs[order], impacts[order]
        # Level j holds the place of the largest impact among 2**j postings from each place on.
        self.levels = [np.arange(len(keys), dtype=np.int32)]
        longest = int(np.bincount(terms).max(initial=0))
        for j in range(1, max(longest, 1).bit_length()):
            below, half = self.levels[-1], 1 << (j - 1)
            self.levels.append(self.larger(below[:-half], below[half:]))

    def larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def postings(self, terms: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of each term's postings among documents lo to hi - 1."""
        wanted = np.concatenate([terms * self.size + lo, terms * self.size + hi])
        order = np.argsort(wanted)  # neighbours are found near each other, which is several times as fast
        places = np.empty(len(wanted), np.int64)
        places[order] = np.searchsorted(self.keys, wanted[order])
        first, end = np.split(places, 2)
        return first, end - first

    def peaks(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The place of the largest impact in each non-empty range of postings."""
        out = np.zeros(len(first), np.int32)
        level = np.frexp(count)[1] - 1
        for j in np.unique(level):
            at = level == j
            out[at] = self.larger(self.levels[j][first[at]], self.levels[j][first[at] + count[at] - (1 << j)])
        return out


class Searcher:
    """The best ``k`` documents of each query over all blocks of a task. ``queries`` lists each one's terms."""

    def __init__(self, queries: list[np.ndarray], k: int):
        self.k, self.n = k, len(queries)
        self.terms = np.concatenate(queries) if queries else np.zeros(0, np.int64)
        self.lengths = np.array([len(q) for q in queries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.found = np.zeros((0, 3), np.int64)  # query, score, document
        self.least = np.ones(self.n, np.int64)  # the score that a document must reach

    def spread(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number and term, for all terms of the intervals' queries."""
        lengths = self.lengths[query]
        return np.repeat(np.arange(len(query)), lengths), self.terms[ranges(self.starts[query], lengths)]

    def bounds(self, block: Block, query: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a document of each interval can score at most, and where its strongest term peaks."""
        owner, term = self.spread(query)
        first, count = block.postings(term, lo[owner], hi[owner])
        some = count > 0
        owner, peak = owner[some], block.peaks(first[some], count[some])
        impact = block.impacts[peak]
        bound = np.bincount(owner, impact, len(query)).astype(np.int64)
        split = np.zeros(len(query), np.int64)
        order = np.argsort(impact, kind="stable")  # the last assignment, of the largest impact, stays
        split[owner[order]] = block.docs[peak[order]]
        return bound, split

    def score(self, block: Block, ids: np.ndarray, query: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> None:
        """Score all documents of these intervals and keep each query's best."""
        owner, term = self.spread(query)
        first, count = block.postings(term, lo[owner], hi[owner])
        sizes = hi - lo
        before = np.cumsum(sizes) - sizes
        places = ranges(first, count)
        slots = np.repeat((before - lo)[owner], count) + block.docs[places]
        scores = np.bincount(slots, block.impacts[places], sizes.sum()).astype(np.int64)  # exact below 2**53
        query = np.repeat(query, sizes)
        good = scores >= self.least[query]
        rows = np.stack([query, scores, ids[ranges(lo, sizes)]], axis=1)[good]
        rows = np.concatenate([self.found, rows])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        number = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows[number < self.k]
        last = rows[number == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]  # an equal score may still win by its smaller id

    def search(self, block: Block, ids: np.ndarray) -> None:
        query = np.flatnonzero(self.lengths)
        lo, hi = np.zeros(len(query), np.int64), np.full(len(query), block.size)
        bound, split = self.bounds(block, query, lo, hi)
        while True:
            alive = bound >= self.least[query]
            query, lo, hi, bound, split = (x[alive] for x in (query, lo, hi, bound, split))
            if not len(query):
                return
            order = np.lexsort((-bound, query))
            query, lo, hi, bound, split = (x[order] for x in (query, lo, hi, bound, split))
            taken = np.arange(len(query)) - np.searchsorted(query, query) < TAKEN
            leaf = taken & (hi - lo <= LEAF)
            cut = taken & ~leaf
            at = split[cut]
            self.score(
                block, ids,
                np.concatenate([query[leaf], query[cut]]),
                np.concatenate([lo[leaf], at]),
                np.concatenate([hi[leaf], at + 1]),
            )
            new_query, new_lo, new_hi = np.tile(query[cut], 2), np.concatenate([lo[cut], at + 1]), np.concatenate([at, hi[cut]])
            some = new_lo < new_hi
            new_query, new_lo, new_hi = new_query[some], new_lo[some], new_hi[some]
            new_bound, new_split = self.bounds(block, new_query, new_lo, new_hi)
            rest = ~taken
            query, lo, hi = np.concatenate([query[rest], new_query]), np.concatenate([lo[rest], new_lo]), np.concatenate([hi[rest], new_hi])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, the number of all its terms, and its terms of the vocabulary with their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number = shared.value.get
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                known, times = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                sizes.append(sizes[-1] + len(known))
                terms.append(known)
                counts.append(times)
            lists = [pa.LargeListArray.from_arrays(sizes, np.concatenate([*x, np.zeros(0, np.int64)])).cast(pa.list_(pa.int64())) for x in (terms, counts)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<long>, counts array<long>")


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and values of a batch's lists."""
    return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()


def search_block_of_queries(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    words: dict = {}
    for query_id, text in queries:  # rows of one id are one query
        words.setdefault(query_id, set()).update(terms_of(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words.values())))}
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    total, length = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def holders(batches):
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], names=["term", "n"])

    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))
    names = list(words)
    shared = spark.sparkContext.broadcast((weights, [np.array(sorted(vocabulary[t] for t in words[q]), np.int64) for q in names]))

    def run(batches):
        weights, terms = shared.value
        searcher = Searcher(terms, k)

        def search(parts):
            ids, n_terms, sizes, term, tf = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            m = 50 + 50 * n_terms * total // max(length, 1)
            impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, sizes)))
            searcher.search(Block(len(ids), term, np.repeat(place, sizes), impacts), ids[order])

        parts, postings = [], 0
        for batch in batches:
            # Many terms in few documents: take the batch in pieces.
            per_doc = np.diff(batch.column(2).offsets.to_numpy())
            piece = (np.cumsum(per_doc) + postings) // BLOCK_POSTINGS
            edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
            for a, b in zip(edges, edges[1:], strict=False):
                rows = batch.slice(a, b - a)
                sizes, term = flat(rows.column(2))
                parts.append((rows.column(0).to_numpy(zero_copy_only=False), rows.column(1).to_numpy(), sizes, term, flat(rows.column(3))[1]))
                postings += len(term)
                if postings >= BLOCK_POSTINGS:
                    search(parts)
                    parts, postings = [], 0
        if parts:
            search(parts)
        yield pa.record_batch([pa.array(searcher.found[:, i]) for i in range(3)], names=["query", "score", "doc_id"])

    found = counted.where("doc_id is not null").mapInArrow(run, "query long, score long, doc_id long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = spark.createDataFrame(list(enumerate(names)), "query long, query_id long")
    return best.join(F.broadcast(named), "query").select("query_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """query_id, rank (from 1), doc_id and score of each query's ``k`` best documents with a score above 0.

    ``docs`` has doc_id and text, ``queries`` query_id and text; other columns are ignored. Equal scores are
    ranked by doc_id. A NULL or empty text has no terms: such a document is never found, such a query finds nothing.
    Query rows with the same id are one query with all their terms. Documents without an id count in the statistics,
    but can't be found. Repeated documents are ranked one after the other. Empty tables give no rows.
    """
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    out = None
    for i in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i).select(F.col("query_id").cast("long"), "text").collect()
        found = search_block_of_queries(docs, [tuple(r) for r in rows], k)
        out = found if out is None else out.union(found)
    return out
