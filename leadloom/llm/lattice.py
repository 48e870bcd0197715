"""Language-model scores from all ways to spell a text with vocabulary pieces.

The pieces of an existing vocabulary form a lattice over each word. A forward recursion in log space adds
up the probabilities of all paths. The vocabulary's own scores give the pieces' first probabilities;
rounds of expectation maximisation over all distinct training words fit them to the corpus. Words are
independent of each other, so each distinct word is scored once and a text's score is their sum.

A second score mixes the lattice with word counts: there a training word is also a path of its own, as likely
as it is frequent, less a discount that pays for the other paths.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import stored

#: Rounds of expectation maximisation.
ROUNDS = 2
#: Taken off each training word's count, and given to spelled words.
DISCOUNT = 0.75
#: The most frequent words, at most so many, are sent to every task; the others are joined.
FREQUENT = 500_000
#: Words counted before a task hands its counts on, and words scored at once.
COUNTED, AT_ONCE = 1_000_000, 20_000
LOG10 = math.log(10)
MARK = "▁"


def read_pieces(model_path: str) -> tuple[dict[str, int], np.ndarray]:
    """Numbers and first log-probabilities of a vocabulary's pieces. The last 256 numbers are single
    bytes, for symbols that no piece has.

    A unigram vocabulary's scores are log-probabilities. A merge vocabulary's scores are negative ranks,
    which Zipf's law turns into probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in plain])
    if score.min() < -100:
        score = -np.log(10 - score)
    score = np.append(score, np.full(256, score.min() - 1))
    return {model.id_to_piece(i): n for n, i in enumerate(plain)}, score - np.logaddexp.reduce(score)


class Lattice:
    def __init__(self, pieces: dict[str, int], log_p: np.ndarray):
        self.pieces, self.log_p, self.bytes_at = pieces, log_p, len(log_p) - 256
        # A trie of the pieces: sorted keys of parent node and symbol, the node each leads to, and the
        # piece that ends at a node (-1: none). Node 0 is the root.
        nodes = {"": 0}
        for text in sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}, key=len):
            nodes[text] = len(nodes)
        del nodes[""]
        keys = np.array([nodes.get(text[:-1], 0) << 21 | ord(text[-1]) for text in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.children = np.append(keys[order], -1), order + 1
        self.ends = np.array([-1, *(pieces.get(text, -1) for text in nodes)])

    def follow(self, node: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these nodes have a child for the symbol beside them, and those children."""
        key = node << 21 | symbol
        place = np.searchsorted(self.keys[:-1], key)
        hit = np.flatnonzero(self.keys[place] == key)
        return hit, self.children[place[hit]]

    def edges(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """All pieces in all words: word, start, end, piece; then each word's length in places.
        A symbol without a piece is spelled by its bytes, which form one edge and one place each."""
        text = b"\n".join([b"", *words]).decode("utf-8", "replace")
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.flatnonzero(symbols == 10)
        symbols[first] = ord(MARK)
        word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(symbols))))
        stop = np.append(first[1:], len(symbols))[word]

        hit, node = self.follow(np.zeros(len(symbols), np.int64), symbols)
        spelled = np.ones(len(symbols), bool)
        spelled[hit[self.ends[node] >= 0]] = False
        spelled = np.flatnonzero(spelled)
        width = np.ones(len(symbols), np.int64)
        width[spelled] += sum((symbols[spelled] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        place = np.append(0, np.cumsum(width))

        # Bytes of one symbol lie side by side.
        wide = width[spelled]
        at = np.repeat(place[spelled] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
        values = np.frombuffer("".join(map(chr, symbols[spelled].tolist())).encode(), np.uint8)
        found = [(np.repeat(word[spelled], wide), at, at + 1, self.bytes_at + values.astype(np.int64))]
        # All matches grow by a symbol at a time, until none is left.
        start, length = hit, 1
        while len(start):
            piece = self.ends[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((word[start[whole]], place[start[whole]], place[start[whole] + length], piece[whole]))
            inside = start + length < stop[start]
            start, node = start[inside], node[inside]
            hit, node = self.follow(node, symbols[start + length])
            start, length = start[hit], length + 1
        word, start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        offset = place[first][word]
        return word, start - offset, end - offset, piece, np.diff(np.append(place[first], place[-1]))

    def forward(self, word, start, end, piece, size, backward: bool = False) -> np.ndarray:
        """Log-probability of everything before (or after) each place of each word, all words side by side."""
        first = np.cumsum(size + 1) - size - 1
        if backward:
            start, end = size[word] - end, size[word] - start
        order = np.lexsort((word, end))
        source, target, log_p, end = (first[word] + start)[order], (first[word] + end)[order], self.log_p[piece[order]], end[order]
        out = np.full(int((size + 1).sum()), -np.inf)
        out[first] = 0
        bounds = np.flatnonzero(np.append(True, end[1:] != end[:-1])) if len(end) else np.zeros(0, int)
        for a, b in zip(bounds, np.append(bounds[1:], len(end)), strict=True):
            path, at = out[source[a:b]] + log_p[a:b], target[a:b]
            group = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            high = np.maximum.reduceat(path, group)
            spread = np.repeat(high, np.diff(np.append(group, b - a)))
            out[at[group]] = high + np.log(np.add.reduceat(np.exp(path - spread), group))
        return out

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability, summed over all its segmentations."""
        if not words:
            return np.zeros(0)
        *edges, size = self.edges(words)
        return self.forward(*edges, size)[np.cumsum(size + 1) - 1] / LOG10

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in these words."""
        word, start, end, piece, size = self.edges(words)
        before, after = self.forward(word, start, end, piece, size), self.forward(word, start, end, piece, size, backward=True)
        first = np.cumsum(size + 1) - size - 1
        total = before[first + size]
        share = np.exp(before[first[word] + start] + self.log_p[piece] + after[first[word] + size[word] - end] - total[word])
        return np.bincount(piece, share, len(self.log_p))


def count_words(docs: DataFrame) -> DataFrame:
    """word, n (training texts) and n_all of ``docs`` (text, train)."""

    def run(batches):
        counts = Counter(), Counter()

        def flush():
            words = list(counts[0].keys() | counts[1].keys())
            columns = pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)
            for c in counts:
                c.clear()
            return pa.record_batch(list(columns), names=["word", "other", "n"])

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[train].update((text.as_py() or b"").lower().split())
            if len(counts[0]) + len(counts[1]) > COUNTED:
                yield flush()
        yield flush()

    found = docs.select(F.col("text").cast("binary"), "train").mapInArrow(run, "word binary, other long, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.col("n") + F.col("other")).alias("n_all"))


def fit_pieces(words: DataFrame, lattice: Lattice) -> Lattice:
    """One round over all distinct training words. Every partition sends its sums, at most a row per piece."""

    def run(batches):
        total = np.zeros(len(lattice.log_p))
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                total += lattice.expected(batch.column(0).slice(at, AT_ONCE).to_pylist())
        piece = np.flatnonzero(total > 1e-6)
        yield pa.record_batch([pa.array(piece), pa.array(total[piece])], names=["piece", "n"])

    rows = words.where("n > 0").select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
    counts = np.full(len(lattice.log_p), 0.01)  # pieces that the corpus lacks stay possible
    for piece, n in rows:
        counts[piece] += n
    return Lattice(lattice.pieces, np.log(counts / counts.sum()))


def score_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Scores of every whole text of ``docs`` (doc_id, text, train); those marked ``train`` are learned from.

    Words are separated by ASCII white space, A-Z count as a-z, and every text ends with an end token.
    n_tokens, n_known (tokens that training texts have), train_tokens; ``base_score``, the log10
    probability by smoothed word counts; ``score``, that by the lattice alone; ``mixed_score``, that by the lattice
    and the counts of whole words together. NULL and empty texts consist of the end token. Repeated rows stay
    repeated, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.coalesce("train", F.lit(False)).alias("train"))
    words = stored(count_words(docs), "word-counts")
    ends = docs.where("train").count()
    seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = seen + ends, distinct + (ends > 0)

    lattice = Lattice(*read_pieces(model_path))
    for _ in range(ROUNDS if seen else 0):
        lattice = fit_pieces(words, lattice)
    # A text goes on or ends after each word.
    go_on, stop = (math.log10((n + 1) / (tokens + 2)) for n in (seen, ends))

    def score_words(batches):
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                spelled, n = lattice.score(part.column(0).to_pylist()) * LOG10, part.column(1).to_numpy()
                mixed = spelled
                if seen:
                    with np.errstate(divide="ignore"):
                        mixed = np.logaddexp(np.log(np.maximum(n - DISCOUNT, 0) / seen), spelled + math.log(DISCOUNT * distinct / seen))
                scores = [pa.array(x / LOG10 + go_on) for x in (spelled, mixed)]
                yield pa.record_batch([*part.columns, *scores], names=["word", "n", "n_all", "score", "mixed_score"])

    scored = stored(words.mapInArrow(score_words, "word binary, n long, n_all long, score double, mixed_score double"), "word-scores")
    base = lambda n: math.log10((n + 1) / (tokens + kinds + 1))
    # The smallest power of two that few enough words reach.
    sizes = {r[0]: r[1] for r in scored.groupBy(F.floor(F.log2("n_all")).cast("int")).count().collect()}
    power = next(p for p in range(65) if sum(n for size, n in sizes.items() if size >= p) <= FREQUENT)
    frequent = scored.where(F.floor(F.log2("n_all")) >= power).select("word", "n", "score", "mixed_score").toArrow()
    shared = spark.sparkContext.broadcast({"table": frequent})

    def score_docs(batches):
        state = shared.value
        if "rows" not in state:
            table = state.pop("table")
            n = np.append(table.column("n").to_numpy(), 0)
            state["rows"] = {w: i for i, w in enumerate(table.column("word").to_pylist())}
            scores = [np.append(table.column(c).to_numpy(), 0) for c in ("score", "mixed_score")]
            state["values"] = np.stack([n > 0, np.log10((n + 1) / (tokens + kinds + 1)), *scores], 1)
            state["values"][-1] = 0  # words that aren't here are added by the join
        rows, values = state["rows"], state["values"]
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = (text.as_py() or b"").lower().split()
                at = [rows.get(w, -1) for w in found]
                known, low, score, mixed = values[at].sum(axis=0) if at else (0, 0, 0, 0)
                # A space can't be in a word, so these rows meet no word and are spread evenly.
                out.append((number, doc_id, b" %d" % number, 0, len(found) + 1, int(known) + (ends > 0), low + base(ends), score + stop, mixed + stop))
                if rare := Counter(w for w, i in zip(found, at, strict=True) if i < 0):
                    out += [(number, doc_id, w, n, 0, 0, 0.0, 0.0, 0.0) for w, n in rare.items()]
                number += 1
            kinds_ = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            columns = list(zip(*out, strict=True)) or [()] * 9
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds_, strict=True)], names=["row", "doc_id", "word", "times", "n_tokens", "known", "base", "lattice", "mixed"])

    parts = docs.select("doc_id", "text").mapInArrow(score_docs, "row long, doc_id long, word binary, times long, n_tokens long, known long, base double, lattice double, mixed double")
    joined = parts.join(scored.where(F.floor(F.log2("n_all")) < power).select("word", "n", "score", "mixed_score"), "word", "left")
    counted = F.coalesce("n", F.lit(0))
    rare = F.when(F.col("times") > 0, F.log10((counted + 1) / F.lit(float(tokens + kinds + 1))) * F.col("times")).otherwise(0.0)
    return joined.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(counted > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + rare).alias("base_score"),
        F.sum(F.col("lattice") + F.coalesce(F.col("score") * F.col("times"), F.lit(0.0))).alias("score"),
        F.sum(F.col("mixed") + F.coalesce(F.col("mixed_score") * F.col("times"), F.lit(0.0))).alias("mixed_score"),
    ).drop("row")
