"""Packing of tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of length capacity/j belongs to class j, and every sequence of class j
takes exactly j pieces. Documents are cut so that each piece fits a class exactly (the binary digits
of the document's length), so full sequences have no padding. Each task fills its own sequences:
nothing is shuffled, and no task waits for another.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from string import punctuation

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
END_ID = 1
#: Bytes of words and their ids that a worker keeps before it starts afresh, and what an entry takes besides.
KEPT_BYTES, ENTRY = 60_000_000, 200
PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

#: The tokenizer's vocabulary writes bytes as characters: printable ones as themselves, the others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}
#: str.split() also splits at these four, which the tokenizer takes for ordinary symbols.
ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = re.compile("[^\\S\x1c-\x1f]+")


class WordIds(dict):
    """Token ids (little-endian 32-bit) of each word between spaces, encoded when first met.

    The tokenizer splits at spaces and drops them, so a text's ids are those of its words in order.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.normalizer, self.kept = tokenizer, tokenizer.model, tokenizer.normalizer, 0

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            low = word.lower()
            ids = self[low] if low != word else pack_ids([t.id for t in self.model.tokenize(word)])
        else:
            stem = word.rstrip(punctuation)
            if not stem[-1:].isalpha() or not is_latin(stem):
                ids = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
            elif stem != word:  # marks are always taken apart from a letter before them
                ids = self[stem] + self[word[len(stem) :]]
            elif word.isalpha():
                symbols = self.normalizer.normalize_str(word).encode().decode("latin-1").translate(BYTES)
                ids = pack_ids([t.id for t in self.model.tokenize(symbols)])
            else:
                ids = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) < 200:
            self[word] = ids
            self.kept += ENTRY + len(word) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        if self.kept > KEPT_BYTES:
            self.clear()
            self.kept = 0
        words = SPACES.split(text) if ODD_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def is_latin(word: str) -> bool:
    """Whether lower case keeps all letters letters: that of İ ends in a mark, which could join the next ones."""
    return word.isascii() or (max(word) < "\u0250" and "İ" not in word)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, then the binary digits of the rest."""
    start = 0
    size = capacity
    while start < length:
        while size > length - start:
            size //= 2
        yield start, size
        start += size


class Packer:
    """Fills the sequences of one task. A piece is (doc_id, start, length, ids, doc_tokens)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next, self.open = capacity, first_sequence, {}

    def _lay(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next, offset)
            offset += piece[2]
        self.next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        waiting = self.open.setdefault(piece[2], [])
        waiting.append(piece)
        if len(waiting) == self.capacity // piece[2]:
            self.open[piece[2]] = []
            yield from self._lay(waiting)

    def close(self) -> Iterator[tuple]:
        """What is left of all classes, longest first, so that it fills sequences whose lengths are
        the capacity or, for the last few, smaller powers of two."""
        rest = [p for size in sorted(self.open, reverse=True) for p in self.open[size]]
        left = sum(p[2] for p in rest)
        at = 0
        for _, size in cuts(left, self.capacity):
            end, filled = at, 0
            while filled < size:
                filled += rest[end][2]
                end += 1
            yield from self._lay(rest[at:end])
            at = end


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut and pack the token ids of ``docs`` (doc_id, text; other columns are ignored).

    One row per piece: its place in the document (start, length), its ids as little-endian 32-bit
    numbers, and its place in a sequence. Every document ends with ``end_id``; a NULL or empty text is
    that id alone. Repeated rows are packed each for itself. An empty table gives no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    # One dictionary per Python worker: the tokenizer and the words it has encoded live on between tasks.
    shared = docs.sparkSession.sparkContext.broadcast({"json": Path(tokenizer_path).read_text(encoding="utf-8")})
    end = pack_ids([end_id])

    def run(batches):
        state = shared.value
        if "words" not in state:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(state["json"])
            tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
            state["words"] = WordIds(tokenizer)
        words = state["words"]
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start, length in cuts(total, capacity):
                    rows += packer.add((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                size += len(ids)
                if size > 16_000_000:
                    yield as_batch(rows)
                    rows, size = [], 0
            yield as_batch(rows)
        yield as_batch(list(packer.close()))

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, pa.binary() if n == "token_ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)
