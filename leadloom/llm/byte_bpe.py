"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges are compiled into a transducer that reads bytes from left to right. While it reads, it
follows every vocabulary entry that could still be growing; tokens on which all of these agree are
emitted at once, so the output lags by a bounded number of bytes. Its states are made when first
reached and kept by each Python worker.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

#: How a text is split before merging: the pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space next to other white space, or the mark used for splitting: such texts can't be split at single spaces.
WIDE_SPACE = re.compile(r" \s|\s |^ | $|\0")
#: What a worker keeps before it starts afresh: bytes of encoded stretches, as many of earlier ones, and states.
KEPT_BYTES, KEPT_STATES = 40_000_000, 250_000
#: Bytes that an entry takes besides its text and ids.
ENTRY = 200
START = -1
#: Keys of a state's readings and of the tokens that end a text there, beside those of its moves.
READINGS, LAST = -1, -2
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with lines of base64 text and rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.nodes, self.ends = [{}], [None]  # a trie over the tokens; the rank that ends at a node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.nodes[node].setdefault(byte, len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append({})
                    self.ends.append(None)
            self.ends[node] = rank
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.forget()

    def forget(self) -> None:
        # A state is a set of readings: (tokens not emitted yet, after the last emitted one; trie node). It is kept
        # as its moves: for each byte met so far, the next state and the tokens emitted on the way.
        self.states, self.pairs = {}, {}
        self.start = self.state((((START,), 0),))

    def state(self, readings: tuple) -> dict:
        found = self.states.get(readings)
        if found is None:
            last = next(tokens[1:] for tokens, node in readings if node == 0)
            found = self.states[readings] = {READINGS: readings, LAST: last}
        return found

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        if token not in self.made_of:
            text = self.token[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: (self.ranks.get(parts[i] + parts[i + 1], NEVER), i))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.made_of[token]

    def stand_together(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side. An encoding is right if and only if
        that holds for all its neighbours.

        Goes back through the merges on both sides of the border, the latest first. The border held if
        its two neighbours could at no time be merged before the merge that followed.
        """
        if left == START:
            return True
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            following = (NEVER, 0)  # rank and side of the merge that ended the present neighbourhood
            while True:
                joined = self.ranks.get(self.token[left] + self.token[right], NEVER)
                if (joined, 1) < following:
                    known = False
                    break
                a, b = self.halves(left), self.halves(right)
                if a is None and b is None:
                    known = True
                    break
                if b is None or a is not None and left > right:
                    following, left = (left, 0), a[1]
                else:
                    following, right = (right, 2), b[0]
            self.pairs[key] = known
        return known

    def step(self, readings: tuple, byte: int) -> tuple[dict, tuple[int, ...]]:
        """The next state and the tokens emitted on the way."""
        after, whole = [], None
        for tokens, node in readings:  # the earliest start first, so equal sets of readings are equal tuples
            child = self.nodes[node].get(byte)
            if child is None:
                continue
            if self.nodes[child]:
                after.append((tokens, child))
            if whole is None and (rank := self.ends[child]) is not None and self.stand_together(tokens[-1], rank):
                whole = (*tokens, rank)
        after.append((whole, 0))
        agreed = min([len(tokens) for tokens, _ in after])
        for tokens, _ in after:
            while tokens[:agreed] != whole[:agreed]:
                agreed -= 1
        # The last emitted token matters only to a reading that goes on right after it. Else it is left
        # out of the state, which other texts then share.
        if all([len(tokens) > agreed for tokens, _ in after]):
            after = [((START, *tokens[agreed:]), node) for tokens, node in after]
        elif agreed > 1:
            after = [(tokens[agreed - 1 :], node) for tokens, node in after]
        return self.state(tuple(after)), whole[1:agreed]

    def encode(self, word: bytes) -> list[int]:
        if word in self.ranks:
            return [self.ranks[word]]
        out, at = [], self.start
        for byte in word:
            move = at.get(byte)
            if move is None:
                if len(self.states) > KEPT_STATES:  # in the middle of a word, too, however long it is
                    readings = at[READINGS]
                    self.forget()
                    at = self.state(readings)
                    gc.collect()  # states lead to each other, so nothing else frees the old ones
                move = at[byte] = self.step(at[READINGS], byte)
            at, emitted = move
            if emitted:
                out += emitted
        return [*out, *at[LAST]]


class Encoder(dict):
    """Ids (little-endian 32-bit) of each stretch between single spaces, encoded when first met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        super().__init__()
        self.transducer, compiled = Transducer(ranks), regex.compile(pattern)
        self.split, self.pieces = compiled.findall, compiled.finditer
        self.kept, self.earlier = 0, {}  # stretches kept before the last fresh start; those still in use come back

    def __missing__(self, stretch: str) -> bytes:
        packed = self.earlier.get(stretch)
        if packed is None:
            pieces = self.split(stretch) if len(stretch) < 200 else (p.group() for p in self.pieces(stretch))
            packed = b"".join([self.word(p) if len(p) == len(stretch) else self[p] for p in pieces])
        if len(stretch) < 200:
            self[stretch] = packed
            self.kept += ENTRY + len(stretch) + len(packed)
            if self.kept > KEPT_BYTES:
                self.earlier = dict(self)
                self.clear()
                self.kept = 0
        return packed

    def word(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if not text or WIDE_SPACE.search(text):
            return b"".join(self[piece.group()] for piece in self.pieces(text))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit) of every whole text.

    With ``decoded``, the text read back from the ids follows, made by the same task. NULL and empty texts have no
    tokens. Other columns are ignored; repeated rows stay repeated; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})
    names = ["doc_id", "n_tokens", "token_ids", *(["decoded"] if decoded else [])]

    def run(batches):
        state = shared.value
        gc.disable()  # it would visit all states again and again; the transducer frees them when it starts afresh
        try:
            encoder = state.get("encoder") or state.setdefault("encoder", Encoder(state["ranks"], pattern))
            for batch in batches:
                ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
                columns = [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([decode(i, encoder.transducer.token) for i in ids], pa.string()))
                yield pa.record_batch(columns, names=names)
        finally:
            gc.enable()

    schema = "doc_id long, n_tokens long, token_ids binary" + (", decoded string" if decoded else "")
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes. A character split over tokens is held back until it is
    complete: the incremental decoder is a state machine over the bytes of UTF-8."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        if text := machine.decode(chunk):
            yield text
    if text := machine.decode(b"", final=True):
        yield text


def decode(packed: bytes, token: dict[int, bytes], chunk: int = 4096) -> str:
    """The text of little-endian 32-bit ids, read ``chunk`` ids at a time."""
    ids = memoryview(packed).cast("I")
    return "".join(decode_stream(b"".join(map(token.__getitem__, ids[i : i + chunk])) for i in range(0, len(ids), chunk)))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``, to doc_id, n_tokens and token_ids."""
    shared = encoded.sparkSession.sparkContext.broadcast({r: t for t, r in read_ranks(ranks_path).items()})

    def run(batches):
        for batch in batches:
            texts = [decode(packed.as_py(), shared.value) for packed in batch.column(2)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "token_ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded string")
