"""Document fingerprints by locally consistent parsing.

A text is cut into phrases whose borders depend only on the few symbols around them: runs of one
symbol are joined, deterministic coin tossing gives neighbouring symbols different small labels, and a
phrase begins at each local maximum. Each phrase gets a name made from its symbols; the names are
parsed again, and so on. Equal substrings therefore have the same phrase names inside, wherever they
stand. The fingerprint keeps the smallest names of the upper levels, so two fingerprints tell how much
of their texts' phrases is shared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import mix

#: Names kept, hexadecimal digits of each, and the levels they come from (a level's phrases are about
#: three times as long as those of the level below).
KEPT, DIGITS, LEVELS = 64, 8, (2, 3, 4, 5, 6)
#: Code points parsed at once: few enough for a processor's cache.
CHUNK = 60_000
#: Characters of texts that a task holds at once, besides as many of their successors and edited versions.
HELD = 1_000_000
#: Odd factors that make a phrase's name depend on the order of its symbols.
PLACES = (2 * np.random.default_rng(3).integers(1, 1 << 62, 64, np.int64) + 1).astype(np.uint64)
ONE = np.uint64(1)


def coin_labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels, different for neighbours: twice the lowest bit in which a symbol differs from the
    one before, plus that bit; done thrice, 64-bit names become labels below 8 (a text's first symbols
    have no left neighbours and are compared with 0)."""
    labels = names
    for _ in range(3):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        lowest = differ & (~differ + ONE)
        place = (lowest.astype(np.float64).view(np.uint64) >> np.uint64(52)) - np.uint64(1023)  # its exponent
        labels = (place << ONE) | ((labels >> place) & ONE)
    return labels


def parse(names: np.ndarray, owner: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and texts of the phrases that the symbols form; ``owner`` tells each symbol's text."""
    start = np.empty(len(names), bool)  # runs of one symbol become a symbol of their own
    start[0] = True
    np.logical_or(names[1:] != names[:-1], owner[1:] != owner[:-1], out=start[1:])
    at = np.flatnonzero(start)
    if len(at) < len(names):
        length = np.diff(np.append(at, len(names))).astype(np.uint64)
        names, owner = names[at], owner[at]
        names = np.where(length > 1, mix(names + length * np.uint64(0x9E3779B97F4A7C15)), names)
    first = np.empty(len(names), bool)
    first[0] = True
    np.not_equal(owner[1:], owner[:-1], out=first[1:])
    label = coin_labels(names, first)
    after = np.zeros_like(label)  # nothing follows a text's last symbol, whatever text comes next
    after[:-1] = np.where(first[1:], 0, label[1:])
    start = first.copy()
    start[1:] |= (label[1:] > label[:-1]) & (label[1:] >= after[1:])
    at = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
    return mix(np.add.reduceat(names * PLACES[place & 63], at) + np.uint64(level)), owner[at]


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its smallest phrase names in order, as hexadecimal digits. Texts
    too short for the upper levels keep the name of the whole; an empty text has an empty one."""
    out: list[str] = []
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHUNK:
            out += _fingerprints(group)
            group, size = [], 0
        group.append(text)
        size += len(text)
    return out + (_fingerprints(group) if group else [])


def _fingerprints(texts: list[str]) -> list[str]:
    lengths = np.array([len(t) for t in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(symbols):
        return [""] * len(texts)
    names, owner = mix(symbols.astype(np.uint64) + ONE), np.repeat(np.arange(len(texts)), lengths)
    kept = []
    for level in range(1, LEVELS[-1] + 1):
        names, owner = parse(names, owner, level)
        if level in LEVELS:
            kept.append((names >> np.uint64(64 - 4 * DIGITS), owner))
    name, owner = (np.concatenate(x) for x in zip(*kept, strict=True))
    both = np.unique((owner.astype(np.uint64) << np.uint64(4 * DIGITS)) | name)
    owner, name = both >> np.uint64(4 * DIGITS), both & np.uint64((1 << 4 * DIGITS) - 1)
    begin = np.searchsorted(owner, np.arange(len(texts) + 1, dtype=np.uint64))
    digits = name.astype(f">u{DIGITS // 2}").tobytes().hex()
    return [digits[DIGITS * a : DIGITS * min(b, a + KEPT)] for a, b in zip(begin[:-1], begin[1:], strict=True)]


def likeness(a: str, b: str) -> float:
    """The share of common phrases (Jaccard) that two fingerprints estimate; exact while both texts have
    fewer phrases than are kept. Two empty texts are alike."""
    if a == b:
        return 1.0
    left, right = ({x[i : i + DIGITS] for i in range(0, len(x), DIGITS)} for x in (a, b))
    smallest = sorted(left | right)[: KEPT if max(len(left), len(right)) >= KEPT else None]
    return sum(x in left and x in right for x in smallest) / len(smallest)


def in_order(docs: DataFrame, partitions: int) -> DataFrame:
    """doc_id, text, part and copy of all rows in ascending doc_id, for ``with_next`` to read in each task.

    The rows are dealt into ranges of ids; the first row of each range goes to the range before as
    well, so one shuffle brings every text to its predecessor. NULL ids come first; rows that share an
    id follow each other in the order of their texts' hashes.
    """
    low = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(low)))
    shares = [i / (2 * partitions) for i in range(1, 2 * partitions)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("key", shares, 100_000)).first()[0] or [], np.int64))

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right"))

    # One row per range, at most 2 * partitions.
    least = {r["part"]: r["least"] for r in rows.select("key", range_of("key").alias("part")).groupBy("part").agg(F.min("key").alias("least")).collect()}
    parts = sorted(least)
    before = {least[part]: parts[i - 1] for i, part in enumerate(parts)}

    @F.pandas_udf("array<long>")
    def also(key: pd.Series) -> pd.Series:
        return key.map(lambda k: [before[k]] if k in before else [])

    dealt = rows.withColumn("own", range_of("key")).withColumn("places", F.concat(F.array("own"), also("key")))
    dealt = dealt.select("doc_id", "text", "key", F.posexplode("places").alias("copy", "part"))
    ordered = dealt.repartitionByRange(partitions, "part").sortWithinPartitions("part", "copy", "key", F.xxhash64("text"))
    return ordered.select("doc_id", "text", "part", "copy")


def with_next(batches):
    """doc_id, text and the text that follows in ascending doc_id (the first one's after the last), in
    batches of about ``HELD`` characters."""
    held = None
    out, size = [], 0
    for batch in batches:
        for doc_id, text, part, copy in zip(*(batch.column(i) for i in range(4)), strict=True):
            row = (doc_id.as_py(), text.as_py(), part.as_py(), copy.as_py())
            if held is not None and held[2] == row[2] and not held[3]:
                out.append((held[0], held[1], row[1]))
                size += len(held[1])
                if size > HELD:
                    yield as_batch(out)
                    out, size = [], 0
            held = row
    yield as_batch(out)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, texts, after = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(after, pa.string())], names=["doc_id", "text", "next_text"])


def edited(text: str, after: str) -> str:
    """The text with its last quarter replaced by the beginning of the next one."""
    changed = len(text) // 4
    return text[: len(text) - changed] + after[:changed]


def compare_with_edits(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are.

    A NULL text is empty. ``near_edited`` and ``near_next`` compare the fingerprint with those of the
    edited text and of the next document. A single document follows itself.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        for batch in with_next(batches):
            texts, after = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            changed = [edited(a, b) for a, b in zip(texts, after, strict=True)]
            own = fingerprints([*texts, after[-1]]) if texts else []
            new = fingerprints(changed)
            following = [own[i + 1] if i + 1 < len(texts) and texts[i + 1] == after[i] else own[-1] if i + 1 == len(texts) else fingerprints([after[i]])[0] for i in range(len(texts))]
            columns = [
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed], pa.string()),
                pa.array(own[: len(texts)], pa.string()),
                pa.array(new, pa.string()),
                pa.array([likeness(a, b) for a, b in zip(own, new, strict=False)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(own, following, strict=False)], pa.float64()),
            ]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return in_order(docs, partitions).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
