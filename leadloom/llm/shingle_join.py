"""Exact Jaccard join of documents on word shingles, by T-occurrence search.

Two documents link when their sets of shingles have a Jaccard similarity of at least the threshold.

1. Documents with the same set are one node from the start.
2. Each set lists its rarest shingles; two sets that link share one of these. Sets that list a shingle
   together are candidates. Of several shingles listed by the same sets, one is enough.
3. Sketches of a fixed size give a lower bound of how many shingles two sets don't share. Candidates for
   which it is too high are dropped where they meet, so only the others' sets are sent anywhere. Long sets
   fill such a sketch, so before they are sent, sketches in proportion to their size are compared as well.
4. Those are checked against a leader, whose shingles have an inverted list each: lists of the
   required overlap's order in number are set aside as long ones, the others are merged with a heap, and
   documents that occur often enough are looked up in the long lists (DivideSkip).
5. First each set is compared with its list's leader and its nearest neighbour, then with all candidates to
   which it isn't connected yet. A large group of near copies so costs few comparisons for each copy, and
   nothing is left out.
"""

from __future__ import annotations

import heapq
import math
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import mix, stored
from leadloom.llm.components import components

#: Words in a shingle, and the least similarity of a link in hundredths.
WORDS, PERCENT = 5, 75
#: Counters for shingle frequencies, shared by all shingles of equal remainder: a fixed size whatever
#: the corpus. They only order shingles, so sharing them costs time, never a link.
SLOTS = 1 << 22
#: Bits that tell which sets are wanted; the same holds for them.
WANTED = 1 << 25
#: Listed shingles in a bucket, members compared with a leader at once, and sets whose sketches are.
BUCKET, MEMBERS, BLOCK = 400_000, 256, 1024
#: Bits of a sketch, each the parity of the shingles that fall on it. Sets with more shingles have a longer one too.
SKETCH = 2048
#: Steps by which sizes are rounded while shingles are brought together, so that a byte holds one.
STEPS = np.unique(np.floor(1.07 ** np.arange(275)).astype(np.int64))
#: Weight of a heap step against a binary search, by which lists count as long.
MU = 0.0085
STRIDES = (2 * np.random.default_rng(5).integers(1, 1 << 62, WORDS, np.int64) + 1).astype(np.uint64)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit names of a text's shingles. Fewer words than a shingle has form one."""
    if len(hashes) == 0:
        return hashes
    n = min(WORDS, len(hashes))
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total += hashes[i : i + len(total)] * STRIDES[i]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)).view(np.int64)[0])


def listed(size: int) -> int:
    """How many of its rarest shingles a set must list so that no link is missed."""
    return size - (PERCENT * size + 99) // 100 + 1


def needed(a: int, b: int) -> int:
    """The overlap that two sets of these sizes need for a link."""
    return (PERCENT * (a + b) + 99 + PERCENT) // (100 + PERCENT)


def sketch(shingles: np.ndarray, bits: int = SKETCH) -> bytes:
    """Two sets' sketches differ in no more bits than there are shingles in only one of the sets."""
    places = (shingles >> np.uint64(40)).astype(np.int64) % bits
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool)).tobytes()


def long_sketch(shingles: np.ndarray) -> bytes | None:
    """A sketch with a bit or more for each shingle, for sets that fill the usual one."""
    return sketch(shingles, 1 << (len(shingles) - 1).bit_length()) if len(shingles) > SKETCH else None


def differing(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ. Lengths are powers of two, so the longer one folds to the shorter."""
    short = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, short)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def sets_of(batches):
    """Pairs of batch and shingle sets, some hundred texts at a time."""
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            words = ((t.as_py() or b"").lower().split() for t in part.column(part.num_columns - 1))
            yield part, [shingle_set(np.fromiter(map(xxh3_64_intdigest, w), np.uint64, len(w))) for w in words]


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set, n_shingles and sketch of each document, and in extra rows the partition's counters."""
    columns = ["doc_id", "set", "n_shingles", "sketch", "counts"]

    def run(batches):
        counts = np.zeros(SLOTS, np.uint32)
        for part, sets in sets_of(batches):
            for shingles in sets:
                np.add.at(counts, slots(shingles), 1)
            names = [set_name(s) if len(s) else None for s in sets]
            yield pa.record_batch([part.column(0), pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()), pa.nulls(len(part), pa.binary())], names=columns)
        if counts.any():
            blocks = [zlib.compress(b.tobytes(), 1) for b in counts.reshape(16, -1)]
            yield pa.record_batch([pa.nulls(16, pa.int64()), pa.array(range(16), pa.int64()), pa.nulls(16, pa.int64()), pa.nulls(16, pa.binary()), pa.array(blocks, pa.binary())], names=columns)

    return docs.mapInArrow(run, "doc_id long, set long, n_shingles long, sketch binary, counts binary")


def frequencies(described: DataFrame) -> np.ndarray:
    """The counters of all partitions, summed block by block."""

    def run(key, frame):
        import pandas as pd

        total = sum(np.frombuffer(zlib.decompress(c), np.uint32).astype(np.int64) for c in frame["counts"])
        return pd.DataFrame({"block": [key[0]], "counts": [total.clip(max=2**32 - 1).astype(np.uint32).tobytes()]})

    rows = described.where("counts is not null").select(F.col("set").alias("block"), "counts").groupBy("block").applyInPandas(run, "block long, counts binary").collect()
    blocks = {r["block"]: np.frombuffer(r["counts"], np.uint32) for r in rows}
    return np.concatenate([blocks[i] for i in range(16)]) if blocks else np.zeros(SLOTS, np.uint32)


def meetings(docs: DataFrame, frequency, buckets: int) -> DataFrame:
    """The sets that list a shingle, for every one by which sets could link: shingle, n (their number), members
    and sets. Lists of more than a block have a row for each block and a hash of all their sets in ``members``.

    A shingle's rest counts the set's shingles from this one on, in order of frequency. Two sets that link
    have their first common shingle where both rests hold the needed overlap, so other meetings are dropped.
    Half of a shingle's name chooses its bucket and the other half is sent; few shingles share both.
    """

    def list_rare(batches):
        counts, seen = frequency.value, set()
        waiting, size = [], 0

        def flush():
            shingles, names, sizes, rests = (np.concatenate(x) for x in zip(*waiting, strict=True))
            bucket = (shingles & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            rows = [(b, order[ends[b] : ends[b + 1]]) for b in range(buckets) if ends[b] < ends[b + 1]]
            columns = [pa.array([b for b, _ in rows], pa.int64())] + [pa.array([x[at].tobytes() for _, at in rows], pa.binary()) for x in ((shingles >> np.uint64(32)).astype(np.uint32), names, rounded(sizes), rounded(rests))]
            return pa.record_batch(columns, names=["bucket", "shingles", "sets", "sizes", "rests"])

        for _, sets in sets_of(batches):
            for shingles in sets:
                name = set_name(shingles) if len(shingles) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                count = counts[slots(shingles)]
                n = listed(len(shingles))
                # Shingles are in order of their names, so a stable sort by frequency orders them fully.
                rare = shingles[np.argsort(count, kind="stable")[:n]]
                waiting.append((rare, np.full(n, name), np.full(n, len(shingles), np.int32), np.arange(len(shingles), len(shingles) - n, -1, np.int32)))
                size += n
            if size > 1_000_000:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    def meet(batches):
        low, high = STEPS, np.append(STEPS[1:] - 1, 1 << 50)
        by_bucket: dict[int, list] = {}
        for batch in batches:
            for bucket, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_bucket.setdefault(bucket, []).append([np.frombuffer(x, t) for x, t in zip(packed, (np.uint32, np.int64, np.uint8, np.uint8), strict=True)])
        for bucket, parts in by_bucket.items():
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
            order = np.lexsort((columns[1], columns[0]))
            shingles, sets, sizes, rests = (c[order] for c in columns)
            sizes, rests = low[sizes], high[rests]
            new = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))
            for together in (False, True):  # first one row per set, then those that have company
                keep = company(shingles, sizes, rests) if together else new
                shingles, sets, sizes, rests = shingles[keep], sets[keep], sizes[keep], rests[keep]
            first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)])
            n = np.diff(np.append(first, len(shingles)))
            members = np.add.reduceat(mix(sets.view(np.uint64)), first).view(np.int64) if len(first) else n
            blocks = -(-n // BLOCK)
            row = np.repeat(np.arange(len(first)), blocks)
            starts = first[row] + BLOCK * (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            together = pa.ListArray.from_arrays(pa.array(np.append(starts, len(sets)), pa.int32()), pa.array(sets))
            columns = [shingles[first].astype(np.int64) + (bucket << 32), n, np.where(blocks > 1, members, 0)]
            yield pa.record_batch([*(pa.array(c[row], pa.int64()) for c in columns), together], names=["shingle", "n", "members", "sets"])

    packed = docs.mapInArrow(list_rare, "bucket long, shingles binary, sets binary, sizes binary, rests binary")
    return packed.repartition(buckets, "bucket").mapInArrow(meet, "shingle long, n long, members long, sets array<long>")


def rounded(sizes: np.ndarray) -> np.ndarray:
    """The number of the step that each size has reached."""
    return (np.searchsorted(STEPS, sizes, side="right") - 1).astype(np.uint8)


def company(shingles: np.ndarray, sizes: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """Which rows, sorted by shingle, have another row of the same shingle with which they could link.
    Only neighbours up to 32 rows away are tried; rows of more frequent shingles all stay."""
    keep = np.zeros(len(shingles), bool)
    for away in range(1, 33):
        same = np.flatnonzero(shingles[away:] == shingles[:-away])
        if not len(same):
            break
        other = same + away
        if away == 32:
            keep |= np.isin(shingles, shingles[same])
        else:
            close = (100 + PERCENT) * np.minimum(rests[same], rests[other]) >= PERCENT * (sizes[same] + sizes[other])
            keep[same[close]] = keep[other[close]] = True
    return keep


def pack_set(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each name: enough to tell two sets' shingles apart."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    names = np.zeros((len(packed) // 5, 8), np.uint8)
    names[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return names.view(">u8").ravel().astype(np.uint64)


def whole_sets(docs: DataFrame, known: DataFrame, wanted: DataFrame) -> DataFrame:
    """set, its size, long sketch and packed shingles, for the sets in ``wanted`` (and a few others). Of documents
    with the same set, that with the smallest id sends it."""
    first = known.join(wanted, "set").groupBy("set").agg(F.coalesce(F.min("doc_id"), F.lit(0)).alias("doc_id"))
    slot = F.pmod(F.col("set").bitwiseXOR(F.col("doc_id")), F.lit(WANTED))
    words = first.select(F.floor(slot / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int")).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most WANTED / 32 rows
    bits = np.zeros(WANTED // 32, np.uint32)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        wanted, seen = bits.value, set()
        for part, sets in sets_of(batches):
            rows = []
            for doc_id, shingles in zip(part.column(0).to_pylist(), sets, strict=True):
                name = set_name(shingles) if len(shingles) else None
                if name is None or name in seen:
                    continue
                slot = (name ^ (doc_id or 0)) % WANTED
                if int(wanted[slot // 32]) >> slot % 32 & 1:
                    seen.add(name)
                    rows.append((name, len(shingles), long_sketch(shingles), pack_set(shingles)))
            if rows:
                types = {"set": pa.int64(), "size": pa.int64(), "long_sketch": pa.binary(), "shingles": pa.binary()}
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types.values(), strict=True)], names=list(types))

    return docs.mapInArrow(run, "set long, size long, long_sketch binary, shingles binary")


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (lead, member) that could link by their long sketches too, or have none."""
    long = sets.where("long_sketch is not null").select("set", "size", "long_sketch").dropDuplicates(["set"])
    for side in ("lead", "member"):
        pairs = pairs.join(long.toDF(side, f"{side}_size", f"{side}_sketch"), side, "left")

    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("lead_size", "lead_sketch", "member_size", "member_sketch")), strict=True)
            keep = [x is None or y is None or differing(x, y) <= a + b - 2 * needed(a, b) for a, x, b, y in rows]
            yield batch.select(["lead", "member"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "lead long, member long")


def occur_often(query: np.ndarray, members: list[np.ndarray]) -> list[int]:
    """Which members link with the query, by DivideSkip over the query's inverted lists."""
    need = [needed(len(query), len(m)) for m in members]
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    shingles = np.concatenate(members)
    place = np.minimum(np.searchsorted(query, shingles), len(query) - 1)
    hit = query[place] == shingles
    place, owner = place[hit], owner[hit]
    order = np.argsort(place, kind="stable")
    lists = [x for x in np.split(owner[order], np.cumsum(np.bincount(place, minlength=len(query)))[:-1]) if len(x)]
    lists.sort(key=len)
    least = min(need)
    long = min(len(lists), max(0, math.ceil(least / (MU * math.log2(max(2, len(members))) + 1)) - 1))
    short, long_lists = lists[: len(lists) - long], lists[len(lists) - long :]
    counts = {m: sum(1 for _ in same) for m, same in groupby(heapq.merge(*(x.tolist() for x in short)))}
    left = np.array([m for m, n in counts.items() if n + long >= need[m]], np.int64)
    total = np.array([counts[m] for m in left.tolist()], np.int64)
    for x in long_lists:
        at = np.minimum(np.searchsorted(x, left), len(x) - 1)
        total += x[at] == left
    return [int(m) for m, n in zip(left, total, strict=True) if n >= need[m]]


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (lead, member) that link. Leaders with many members are compared in several tasks."""
    pairs = stored(possible(pairs, sets), "shingle-possible-pairs")
    parts = pairs.groupBy("lead").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(parts, "lead").withColumn("part", F.pmod(F.xxhash64("member"), "parts")).select("lead", "part", "member")
    sent = dealt.select("lead", "part", "member", F.col("member").alias("set")).union(dealt.select("lead", "part", F.lit(None).cast("long"), "lead").distinct())
    together = sent.join(sets, "set").select("lead", "part", "member", "shingles")

    def run(batches):
        key, query, names, members = None, None, [], []

        def close():
            found = [names[i] for i in occur_often(query, members)] if members else []
            return pa.record_batch([pa.array([key[0]] * len(found), pa.int64()), pa.array(found, pa.int64())], names=["lead", "member"])

        for batch in batches:
            for lead, part, member, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (lead, part) != key:
                    if key is not None:
                        yield close()
                    key, query, names, members = (lead, part), None, [], []
                if member is None:
                    query = unpack_set(packed)
                elif not names or names[-1] != member:
                    names.append(member)
                    members.append(unpack_set(packed))
        if key is not None:
            yield close()

    together = together.repartition("lead", "part").sortWithinPartitions("lead", "part", F.col("member").asc_nulls_first())
    return together.mapInArrow(run, "lead long, member long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space, and A-Z count as a-z. ``component_id`` is the smallest
    doc_id that links reach. Texts without words (NULL, empty or blank) have no shingles and no links, so
    each is a component of its own; so is a row without an id, whose component is NULL. Rows that share an
    id are documents of their own with that id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    described = stored(describe_sets(docs), "shingle-sets")
    frequency = spark.sparkContext.broadcast(frequencies(described))
    known = described.where("counts is null").drop("counts")
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    met = stored(meetings(docs, frequency, max(32, math.ceil(total / 4 / BUCKET))), "shingle-meetings")
    lists = stored(with_sketches(distinct_lists(met), known), "shingle-lists")

    pairs = stored(candidates(lists, None), "shingle-pairs")
    groups = None
    if not pairs.isEmpty():
        sets = stored(whole_sets(docs, known, members(pairs)), "shingle-whole-sets")
        links = stored(verify(pairs, sets), "shingle-links")
        groups = stored(connected(links), "shingle-groups")
        others = stored(candidates(lists, groups).join(pairs, ["lead", "member"], "left_anti"), "shingle-pairs")
        if not others.isEmpty():
            # Sets of a long list may have had no candidate in their own block.
            new = stored(members(others).join(members(pairs), "set", "left_anti"), "shingle-new-sets")
            if not new.isEmpty():
                sets = sets.union(stored(whole_sets(docs, known, new), "shingle-whole-sets"))
            groups = stored(connected(links.union(verify(others, sets))), "shingle-groups")
    if groups is None:
        groups = spark.createDataFrame([], "id long, component long")
    grouped = known.drop("sketch").join(groups.withColumnRenamed("id", "set"), "set", "left").withColumn("group", F.coalesce("component", "set"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("lead", "member")).alias("set")).distinct()


def connected(links: DataFrame) -> DataFrame:
    return components(links.select(F.col("lead").alias("a"), F.col("member").alias("b")))


def distinct_lists(met: DataFrame) -> DataFrame:
    """shingle, the list's length n and set, with one shingle of all those that the same sets list."""
    kept = met.groupBy("n", "members", "sets").agg(F.min("shingle").alias("shingle"))
    return kept.select("shingle", "n", F.explode("sets").alias("set"))


def with_sketches(lists: DataFrame, known: DataFrame) -> DataFrame:
    sketches = known.where("set is not null").select("set", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["set"])
    return lists.join(sketches, "set").select("shingle", "n", "set", "size", "sketch")


def candidates(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Pairs (lead, member) of sets that list a common shingle and could link by their sketches.

    Without ``groups``, each set is paired with its list's leader and its nearest neighbour; the leader has
    the smallest hash, so similar sets mostly share it. With ``groups``, all pairs of sets in different ones
    follow. Long lists are dealt into blocks, and then each pair of blocks is compared by itself.
    """
    first = groups is None
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    lists = lists.withColumns({"order": F.xxhash64("set"), "own": F.pmod(F.xxhash64("set", F.lit(1)), blocks).cast("int")})
    if first:
        lists = lists.withColumns({"group": F.col("set"), "other": F.col("own")})
    else:
        lists = lists.join(groups.withColumnRenamed("id", "set"), "set", "left").withColumn("group", F.coalesce("component", "set"))
        open_ = lists.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
        lists = lists.join(open_, "shingle").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    lists = lists.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    key = ["shingle", "low", "high"]
    together = lists.select(*key, "own", "set", "size", "group", "sketch", "order").repartition(*key).sortWithinPartitions(*key, "order", "set")

    def run(batches):
        for rows in lists_of(batches):
            own, sets, sizes, group = (np.array(x, np.int64) for x in rows[3:7])
            sketches = np.frombuffer(b"".join(rows[7]), np.uint64).reshape(len(sets), -1)
            pairs = []
            for i in range(len(sets) if first else len(sets) - 1):
                at = slice(0 if first else i + 1, None)
                differ = np.bitwise_count(sketches[at] ^ sketches[i]).sum(1, dtype=np.int64)
                both = sizes[at] + sizes[i]
                need = needed(both, 0)
                close = (group[at] != group[i]) & (differ <= both - 2 * need) & (np.minimum(sizes[at], sizes[i]) >= need)
                if rows[1][0] != rows[2][0]:
                    close &= own[at] != own[i]  # each block's own pairs are compared by themselves
                near = np.flatnonzero(close)
                if first and len(near):
                    near = {int(near[np.argmin(differ[near])])} | ({0} if close[0] else set())
                pairs += [(min(i, j), max(i, j)) for j in (near if first else (near + i + 1).tolist())]
            if pairs:
                lead, member = np.unique(np.array(pairs), axis=0).T
                yield pa.record_batch([pa.array(sets[lead]), pa.array(sets[member])], names=["lead", "member"])

    return together.mapInArrow(run, "lead long, member long").distinct()


def lists_of(batches):
    """The columns of each list, or pair of blocks, whose rows follow each other."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:3] != key:
                if len(rows) > 1:
                    yield list(zip(*rows, strict=True))
                key, rows = row[:3], []
            rows.append(row)
    if len(rows) > 1:
        yield list(zip(*rows, strict=True))
