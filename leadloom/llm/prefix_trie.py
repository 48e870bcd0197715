"""The trie of conversation prefixes, with totals over each node's subtree.

Time-forward processing: nodes are sorted by level, the deepest first, and each passes its subtree's totals to
its parent through a priority queue, which hands them out when the parent's turn comes. Each task does so for
its own range of nodes. Totals for parents in other ranges, and those that a queue has no room for, go through
Spark's shuffle and are passed on in the next round, from shard root to shard root.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import hot_keys, meet, stored
from leadloom.session import checkpoint_root

#: Parents that a queue holds totals for; the farthest of more go to the next round.
QUEUED = 500_000
#: Odd multipliers of the two hashes that name a prefix.
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def power(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    out = np.ones(len(exponents), np.uint64)
    left = exponents.copy()
    with np.errstate(over="ignore"):
        while left.any():
            out[left & 1 == 1] *= base
            base = base * base
            left >>= 1
    return out


class Prefixes:
    """Depths and prefix hashes of turns that arrive in order, conversation after conversation.

    The hash of a prefix is the sum of its turns' hashes, each times a power of the base for its place, so a
    conversation can be cut anywhere and the sums of its parts put together.
    """

    def __init__(self, conversation=None, turns: int = 0, sums=(0, 0)):
        self.conversation, self.turns, self.sums = conversation, turns, [np.uint64(s) for s in sums]
        self.first, self.switched = None, False

    def feed(self, conversations: np.ndarray, hashes: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Each turn's depth, and the hashes with and without it."""
        n = len(conversations)
        new = np.concatenate([[conversations[0] != self.conversation], conversations[1:] != conversations[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        goes_on = start < 0
        depth = np.where(goes_on, self.turns + np.arange(n), np.arange(n) - start)
        after, before = [], []
        for i, values in enumerate(hashes):
            terms = values.view(np.uint64) * power(BASES[i], depth)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            sums = sums[1:] - sums[np.maximum(start, 0)]
            sums[goes_on] += self.sums[i]
            after.append(sums)
            before.append(sums - terms)
            self.sums[i] = sums[-1]
        if self.first is None:
            self.first = conversations[0]
        self.switched |= bool(conversations[-1] != self.first)
        self.conversation, self.turns = conversations[-1], int(depth[-1]) + 1
        return depth + 1, after, before


def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    return batch.column(0).to_numpy(), [batch.column(1).to_numpy(), batch.column(2).to_numpy()]


def names(hashes: list[np.ndarray]) -> pa.Array:
    """Both hashes of each prefix as one binary value."""
    data = np.ascontiguousarray(np.stack(hashes, axis=1))
    offsets = np.arange(0, 16 * len(data) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def with_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent and chars of every turn; ``node`` names the prefix that ends with it.

    Turns are sorted over all tasks, so a long conversation may lie in several. What the earlier ones hold of
    it is one small row a task.
    """
    checkpoint_root(turns.sparkSession)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("h1")]
    lined = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    lined = lined.select("conv_id", "h1", "h2", "chars", F.spark_partition_id().alias("part")).checkpoint()

    def last_conversation(batches):
        prefixes, part = Prefixes(), None
        for batch in batches:
            if batch.num_rows:
                part = batch.column(3)[0].as_py()
                prefixes.feed(*columns(batch))
        if part is not None:
            row = [part, int(prefixes.first), int(prefixes.conversation), prefixes.switched, prefixes.turns, *map(int, prefixes.sums)]
            yield pa.RecordBatch.from_pylist([dict(zip(["part", "first", "last", "switched", "turns", "s1", "s2"], [*row[:5], str(row[5]), str(row[6])], strict=True))])

    ends = lined.select("conv_id", "h1", "h2", "part").mapInArrow(last_conversation, "part long, first long, last long, switched boolean, turns long, s1 string, s2 string")
    carried, state = {}, (None, 0, (0, 0))
    for end in sorted(ends.collect()):
        carried[end["part"]] = state
        turns_here, sums = end["turns"], (int(end["s1"]), int(end["s2"]))
        if end["first"] == state[0] and not end["switched"]:  # all of it continues the same conversation
            sums = tuple((old + pow(int(base), state[1], 1 << 64) * new) % (1 << 64) for old, base, new in zip(state[2], BASES, sums, strict=True))
            turns_here += state[1]
        state = (end["last"], turns_here, sums)

    def run(batches):
        prefixes = None
        for batch in batches:
            if batch.num_rows:
                prefixes = prefixes or Prefixes(*carried[batch.column(3)[0].as_py()])
                depth, after, before = prefixes.feed(*columns(batch))
                yield pa.record_batch([batch.column(0), pa.array(depth), names(after), names(before), batch.column(4)], names=["conv_id", "depth", "node", "parent", "chars"])

    return lined.select("conv_id", "h1", "h2", "part", "chars").mapInArrow(run, "conv_id long, depth long, node binary, parent binary, chars long")


def pass_upwards(nodes: DataFrame, queued: int) -> DataFrame:
    """One round over ``nodes`` (conv_id, depth, parent_conv_id, leaves, saved), where a node's own amounts are given.

    Returns conv_id, depth, leaves, saved: subtree totals within the node's range of nodes, or, where ``sent``,
    amounts for a node that lies elsewhere.
    """

    def run(batches):
        waiting, queue = {}, []

        def send(key):
            return (key[1], -key[0], *waiting.pop(key), True)

        for batch in batches:
            out = []
            for conv_id, depth, parent, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                here = (-depth, conv_id)
                while queue and queue[0] < here:
                    out.append(send(heapq.heappop(queue)))
                if queue and queue[0] == here:
                    more = waiting.pop(heapq.heappop(queue))
                    leaves, saved = leaves + more[0], saved + more[1]
                if not leaves and not saved:
                    continue
                out.append((conv_id, depth, leaves, saved, False))
                if parent is None:
                    continue
                above = (1 - depth, parent)
                if above in waiting:
                    old = waiting[above]
                    waiting[above] = (old[0] + leaves, old[1] + saved)
                else:
                    waiting[above] = (leaves, saved)
                    heapq.heappush(queue, above)
                    if len(queue) > queued:
                        queue.sort()
                        out += map(send, queue[queued // 2 :])
                        del queue[queued // 2 :]
            yield totals(out)
        yield totals([send(key) for key in queue])

    order = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions(F.col("depth").desc(), "conv_id")
    return order.select("conv_id", "depth", "parent_conv_id", "leaves", "saved").mapInArrow(run, "conv_id long, depth long, leaves long, saved long, sent boolean")


def totals(rows: list[tuple]) -> pa.RecordBatch:
    parts = zip(*rows, strict=True) if rows else [()] * 5
    kinds = [pa.int64()] * 4 + [pa.bool_()]
    return pa.record_batch([pa.array(p, k) for p, k in zip(parts, kinds, strict=True)], names=["conv_id", "depth", "leaves", "saved", "sent"])


def subtree_totals(nodes: DataFrame, queued: int = QUEUED) -> DataFrame:
    """``leaves`` and ``saved`` of each node summed over its subtree, per conv_id and depth."""
    work, found = nodes, None
    while True:
        out = stored(pass_upwards(work, queued), "subtree-totals")
        found = out if found is None else found.union(out)
        mail = stored(out.where("sent").groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "totals-sent")
        if mail.isEmpty():
            break
        # Only the addressed nodes, and those above them that bear the same conversation's name, go on.
        lowest = mail.groupBy("conv_id").agg(F.max("depth").alias("lowest"))
        above = nodes.drop("leaves", "saved").join(lowest, "conv_id").where("depth <= lowest").drop("lowest")
        work = above.join(mail, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    return found.where("not sent").groupBy("conv_id", "depth").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's comma-joined ``conv_id`` in ascending order, read as a stream of sorted rows."""

    def run(batches):
        node, digest = None, None
        for batch in batches:
            out = []
            for name, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name == node:
                    digest.update(b",%d" % conv_id)
                else:
                    if node is not None:
                        out.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(b"%d" % conv_id)
            yield pa.record_batch([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, queued: int = QUEUED) -> DataFrame:
    """The nodes of the trie that holds every conversation's turns, from the root (depth 0) on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by ``turn``, NULL first;
    those with equal numbers have an arbitrary but fixed order. A NULL role or text is an empty one, and rows
    without a conv_id belong to no conversation. ``conversations`` may list further conv_ids, which may have no turns.
    A repeated row is a turn of its own. Without conversations there are no nodes.

    Conversations that begin with a node's turns are its members. Columns: conv_id (the smallest member), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens (what the
    subtree saves: members beyond the first, times the characters of the node's last text) and ends_sha256 (of the
    ids of members that end there, ascending and joined by commas).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, F.lit("|"), role).alias("h2"), F.char_length(text).cast("long").alias("chars"),
    )
    members = stored(with_prefixes(known), "turn-prefixes")
    root = F.lit(bytes(16))
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = last.select("conv_id", "last.node")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ids.join(ends, "conv_id", "full").select("conv_id", F.coalesce("node", root).alias("node"))
    ends = stored(ends, "conversation-ends")

    roots = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"))
    nodes = members.unionByName(roots).groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    children = stored(children, "trie-children")
    hot = hot_keys(children, "node", "n_children", nodes.count()).withColumnRenamed("node", "parent")
    parents = nodes.join(children, "node", "left_semi").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = meet(nodes, parents, hot, "parent").unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    nodes = below.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = stored(
        nodes.select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "trie-nodes",
    )
    sums = subtree_totals(nodes.select("conv_id", "depth", "parent_conv_id", "leaves", "saved"), queued)
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.join(sums, ["conv_id", "depth"]).join(digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
