"""Shards of equal size that keep linked documents together.

Balanced label propagation: linked documents start in arbitrary shards. In each round every group of linked
documents tells its members how many of them are in each shard, and members move to the shard with most
neighbours, as long as that has room. Rounds are joins of small rows (no texts) and end when nobody moves.
Documents without links then fill the room that is left, which makes all shards equally large.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import hot_keys, meet, stored
from leadloom.operators.ids import with_sequential_ids

SHARDS = 40
ROUNDS = 10
#: How far linked documents may exceed a shard's quota between rounds; the last step undoes it.
SLACK = 0.1


def by_shard(values: list[int], shard: str) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard) + 1)


def per_shard(rows: DataFrame, shard: str, shards: int) -> list[int]:
    counts = {r[shard]: r["count"] for r in rows.groupBy(shard).count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def propagate(members: DataFrame, hot: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """The shard of every row in ``members`` (row, group) after at most ``rounds`` rounds."""
    shards = len(quotas)
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    at = stored(members.select("row").distinct().select("row", start.alias("shard")), "shard-labels")
    for _ in range(rounds):
        there = per_shard(at, "shard", shards)
        room = [int(q * (1 + SLACK)) + 1 - n for q, n in zip(quotas, there, strict=True)]
        # A hash settles equal numbers of neighbours, alike for all members and differently for each group.
        shares = members.join(at, "row").groupBy("group", "shard").agg(F.count("*").alias("n"))
        shares = shares.groupBy("group").agg(F.collect_list(F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard")).alias("shares"))
        offers = meet(members.join(at, "row"), shares, hot, "group")
        own = F.array_max(F.filter("shares", lambda s: s["shard"] == F.col("shard")))
        roomy = F.array(*[F.lit(r > 0) for r in room])
        best = F.array_max(F.filter("shares", lambda s: F.element_at(roomy, s["shard"] + 1)))
        wishes = offers.select("row", "group", own.alias("own"), best.alias("best")).groupBy("row").agg(
            F.max("own").alias("own"), F.max(F.struct("best", "group")).alias("to")
        )
        wishes = wishes.where("to.best > own").select("row", "to.best.shard", "to.best.n", "to.group")
        # Groups enter one after the other, the largest first, until the shard is full.
        queue = with_sequential_ids(wishes, [F.col("shard"), F.col("n").desc(), F.col("group"), F.col("row")], "place", 0)
        before = per_shard(queue, "shard", shards)
        if not sum(before):
            break
        last = [sum(before[:s]) + room[s] for s in range(shards)]
        moves = queue.where(F.col("place") <= by_shard(last, "shard")).select("row", F.col("shard").alias("to"))
        at = stored(at.join(moves, "row", "left").select("row", F.coalesce("to", "shard").alias("shard")), "shard-labels")
    return at


def shard_rows(rows: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` (the place there, gapless from 0) to ``rows``, which the column ``row``
    tells apart.

    ``links`` has ``row`` and ``group``: rows of a group are linked, and a row may be in several groups. The
    numbers of rows of any two shards differ by one at most. A group larger than a shard is treated as several
    of about a shard's size. Rows without links, groups of one and repeated links are fine; an empty table gives
    no rows.
    """
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    links = links.distinct()
    sizes = stored(links.groupBy("group").agg(F.count("*").alias("size")).where("size > 1"), "shard-groups")
    hot = hot_keys(sizes, "group", "size", total)
    parts = F.ceil(F.col("size") / max(1, total // shards))
    # xxhash64(group, part) names a part; a group of one part keeps all its members together.
    members = meet(links, sizes, hot, "group").select("row", F.xxhash64("group", F.pmod(F.xxhash64("row"), parts)).alias("group"))
    members = stored(members, "shard-links")
    hot = hot_keys(members.groupBy("group").count(), "group", "count", total)
    at = propagate(members, hot, quotas, rounds)

    # Members of one group stand together, so that a full shard sends away at most one part of a group.
    first_group = members.groupBy("row").agg(F.min("group").alias("group"))
    lined = with_sequential_ids(at.join(first_group, "row"), ["shard", "group", "row"], "place", 0)
    there = per_shard(lined, "shard", shards)
    last = [sum(there[:s]) + quotas[s] for s in range(shards)]
    stays = F.col("place") <= by_shard(last, "shard")
    settled = lined.where(stays).select("row", "shard")
    waiting = rows.select("row").join(settled, "row", "left_anti").join(lined.where(~stays).select("row", "place"), "row", "left")
    waiting = with_sequential_ids(waiting, [F.col("place").asc_nulls_last(), F.col("row")], "turn", -1)
    ends, room = [0], []
    for s in range(shards):
        if quotas[s] > there[s]:
            ends.append(ends[-1] + quotas[s] - there[s])
            room.append(s)
    if room:
        bucket = Bucketizer(splits=[*map(float, ends), float("inf")], inputCol="at", outputCol="bucket")
        waiting = bucket.transform(waiting.withColumn("at", F.col("turn").cast("double"))).withColumn("bucket", F.col("bucket").cast("int"))
        settled = settled.union(waiting.select("row", by_shard(room, "bucket").cast("int")))
    slots = with_sequential_ids(settled, ["shard", "row"], "slot", -1)
    starts = [sum(quotas[:s]) for s in range(shards)]
    return rows.join(slots.select("row", "shard", (F.col("slot") - by_shard(starts, "shard")).alias("slot")), "row")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document (doc_id, text; other columns are ignored).

    Documents with equal texts are linked. ``size`` is the text's bytes in UTF-8 plus 16. A NULL text is an
    empty one. Repeated rows and ids are documents of their own. The numbers of documents of any two shards
    differ by one at most. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    small = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    rows = stored(with_sequential_ids(small, ["doc_id", "group"], "row", 0), "shard-rows")
    return shard_rows(rows, rows.select("row", "group"), shards).select("doc_id", "size", "text_crc32", "shard", "slot")
