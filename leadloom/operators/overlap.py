"""Counting the members that sets have in common, for all pairs of sets at once.

The sets are dealt into groups, and each pair of groups is compared in a task of its own: one group's members are
sorted, so that those of the other find the sets they are in. A member row is sent once for each group and no row is
made for a pair of sets before its count is known, so members of very many sets cost no more shuffle than others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ids import with_sequential_ids
from leadloom.session import scratch_path

#: Members in a group of sets, and in one row of a set.
GROUP, ROW = 2_000_000, 50_000
#: Meetings of a member with a set that are counted at once.
STEP = 4_000_000


def shared_members(members: DataFrame, least: int) -> DataFrame:
    """set_a, set_b, shared, size_a and size_b for each pair set_a < set_b that shares ``least`` members or more.

    ``members`` has the distinct pairs of ``set``, a number, and ``member``, a text. Pairs of sets that share none are
    left out whatever ``least`` is.
    """
    spark, least = members.sparkSession, max(1, least)

    def stored(frame: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    members = stored(members.where("set is not null and member is not null").select(F.col("set").cast("long"), "member"), "set-members")
    sizes = members.groupBy("set").agg(F.count("*").alias("size")).where(F.col("size") >= least)
    large = members.join(sizes, "set")
    # Members of one set only are in no pair.
    numbers = with_sequential_ids(large.groupBy("member").count().where("count > 1").select("member"), ["member"], "number", 0)
    row = F.pmod("number", F.ceil(F.col("size") / ROW))
    rows = large.join(numbers, "member").groupBy("set", "size", row.alias("row")).agg(F.collect_list("number").alias("numbers"))
    rows = stored(rows.drop("row"), "set-rows")
    groups = math.ceil((rows.agg(F.sum(F.size("numbers"))).first()[0] or 0) / GROUP) + 3

    own, other = F.pmod(F.xxhash64("set"), F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    sent = rows.withColumn("group", own).withColumn("other", other)
    low, high = F.least("group", "other"), F.greatest("group", "other")
    task = (high * (high + 1) / 2 + low).cast("int")
    met = sent.select("set", "size", "numbers", (F.col("group") == low).alias("first"), (F.col("group") == high).alias("second"), task.alias("task"))
    met = met.repartitionById(groups * (groups + 1) // 2, F.col("task")).drop("task")
    return met.mapInArrow(count_shared(least), "set_a long, set_b long, shared long, size_a long, size_b long")


def count_shared(least: int):
    """A task's work: pairs of a set from the first group and one from the second."""

    def run(batches):
        sides = ([], [])
        for batch in batches:
            sets, sizes, numbers = (batch.column(i) for i in range(3))
            repeats = np.diff(numbers.offsets.to_numpy())
            owner, size = (np.repeat(x.to_numpy(), repeats) for x in (sets, sizes))
            for side, which in zip(sides, (3, 4), strict=True):
                chosen = np.repeat(batch.column(which).to_numpy(zero_copy_only=False), repeats)
                side.append((owner[chosen], size[chosen], numbers.flatten().to_numpy()[chosen]))
        if not sides[0]:
            return
        (set_a, size_a, number_a), (set_b, size_b, number_b) = ([np.concatenate(x) for x in zip(*side, strict=True)] for side in sides)
        order = np.argsort(set_a, kind="stable")
        set_a, size_a, number_a = set_a[order], size_a[order], number_a[order]
        names_b, at, place_b = np.unique(set_b, return_index=True, return_inverse=True)
        size_b, order = size_b[at], np.argsort(number_b, kind="stable")
        number_b, place_b = number_b[order], place_b[order]
        start = np.searchsorted(number_b, number_a)
        length = np.searchsorted(number_b, number_a, "right") - start
        within = np.array_equal(np.unique(set_a), names_b)  # a group with itself: each pair would come twice
        bounds = np.append(np.flatnonzero(np.diff(set_a, prepend=set_a[:1] - 1)), len(set_a))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            counts = np.zeros(len(names_b), np.int64)
            done = np.cumsum(length[low:high])
            cuts = np.searchsorted(done, np.arange(STEP, done[-1], STEP))
            for part in np.split(np.arange(low, high), cuts):
                n = length[part]
                places = np.repeat(start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                counts += np.bincount(place_b[places], minlength=len(names_b))
            name = set_a[low]
            found = np.flatnonzero((counts >= least) & ((names_b > name) | (not within)))
            if len(found):
                pair = np.stack([np.full(len(found), name), names_b[found]]), np.stack([np.full(len(found), size_a[low]), size_b[found]])
                swap = (pair[0][0] > pair[0][1]).astype(int)
                each = np.arange(len(found))
                columns = pair[0][swap, each], pair[0][1 - swap, each], counts[found], pair[1][swap, each], pair[1][1 - swap, each]
                yield pa.record_batch([pa.array(x) for x in columns], names=["set_a", "set_b", "shared", "size_a", "size_b"])

    return run
