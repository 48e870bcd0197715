"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with a larger share of the rows than this counts as hot; 1 / HOT_SHARE of them exist at most.
HOT_SHARE = 1e-4
#: Keys with fewer rows than this never do.
HOT_ROWS = 1000


def hot_keys(counts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Keys whose ``count`` is a large share of ``total`` rows. There are few of them, so they can be broadcast."""
    return counts.where(F.col(count) > max(HOT_ROWS, HOT_SHARE * total)).select(key)


def join_unique(rows: DataFrame, groups: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the one row of ``groups`` that has their ``key``.

    The groups of ``hot`` keys are broadcast, so that their rows stay spread over all tasks.
    """
    few = F.broadcast(groups.join(F.broadcast(hot), key))
    others = rows.join(F.broadcast(hot), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(groups, key))


def spread_nulls(key: str, row_id: str):
    """The key as text; a NULL becomes a text of its own for each row, so that such rows meet nothing and don't
    gather in one task of an outer join."""
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("none:"), F.col(row_id).cast("string")))
