"""Helpers for numbered pages landed as one row per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_missing_page(present: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the smallest page number >= 1 that did not land.

    ``present`` holds one row per landed (keys, page_number) with page_number >= 1. The answer is
    1 when page 1 is absent, else the smallest p + 1 (p present) that is not present itself. The
    successor test is an anti-join on (keys, page) and the rest are per-key aggregates that combine
    map-side, so a key with very many pages is spread over many tasks and never gathered into one.
    """
    pages = present.select(*keys, "page_number")
    gaps = (
        pages.select(*keys, (F.col("page_number") + 1).alias("page_number"))
        .join(pages, [*keys, "page_number"], "left_anti")
        .groupBy(*keys)
        .agg(F.min("page_number").alias("_gap"))
    )
    has_first = pages.groupBy(*keys).agg(F.max((F.col("page_number") == 1).cast("int")).alias("_has_first"))
    return has_first.join(gaps, keys, "left").select(
        *keys, F.when(F.col("_has_first") == 1, F.col("_gap")).otherwise(F.lit(1)).alias("first_missing")
    )


# Page lists are generated in chunks of this many pages, spread over tasks, so that a key with
# very many pages is never listed by one task.
PAGE_CHUNK = 10_000


def list_pages(frame: DataFrame, keys: list[str], last: str, *extra: str, name: str = "page_number",
               chunk: int | None = None) -> DataFrame:
    """One row per page 1..``last`` of every row of ``frame``, with the row's ``extra`` columns.

    Rows with a NULL or non-positive ``last`` list nothing. The pages are listed in chunks spread
    over tasks, so the result can be joined to page rows on (keys, page) without any step that
    handles all pages of one key in one task.
    """
    size = int(chunk or PAGE_CHUNK)
    rows = frame.filter(F.col(last) >= 1).select(*keys, F.col(last).alias("_last"), *extra)
    last_chunk = F.floor((F.col("_last") - 1) / size).cast("int")
    chunks = rows.select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
    low = F.col("_chunk") * size + 1
    high = F.least(F.col("_last"), (F.col("_chunk") + 1) * size)
    return chunks.repartition(*keys, "_chunk").select(*keys, F.explode(F.sequence(low, high)).alias(name), *extra)
