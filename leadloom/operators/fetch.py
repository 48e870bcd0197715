"""Calls to an outside service, one per distinct key, landed as a table.

The service is a user-supplied function. It runs on executors inside ``mapInPandas`` over the
distinct keys, spread over ``partitions`` tasks, so the calls scale out with the cluster and nothing
passes through the driver. The replies are written once to ``target`` and read back: a recomputed
partition never calls the service again, and a call that raises or returns items of another shape becomes a row with status 'FAILED'
instead of failing the job. The landed rows have the shape of the other landed lookup tables
(requested URL, status, fetch time, items), so the jobs read them like any other landing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"
#: Pages that a task holds before it hands them on.
HELD_PAGES = 20

Fetch = Callable[[str], "tuple[str, list | None]"]
#: Items of one page (from 1) of a URL's list.
PageProvider = Callable[[str, int], list]


def landed_schema(item_ddl: str) -> str:
    """Schema of a landed lookup table whose items have the type ``item_ddl``."""
    return f"requested_url STRING, status STRING, fetched_at TIMESTAMP_NTZ, items ARRAY<{item_ddl}>"


def fetch_by_key(keys: DataFrame, fetch: Fetch, item_ddl: str, target: str, partitions: int | None = None) -> DataFrame:
    """Call ``fetch(key)`` once per distinct non-empty key of ``keys``' first column and land the replies.

    ``fetch`` returns ``(status, items)``, items being a list of dicts shaped like ``item_ddl`` (or
    None). Returns the landed table as read back from ``target``, which must not exist yet.
    """
    spark = keys.sparkSession
    key = F.col(keys.columns[0]).cast("string")
    distinct = keys.select(key.alias("requested_url")).filter(key.isNotNull() & (key != "")).distinct()
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    schema = landed_schema(item_ddl)
    shape = to_arrow_type(spark.createDataFrame([], schema).schema["items"].dataType)

    def call(batches):
        for pdf in batches:
            rows = []
            for url in pdf["requested_url"]:
                try:
                    status, items = fetch(url)
                    pa.array([items], shape)  # a reply of another shape is a failed one
                    pa.array([status], pa.string())
                except Exception:
                    status, items = FAILED, None
                rows.append((url, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), items))
            yield pd.DataFrame(rows, columns=["requested_url", "status", "fetched_at", "items"])

    distinct.repartition(n, "requested_url").mapInPandas(call, schema).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


def fetch_pages(
    batches: DataFrame, provider: PageProvider, item_ddl: str, target: str, page_size: int = 100, partitions: int | None = None
) -> DataFrame:
    """Fetch all pages of each batch's list (batch_id, requested_url) and land them at ``target``.

    Pages are requested one after the other, up to the first with fewer than ``page_size`` items. A request that
    raises, or returns items of another shape, lands as a row with status 'FAILED' and ends its own batch only.
    Each task hands its pages on as it goes, so a long list needs no more memory than a short one. It takes batches with
    neighbouring numbers in their order, so a provider that keeps lists in that order can read them in one go.
    """
    spark = batches.sparkSession
    schema = f"batch_id BIGINT, requested_url STRING, page_number INT, status STRING, fetched_at TIMESTAMP_NTZ, items ARRAY<{item_ddl}>"
    shape = to_arrow_type(spark.createDataFrame([], schema).schema["items"].dataType)
    columns = ["batch_id", "requested_url", "page_number", "status", "fetched_at", "items"]

    def pages(batch_id, url):
        number, more = 1, True
        while more:
            try:
                items = list(provider(url, number))
                pa.array([items], shape)
                status, more = SUCCEEDED, len(items) >= page_size
            except Exception:
                status, items, more = FAILED, None, False
            yield batch_id, url, number, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), items
            number += 1

    def call(frames):
        held = []
        for frame in frames:
            for batch_id, url in zip(frame["batch_id"], frame["requested_url"], strict=True):
                for page in pages(batch_id, url):
                    held.append(page)
                    if len(held) == HELD_PAGES:
                        yield pd.DataFrame(held, columns=columns)
                        held = []
        yield pd.DataFrame(held, columns=columns)

    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    spread = batches.select("batch_id", "requested_url").repartitionByRange(n, "batch_id").sortWithinPartitions("batch_id")
    spread.mapInPandas(call, schema).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)
