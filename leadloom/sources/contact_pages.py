"""Assembly of landed CRM contact pages into contact snapshots.

Offset-paged lists are read in page order from page 1 and stop where the source stops. Cursor-paged
lists form a linked chain of pages per snapshot, which is ranked by pointer doubling: O(log n)
rounds of joins, so no snapshot's chain is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.schemas import CONTACT_PROPERTIES
from leadloom.session import checkpoint_root
from leadloom.sources.paging import first_missing_page, list_pages


def _signature(status, body):
    return F.sha2(F.concat_ws("\u0001", status.cast("string"), F.coalesce(F.to_json(body), F.lit("null"))), 256)


def _pick_landing(landings: DataFrame, keys: list[str]) -> DataFrame:
    """One landing per page: identical copies count once; of differing copies a 200 one wins."""
    distinct = landings.dropDuplicates([*keys, "signature"])
    choice = F.max_by(
        F.struct(*[c for c in distinct.columns if c not in keys]),
        F.struct((F.col("status_code") == 200).alias("ok"), F.col("signature")),
    )
    return distinct.groupBy(*keys).agg(choice.alias("_p")).select(*keys, "_p.*")


def list_snapshot_pages(pages: DataFrame) -> DataFrame:
    """Per snapshot: how many pages are kept, contacts on them, and whether a failure cut it short.

    The scan keeps pages 1, 2, ... and stops before the first missing or non-200 page, or after the
    first page without a non-NULL ``vid-offset`` and a TRUE ``has-more``.
    Columns: snapshot_id, pages_kept, contacts, truncated, stop_status_code.
    """
    body = F.col("body")
    landings = pages.filter(F.col("page_number") >= 1).select(
        "snapshot_id",
        "page_number",
        "status_code",
        _signature(F.col("status_code"), body).alias("signature"),
        (body.getField("vid-offset").isNotNull() & F.coalesce(body.getField("has-more"), F.lit(False))).alias("more"),
        F.coalesce(F.size(body["contacts"]), F.lit(0)).alias("n_contacts"),
    )
    # The per-page metadata is small and read four times below: materialise it once.
    checkpoint_root(pages.sparkSession)
    chosen = _pick_landing(landings, ["snapshot_id", "page_number"]).checkpoint(eager=True)
    gaps = first_missing_page(chosen, ["snapshot_id"])
    per_snap = (
        chosen.groupBy("snapshot_id")
        .agg(
            F.min(F.when(F.col("status_code") != 200, F.col("page_number"))).alias("first_failed"),
            F.min(F.when((F.col("status_code") == 200) & ~F.col("more"), F.col("page_number"))).alias("first_end"),
        )
        .join(gaps, "snapshot_id")
    )
    bad = F.least(F.col("first_missing"), F.coalesce(F.col("first_failed"), F.col("first_missing")))
    per_snap = per_snap.withColumn("_bad", bad).withColumn(
        "pages_kept", F.least(F.col("_bad") - 1, F.coalesce(F.col("first_end"), F.col("_bad"))).cast("int")
    ).withColumn("truncated", F.col("first_end").isNull() | (F.col("first_end") > F.col("_bad")))
    kept_counts = (
        list_pages(per_snap, ["snapshot_id"], "pages_kept")
        .join(chosen.select("snapshot_id", "page_number", "n_contacts"), ["snapshot_id", "page_number"])
        .groupBy("snapshot_id")
        .agg(F.sum("n_contacts").alias("contacts"))
    )
    stop_status = chosen.select("snapshot_id", F.col("page_number").alias("_bad"), F.col("status_code").alias("_st"))
    out = per_snap.join(kept_counts, "snapshot_id", "left").join(stop_status, ["snapshot_id", "_bad"], "left")
    return out.select(
        "snapshot_id",
        "pages_kept",
        F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        "truncated",
        F.when(F.col("truncated") & (F.col("_st") != 200), F.col("_st")).cast("int").alias("stop_status_code"),
    )


def assemble_list_contacts(pages: DataFrame, properties=CONTACT_PROPERTIES) -> DataFrame:
    """Contacts of the kept pages of each offset-paged snapshot, with flattened properties.

    Each page's landing is chosen first (repeated copies collapse map-side), then matched to the
    list of kept pages on (snapshot, page), so a very large snapshot spreads over many tasks.
    """
    kept = list_pages(list_snapshot_pages(pages), ["snapshot_id"], "pages_kept")
    landed = pages.filter(F.col("page_number") >= 1).select(
        "snapshot_id", "page_number", "status_code", _signature(F.col("status_code"), F.col("body")).alias("signature"), "body"
    )
    chosen = _pick_landing(landed, ["snapshot_id", "page_number"]).join(kept, ["snapshot_id", "page_number"])
    entry = F.col("entry")
    props = entry["properties"]
    return chosen.select(
        "snapshot_id", "page_number", F.posexplode(F.col("body")["contacts"]).alias("item_pos", "entry")
    ).select(
        "snapshot_id",
        "page_number",
        "item_pos",
        entry["vid"].alias("vid"),
        *[F.try_element_at(props, F.lit(p))["value"].alias(p) for p in properties],
    )


def _chain_positions(nodes: DataFrame) -> DataFrame:
    """Rank the pages reachable from each snapshot's first page.

    ``nodes``: snapshot_id, node (page key), ok (status 200), succ (key of the next page or NULL).
    Returns snapshot_id, node, page_seq for pages on the chain, stopping before a missing, failed
    or already visited page.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    ok_nodes = nodes.filter(F.col("ok")).select("snapshot_id", "node")
    # One step: from a node to its successor, only when the successor exists and is fine.
    jump = (
        nodes.filter(F.col("succ").isNotNull())
        .select("snapshot_id", "node", F.col("succ").alias("target"))
        .join(ok_nodes.withColumnRenamed("node", "target"), ["snapshot_id", "target"])
    )
    found = nodes.filter(F.col("ok") & F.col("is_head")).select("snapshot_id", "node", F.lit(1).alias("pos"))
    longest = nodes.groupBy("snapshot_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    step = 1
    for _ in range(rounds):
        reached = found.join(jump, ["snapshot_id", "node"]).select(
            "snapshot_id", F.col("target").alias("node"), (F.col("pos") + step).alias("pos")
        )
        found = found.unionByName(reached).checkpoint(eager=True)
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), (F.col("a.snapshot_id") == F.col("b.snapshot_id")) & (F.col("a.target") == F.col("b.node")))
            .select(F.col("a.snapshot_id"), F.col("a.node"), F.col("b.target"))
            .checkpoint(eager=True)
        )
        step *= 2
    first_seen = found.groupBy("snapshot_id", "node").agg(F.min("pos").alias("_first"))
    repeats = (
        found.join(first_seen, ["snapshot_id", "node"])
        .filter(F.col("pos") > F.col("_first"))
        .groupBy("snapshot_id")
        .agg(F.min("pos").alias("_cut"))
    )
    # Keep positions before the first repeat: list them per snapshot and match on (snapshot, pos),
    # so a very long chain is never filtered in one task.
    last = (
        found.groupBy("snapshot_id")
        .agg(F.max("pos").alias("_max"))
        .join(repeats, "snapshot_id", "left")
        .select("snapshot_id", F.coalesce(F.col("_cut") - 1, F.col("_max")).cast("int").alias("_last"))
    )
    kept = list_pages(last, ["snapshot_id"], "_last", name="pos")
    return found.withColumn("pos", F.col("pos").cast("int")).join(kept, ["snapshot_id", "pos"]).select(
        "snapshot_id", "node", F.col("pos").alias("page_seq")
    )


def assemble_all_contacts(pages: DataFrame, properties=CONTACT_PROPERTIES) -> DataFrame:
    """Contacts of each cursor-paged snapshot, following next-page cursors from the first page."""
    head_key = F.lit("\u0000first")
    node = F.coalesce(F.col("request_after"), head_key)
    nxt = F.col("body")["paging"]["next"]["after"]
    landings = pages.select(
        "snapshot_id",
        node.alias("node"),
        "status_code",
        _signature(F.col("status_code"), F.col("body")).alias("signature"),
        "body",
    )
    chosen = _pick_landing(landings, ["snapshot_id", "node"])
    nodes = chosen.select(
        "snapshot_id",
        "node",
        (F.col("status_code") == 200).alias("ok"),
        F.when(F.coalesce(nxt, F.lit("")) != "", nxt).alias("succ"),
        (F.col("node") == head_key).alias("is_head"),
    )
    chain = _chain_positions(nodes)
    entry = F.col("entry")
    props = entry["properties"]
    prop_cols = [
        (entry["id"] if p == "id" else F.try_element_at(props, F.lit(p))).alias(p) for p in ("id", *properties)
    ]
    return (
        chosen.join(chain, ["snapshot_id", "node"])
        .select("snapshot_id", "page_seq", F.posexplode(F.col("body")["results"]).alias("item_pos", "entry"))
        .select("snapshot_id", "page_seq", "item_pos", *prop_cols)
    )


def latest_per_vid(contacts: DataFrame) -> DataFrame:
    """Within a snapshot, the last row of each vid by (page_number, item_pos)."""
    cols = [c for c in contacts.columns if c not in ("snapshot_id", "vid")]
    last = F.max_by(F.struct(*cols), F.struct("page_number", "item_pos"))
    return contacts.groupBy("snapshot_id", "vid").agg(last.alias("_r")).select("snapshot_id", "vid", "_r.*")


def snapshot_changes(contacts: DataFrame, snapshot_a, snapshot_b, properties=CONTACT_PROPERTIES) -> DataFrame:
    """Contacts added, removed or changed between two assembled snapshots."""
    latest = latest_per_vid(contacts)
    a = latest.filter(F.col("snapshot_id") == F.lit(snapshot_a)).select(
        "vid", *[F.col(p).alias(f"a_{p}") for p in properties], F.lit(True).alias("_in_a")
    )
    b = latest.filter(F.col("snapshot_id") == F.lit(snapshot_b)).select(
        "vid", *[F.col(p).alias(f"b_{p}") for p in properties], F.lit(True).alias("_in_b")
    )
    both = a.join(b, "vid", "full_outer")
    names = sorted(properties)
    diff = F.filter(
        F.array(*[F.when(~F.col(f"a_{p}").eqNullSafe(F.col(f"b_{p}")), F.lit(p)) for p in names]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.size(diff) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return both.select(
        "vid", change.alias("change"), F.when(change == "changed", diff).otherwise(empty).alias("fields")
    ).filter(F.col("change").isNotNull())


def newest_complete_snapshot(pages: DataFrame) -> int | None:
    """The highest id of a list snapshot that no failed or missing page cut short."""
    return list_snapshot_pages(pages).where(~F.col("truncated")).agg(F.max("snapshot_id")).first()[0]


def snapshot_contacts(pages: DataFrame, snapshot_id: int | None) -> tuple[DataFrame, DataFrame]:
    """The contacts of one list snapshot, one row per vid, and its entries without a vid.

    Where a vid repeats, its last entry counts as a whole. Without a snapshot both are empty.
    """
    found = assemble_list_contacts(pages.where(F.col("snapshot_id") == F.lit(snapshot_id)))
    contacts = latest_per_vid(found.where("vid is not null")).select("vid", *CONTACT_PROPERTIES)
    return contacts, found.where("vid is null")
