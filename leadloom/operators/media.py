"""Post media job: match queued posts to returned media and write media columns back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import strip_query
from leadloom.schemas import MEDIA_COLUMNS
from leadloom.sources.lookups import SUCCEEDED, latest_landing

MEDIA_FIELDS = ("media_type", "duration", "mime_type", "thumbnail", "video_url", "image_url")


def _when_any(flag_source: DataFrame) -> DataFrame:
    """A one-row frame that exists only when ``flag_source`` has a row (used as a semi-join gate)."""
    return flag_source.select(F.lit(1).alias("_gate")).limit(1)


def queue_outcomes(queue: DataFrame, details: DataFrame, decoded: DataFrame, media: DataFrame, merged: DataFrame) -> DataFrame:
    """One outcome per queued post: not_fetched, failed, rejected, updated, unmatched or unmarked."""
    landing = latest_landing(details, ["status"]).select(
        F.col("requested_url").alias("post_url"), F.col("fetched_at").alias("_fetched_at"), F.col("status").alias("_status")
    )
    invalid = (
        decoded.filter(~F.col("valid"))
        .select(F.col("requested_url").alias("post_url"), F.col("fetched_at").alias("_fetched_at"))
        .distinct()
        .withColumn("_rejected", F.lit(True))
    )
    matched = merged.filter(F.col("src_requested_url").isNotNull()).select("id").distinct().withColumn("_matched", F.lit(True))
    gate = _when_any(media)
    base = (
        queue.join(landing, "post_url", "left")
        .join(invalid, ["post_url", "_fetched_at"], "left")
        .join(matched, "id", "left")
        .withColumn("_gate", F.lit(1))
        .join(gate.withColumn("_any_media", F.lit(True)), "_gate", "left")
    )
    outcome = (
        F.when(F.col("_status").isNull(), F.lit("not_fetched"))
        .when(F.col("_status") != SUCCEEDED, F.lit("failed"))
        .when(F.col("_rejected").isNotNull(), F.lit("rejected"))
        .when(F.col("_any_media").isNull(), F.lit("unmarked"))
        .when(F.col("_matched").isNotNull(), F.lit("updated"))
        .otherwise(F.lit("unmatched"))
    )
    return base.select("id", "post_url", outcome.alias("outcome"))


def merge_post_media(queue: DataFrame, details: DataFrame, decoded: DataFrame, media: DataFrame) -> DataFrame:
    """Queued posts with a good landing, left-joined to media rows on the query-stripped post URL.

    Only the post side loses its query string, so a media URL that carries one never matches.
    """
    landing = latest_landing(details, ["status"]).select(
        F.col("requested_url").alias("post_url"), F.col("fetched_at").alias("_fetched_at"), F.col("status").alias("_status")
    )
    invalid = decoded.filter(~F.col("valid")).select(
        F.col("requested_url").alias("post_url"), F.col("fetched_at").alias("_fetched_at")
    ).distinct()
    good = (
        queue.join(landing.filter(F.col("_status") == SUCCEEDED), "post_url")
        .join(invalid, ["post_url", "_fetched_at"], "left_anti")
        .select("id", "post_url", strip_query("post_url").alias("_key"))
    )
    right = media.select(
        F.col("post_url").alias("_key"),
        F.col("requested_url").alias("src_requested_url"),
        F.col("fetched_at").alias("src_fetched_at"),
        F.col("item_pos").alias("src_item_pos"),
        *MEDIA_FIELDS,
    )
    return good.join(right, "_key", "left").select(
        "id", "post_url", "src_requested_url", "src_fetched_at", "src_item_pos", *MEDIA_FIELDS
    )


def apply_media_updates(posts: DataFrame, merged: DataFrame, media: DataFrame, as_of: str) -> DataFrame:
    """Media columns and enrichment flags of every post a merged row writes, siblings included.

    Each merged row writes to all posts sharing its stripped URL, NULLs included; the last row by
    (queued post id, source fetch time, source item position), NULL sources first, wins. Nothing
    is written when no media came back at all.
    """
    earliest = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    order = F.struct(
        F.col("id"), F.coalesce(F.col("src_fetched_at"), earliest), F.coalesce(F.col("src_item_pos"), F.lit(-1))
    )
    last = (
        merged.filter(F.col("post_url").isNotNull())
        .withColumn("_key", strip_query("post_url"))
        .groupBy("_key")
        .agg(F.max_by(F.struct(*MEDIA_FIELDS), order).alias("_m"))
    )
    gated = last.withColumn("_gate", F.lit(1)).join(_when_any(media), "_gate", "left_semi")
    targets = posts.filter(F.col("post_url").isNotNull()).select("id", "post_url", strip_query("post_url").alias("_key"))
    return targets.join(gated, "_key").select(
        "id",
        "post_url",
        F.col("_m.media_type").alias("media_type"),
        F.col("_m.duration").cast("float").alias("duration"),
        F.col("_m.mime_type").alias("mime_type"),
        F.col("_m.thumbnail").alias("thumbnail"),
        F.col("_m.video_url").alias("video_url"),
        F.col("_m.image_url").alias("image_url"),
        F.lit(True).alias("enriched"),
        F.lit(as_of).cast("timestamp_ntz").alias("enriched_time"),
    )


def next_posts_with_media(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole posts table with media updates applied; other rows and columns unchanged."""
    changed = (*MEDIA_COLUMNS, "enriched", "enriched_time")
    upd = updates.select("id", *[F.col(c).alias(f"_u_{c}") for c in changed], F.lit(True).alias("_hit"))
    merged = posts.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in posts.columns]
    )


def media_outcome_counts(outcomes: DataFrame, merged: DataFrame, updates: DataFrame) -> DataFrame:
    """One-row report of a media run."""
    tagged = (
        outcomes.select(F.col("outcome").alias("tag"), F.lit(True).alias("flag"))
        .unionByName(merged.select(F.lit("merged").alias("tag"), F.col("src_requested_url").isNotNull().alias("flag")))
        .unionByName(updates.select(F.lit("written").alias("tag"), F.lit(True).alias("flag")))
    )
    tag = F.col("tag")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    names = ("not_fetched", "failed", "rejected", "unmatched", "updated", "unmarked")
    return tagged.agg(
        n(tag.isin(*names)).alias("queued"),
        *[n(tag == x).alias(x) for x in names],
        n(tag == "merged").alias("merged_rows"),
        n((tag == "merged") & F.col("flag")).alias("matched_rows"),
        n(tag == "written").alias("posts_written"),
    )
