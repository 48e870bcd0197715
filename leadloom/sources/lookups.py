"""Landed per-URL lookups: post details (media) and person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.literals import decode_post_items

SUCCEEDED = "SUCCEEDED"


def latest_landing(landed: DataFrame, cols: list[str]) -> DataFrame:
    """The latest landing (by ``fetched_at``) of each requested URL, with the given columns."""
    pick = F.max_by(F.struct("fetched_at", *cols), F.struct("fetched_at", *cols))
    return landed.groupBy("requested_url").agg(pick.alias("_l")).select("requested_url", "_l.*")


def decode_post_details(details: DataFrame) -> DataFrame:
    """Items of successful lookups that landed as Python-literal text, with a validity flag."""
    text_rows = details.filter(
        (F.col("status") == SUCCEEDED) & F.col("items").isNull() & F.col("items_text").isNotNull()
    ).select("requested_url", "fetched_at", decode_post_items(F.col("items_text")).alias("d"))
    unparsable = F.array(
        F.struct(
            F.lit(None).cast("int").alias("item_pos"),
            F.lit(None).cast("string").alias("post_url"),
            F.lit(None).cast("array<struct<type:string,duration:double,mime_type:string,thumbnail:string,video_url:string,url:string>>").alias("media"),
            F.lit(False).alias("valid"),
        )
    )
    rows = F.when(F.col("d.ok"), F.col("d.items")).otherwise(unparsable)
    return text_rows.select("requested_url", "fetched_at", F.explode(rows).alias("i")).select(
        "requested_url", "fetched_at", "i.item_pos", "i.post_url", "i.media", "i.valid"
    )


def post_media_items(details: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every returned post-detail item (structured, or decoded and valid) with its media list."""
    structured = details.filter((F.col("status") == SUCCEEDED) & F.col("items").isNotNull()).select(
        "requested_url", "fetched_at", F.posexplode("items").alias("item_pos", "i")
    ).select("requested_url", "fetched_at", "item_pos", F.col("i.post.url").alias("post_url"), F.col("i.media").alias("media"))
    valid = decoded.filter(F.col("valid")).select("requested_url", "fetched_at", "item_pos", "post_url", "media")
    return structured.unionByName(valid)


def extract_post_media(items: DataFrame) -> DataFrame:
    """One media record per item from its first media entry, with fields chosen by media type."""
    m = F.get(F.col("media"), 0)
    is_video = m["type"] == F.lit("video")
    is_image = m["type"] == F.lit("image")
    return items.select(
        "requested_url",
        "fetched_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        "post_url",
        m["type"].alias("media_type"),
        F.when(is_video, m["duration"]).alias("duration"),
        F.when(is_video, m["mime_type"]).alias("mime_type"),
        F.when(is_video, m["thumbnail"]).alias("thumbnail"),
        F.when(is_video, m["video_url"]).alias("video_url"),
        F.when(is_image, m["url"]).alias("image_url"),
    )


def extract_current_job(profiles: DataFrame) -> DataFrame:
    """Current company and title from each successful profile lookup.

    Only the first item counts. The job is the first experience entry marked current, else the
    first entry. The company is the profile's current company unless that is NULL or '' and a job
    exists, in which case the job's company is used.
    """
    first = F.get(F.col("items"), 0)
    jobs = first["experience"]
    job = F.coalesce(F.get(F.filter(jobs, lambda j: j["is_current"] == F.lit(True)), 0), F.get(jobs, 0))
    current = first["basic_info"]["current_company"]
    has_job = job.isNotNull()
    company = F.when((current.isNull() | (current == "")) & has_job, job["company"]).otherwise(current)
    return profiles.filter(F.col("status") == SUCCEEDED).select(
        "requested_url", "fetched_at", company.alias("company"), job["title"].alias("title")
    )
