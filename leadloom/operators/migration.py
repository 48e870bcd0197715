"""One-time migration of enriched legacy engager rows into the CRM, and legacy profile backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import is_blank_or_null, url_key
from leadloom.sources.lookups import SUCCEEDED, extract_current_job, latest_landing

LEGACY_FIELDS = ("linkedin_url", "company", "title", "engager_audience", "engager_bucketed_position")
# CRM property <- (legacy column in a match row, CRM column in a match row)
MIGRATED = (
    ("company", "company_rds", "company_hs"),
    ("jobtitle", "title", "jobtitle"),
    ("engager_audience", "engager_audience_rds", "engager_audience_hs"),
    ("engager_bucketed_position", "engager_bucketed_position_rds", "engager_bucketed_position_hs"),
)
MATCH_ORDER = ("linkedin_url", "company_rds", "title", "engager_audience_rds", "engager_bucketed_position_rds")
FAILED_MARK = "enrichment_failed"


def legacy_enriched_rows(legacy: DataFrame) -> DataFrame:
    """Distinct legacy tuples with a URL and a company, title or audience (position alone is not enough)."""
    return (
        legacy.filter(
            ~is_blank_or_null("linkedin_url")
            & (F.col("company").isNotNull() | F.col("title").isNotNull() | F.col("engager_audience").isNotNull())
        )
        .select(*LEGACY_FIELDS)
        .distinct()
    )


def match_legacy_contacts(contacts: DataFrame, rows: DataFrame) -> DataFrame:
    """Contacts paired with enriched legacy rows of the same URL key (many-to-many)."""
    hs = contacts.filter(F.col("hs_linkedin_url").isNotNull()).select(
        url_key("hs_linkedin_url").alias("_key"),
        "vid",
        "hs_linkedin_url",
        F.col("company").alias("company_hs"),
        "jobtitle",
        F.col("engager_audience").alias("engager_audience_hs"),
        F.col("engager_bucketed_position").alias("engager_bucketed_position_hs"),
    )
    rds = rows.select(
        url_key("linkedin_url").alias("_key"),
        "linkedin_url",
        F.col("company").alias("company_rds"),
        "title",
        F.col("engager_audience").alias("engager_audience_rds"),
        F.col("engager_bucketed_position").alias("engager_bucketed_position_rds"),
    )
    return hs.join(rds, "_key").drop("_key")


def diff_migration(matches: DataFrame) -> DataFrame:
    """Per match with a usable vid, the CRM fields its legacy values would overwrite ('' included)."""
    entries = []
    for prop, new, old in MIGRATED:
        n, o = F.col(new), F.col(old)
        entries += [F.lit(prop), F.when(n.isNotNull() & (o.isNull() | (n != o)), n)]
    changes = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return (
        matches.filter(F.col("vid").isNotNull() & (F.col("vid") != 0))
        .select("vid", *MATCH_ORDER, changes.alias("changes"))
        .filter(F.size("changes") > 0)
    )


def migration_patches(diffs: DataFrame) -> DataFrame:
    """One merged patch per contact: per property the last differing value in legacy-value order."""
    order = F.struct(*[F.col(c) for c in MATCH_ORDER])
    merged = []
    for prop, _new, _old in MIGRATED:
        has = F.map_contains_key(F.col("changes"), F.lit(prop))
        merged.append(F.max_by(F.col("changes")[prop], F.when(has, order)).alias(prop))
    grouped = diffs.groupBy("vid").agg(F.count(F.lit(1)).alias("requests"), *merged)
    entries = []
    for prop, _new, _old in MIGRATED:
        entries += [F.lit(prop), F.col(prop)]
    props = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return grouped.select(
        F.concat(F.lit("update:"), F.col("vid").cast("string")).alias("request_key"),
        F.lit("update").alias("action"),
        "vid",
        props.alias("properties"),
        "requests",
    )


def unenriched_profiles(legacy: DataFrame) -> DataFrame:
    """Distinct raw legacy URLs whose row still lacks a company or title."""
    return (
        legacy.filter(~is_blank_or_null("linkedin_url") & (is_blank_or_null("company") | is_blank_or_null("title")))
        .select("linkedin_url")
        .distinct()
    )


def mark_failed_lookups(urls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Company and title per looked-up URL; a failed latest lookup marks both as failed."""
    latest = latest_landing(profiles, ["status"]).select(
        F.col("requested_url").alias("linkedin_url"), F.col("fetched_at").alias("_f"), F.col("status").alias("_s")
    )
    jobs = extract_current_job(profiles).select(
        F.col("requested_url").alias("linkedin_url"), F.col("fetched_at").alias("_f"), "company", "title"
    ).dropDuplicates(["linkedin_url", "_f"])
    found = F.col("_s") == SUCCEEDED
    return (
        urls.join(latest, "linkedin_url")
        .join(jobs, ["linkedin_url", "_f"], "left")
        .select(
            "linkedin_url",
            F.when(found, F.col("company")).otherwise(F.lit(FAILED_MARK)).alias("company"),
            F.when(found, F.col("title")).otherwise(F.lit(FAILED_MARK)).alias("title"),
            F.when(found, F.lit("found")).otherwise(F.lit("failed")).alias("outcome"),
        )
    )


def bulk_update_legacy(legacy: DataFrame, marks: DataFrame) -> DataFrame:
    """Legacy rows whose URL (exact text) has a lookup result, with the new company and title."""
    m = marks.select("linkedin_url", F.col("company").alias("_c"), F.col("title").alias("_t"))
    return legacy.join(m, "linkedin_url").select("id", "linkedin_url", F.col("_c").alias("company"), F.col("_t").alias("title"))


def next_legacy(legacy: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole legacy table with the bulk update applied."""
    u = updates.select("id", F.col("company").alias("_c"), F.col("title").alias("_t"), F.lit(True).alias("_hit"))
    merged = legacy.join(u, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    swap = {"company": "_c", "title": "_t"}
    return merged.select(
        *[F.when(hit, F.col(swap[c])).otherwise(F.col(c)).alias(c) if c in swap else F.col(c) for c in legacy.columns]
    )
