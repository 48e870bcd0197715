"""Lead roll-up and CRM sync: who engaged, who the CRM already holds, and create records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import contains_profile_path, split_name, url_key

# Lead column -> CRM property of a create record.
CREATE_PROPERTIES = (
    ("linkedin_url", "hs_linkedin_url"),
    ("headline", "phantombuster_linkedin_headline"),
    ("post_name", "post_name"),
    ("firstname", "firstname"),
    ("lastname", "lastname"),
)


def lead_rollup(engagers: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per raw (profile URL, name, headline) engaged on a known post.

    ``post_name`` is the minimum non-NULL post name in binary order; first and last name come from
    splitting the display name on Python whitespace.
    """
    people = engagers.filter(F.col("linkedin_url").isNotNull() & (F.col("linkedin_url") != "")).select(
        "linkedin_url", "name", "headline", "post_url"
    )
    known = posts.filter(F.col("post_url").isNotNull()).select("post_url", "post_name")
    rolled = people.join(known, "post_url").groupBy("linkedin_url", "name", "headline").agg(
        F.min("post_name").alias("post_name")
    )
    first, last = split_name("name")
    return rolled.select(
        "linkedin_url", "name", "headline", "post_name", first.alias("firstname"), last.alias("lastname")
    )


def crm_keys(contacts: DataFrame) -> DataFrame:
    """Distinct URL keys of the CRM snapshot's non-NULL profile URLs."""
    return (
        contacts.filter(F.col("hs_linkedin_url").isNotNull())
        .select(url_key("hs_linkedin_url").alias("url_key"))
        .distinct()
    )


def new_leads(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Leads whose URL key the CRM lacks, restricted to personal profiles."""
    keyed = leads.withColumn("url_key", url_key("linkedin_url"))
    return keyed.join(crm_keys(contacts), "url_key", "left_anti").filter(
        contains_profile_path("linkedin_url")
    ).select("linkedin_url", "name", "headline", "post_name", "firstname", "lastname", "url_key")


def create_records(leads: DataFrame) -> DataFrame:
    """One create record per new lead; NULL properties are sent as ''.

    ``request_key`` hashes the lead's identity, so a rerun over the same input yields the same keys.
    """
    props = F.create_map(
        *[x for col, prop in CREATE_PROPERTIES for x in (F.lit(prop), F.coalesce(F.col(col), F.lit("")))]
    )
    identity = F.to_json(F.array(F.col("linkedin_url"), F.col("name"), F.col("headline")))
    return leads.select(
        F.concat(F.lit("create:"), F.sha2(identity, 256)).alias("request_key"),
        F.lit("create").alias("action"),
        F.lit(None).cast("bigint").alias("vid"),
        "linkedin_url",
        "name",
        "headline",
        props.alias("properties"),
    )


def sync_stats(engagers: DataFrame) -> DataFrame:
    """Distinct engagers, distinct engagers flagged as pushed, and posts with engagers."""
    return engagers.agg(
        F.countDistinct("linkedin_url").alias("total_engagers"),
        F.countDistinct(F.when(F.col("pushed_to_hubspot") == F.lit(True), F.col("linkedin_url"))).alias(
            "pushed_to_hubspot_count"
        ),
        F.countDistinct("post_url").alias("total_posts_with_engagers"),
    )


def lead_duplicates(leads: DataFrame) -> DataFrame:
    """URL keys that new leads would create more than once."""
    return (
        leads.groupBy("url_key")
        .agg(F.count(F.lit(1)).alias("leads"), F.countDistinct("linkedin_url").alias("raw_urls"))
        .filter(F.col("leads") >= 2)
    )


def duplicate_crm_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts sharing a non-empty URL key with at least one other contact."""
    keyed = contacts.filter(F.col("hs_linkedin_url").isNotNull()).select(
        "vid", url_key("hs_linkedin_url").alias("url_key")
    ).filter(F.col("url_key") != "")
    sizes = keyed.groupBy("url_key").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return keyed.join(sizes, "url_key").select("vid", "url_key", "group_size")
