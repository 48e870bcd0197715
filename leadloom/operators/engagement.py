"""Engagement analytics: who reacts to which posts, CRM coverage, audiences and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions import contains_profile_path, url_key
from leadloom.operators.overlap import shared_members

NOT_IN_CRM = "Not in CRM"
UNKNOWN_AUDIENCE = "Unknown"
LABELS = ("sentiment", "target_audience", "video_type", "post_type", "sponsored")


def person_posts(engagers: DataFrame, posts: DataFrame, post_cols=("id",)) -> DataFrame:
    """Personal-profile engagers on known posts, with the person's URL key."""
    people = engagers.filter(contains_profile_path("linkedin_url")).select(
        "post_url", url_key("linkedin_url").alias("url_key")
    )
    known = posts.filter(F.col("post_url").isNotNull()).select("post_url", *post_cols)
    return people.join(known, "post_url")


def audience_by_key(contacts: DataFrame) -> DataFrame:
    """Each CRM URL key's audience: that of the contact with the smallest vid."""
    return (
        contacts.filter(F.col("hs_linkedin_url").isNotNull())
        .select(url_key("hs_linkedin_url").alias("url_key"), "vid", "engager_audience")
        .groupBy("url_key")
        .agg(F.min_by("engager_audience", "vid").alias("crm_audience"))
    )


def people_with_audience(engagers: DataFrame, posts: DataFrame, contacts: DataFrame, post_cols=("id",)) -> DataFrame:
    """Distinct (post, person) pairs with the person's CRM audience label."""
    pairs = person_posts(engagers, posts, post_cols).drop("post_url").distinct()
    aud = audience_by_key(contacts).withColumn("_in_crm", F.lit(True))
    joined = pairs.join(aud, "url_key", "left")
    audience = (
        F.when(F.col("_in_crm").isNull(), F.lit(NOT_IN_CRM))
        .when(F.coalesce(F.col("crm_audience"), F.lit("")) == "", F.lit(UNKNOWN_AUDIENCE))
        .otherwise(F.col("crm_audience"))
    )
    return joined.select(*post_cols, "url_key", audience.alias("audience"))


def audience_by_post(engagers: DataFrame, posts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct engaged people per post and CRM audience (people outside the CRM included)."""
    people = people_with_audience(engagers, posts, contacts)
    return people.groupBy("id", "audience").agg(F.count(F.lit(1)).alias("people"))


def audience_by_label(engagers: DataFrame, posts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct people and posts per hand-set label value and CRM audience."""
    people = people_with_audience(engagers, posts, contacts)
    labels = posts.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).cast("string").alias("value")) for l in LABELS])
        ).alias("lv"),
    ).select("id", "lv.label", "lv.value")
    return (
        people.join(labels, "id")
        .groupBy("label", "value", "audience")
        .agg(F.countDistinct("url_key").alias("people"), F.countDistinct("id").alias("posts"))
    )


def crm_coverage_by_post(engagers: DataFrame, posts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per post: distinct personal-profile engagers and how many of them the CRM holds."""
    from leadloom.operators.leads import crm_keys

    pairs = person_posts(engagers, posts, ("id",)).select("id", "post_url", "url_key").distinct()
    keys = crm_keys(contacts).withColumn("_in", F.lit(1))
    return (
        pairs.join(keys, "url_key", "left")
        .groupBy("id", "post_url")
        .agg(F.count(F.lit(1)).alias("engagers"), F.count("_in").alias("in_crm"))
        .withColumn("share", F.col("in_crm") / F.col("engagers"))
    )


def lead_funnel_by_post(engagers: DataFrame, posts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per post, where its engagement is lost on the way to an enriched CRM contact.

    Stages: engager rows; rows of personal profiles; distinct people (URL keys); people the CRM
    already holds; people it holds with all four enrichment fields filled; people still to be
    created. Every post with a URL gets a row, zeros included. Row counts and person counts are
    separate partial aggregates, so a viral post never gathers its rows in one task.
    """
    enriched = F.lit(True)
    for f in ("company", "jobtitle", "engager_audience", "engager_bucketed_position"):
        enriched = enriched & (F.coalesce(F.col(f), F.lit("")) != "")
    crm = (
        contacts.filter(F.col("hs_linkedin_url").isNotNull())
        .groupBy(url_key("hs_linkedin_url").alias("url_key"))
        .agg(F.max(enriched.cast("int")).alias("_enriched"))
    )
    known = posts.filter(F.col("post_url").isNotNull()).select("id", "post_url")
    personal = contains_profile_path("linkedin_url")
    rows = (
        engagers.select("post_url", personal.alias("_personal"))
        .join(known, "post_url")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("reactions"), F.count(F.when(F.col("_personal"), F.lit(1))).alias("personal_rows"))
    )
    people = (
        person_posts(engagers, posts, ("id",))
        .select("id", "url_key")
        .distinct()
        .join(crm, "url_key", "left")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count("_enriched").alias("in_crm"),
            F.count(F.when(F.col("_enriched") == 1, F.lit(1))).alias("enriched"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        known.join(rows, "id", "left")
        .join(people, "id", "left")
        .select(
            "id",
            "post_url",
            F.coalesce("reactions", zero).alias("reactions"),
            F.coalesce("personal_rows", zero).alias("personal_rows"),
            F.coalesce("people", zero).alias("people"),
            F.coalesce("in_crm", zero).alias("in_crm"),
            F.coalesce("enriched", zero).alias("enriched"),
            (F.coalesce("people", zero) - F.coalesce("in_crm", zero)).alias("to_create"),
        )
    )


def top_engagers(engagers: DataFrame, k: int = 100) -> DataFrame:
    """People with the most distinct posts, then most reactions, then URL key."""
    per_person = (
        engagers.filter(contains_profile_path("linkedin_url"))
        .groupBy(url_key("linkedin_url").alias("url_key"))
        .agg(F.countDistinct("post_url").alias("posts"), F.count(F.lit(1)).alias("reactions"))
    )
    order = [F.col("posts").desc(), F.col("reactions").desc(), F.col("url_key").asc()]
    top = per_person.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "url_key", "posts", "reactions"
    )


def reaction_type_mix(engagers: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post and reaction type: engager rows and their share of the post's rows."""
    known = posts.filter(F.col("post_url").isNotNull()).select("id", "post_url")
    counts = (
        engagers.select("post_url", "engagement_type")
        .join(known, "post_url")
        .groupBy("id", "post_url", "engagement_type")
        .agg(F.count(F.lit(1)).alias("engagers"))
    )
    return counts.withColumn(
        "share", F.col("engagers") / F.sum("engagers").over(Window.partitionBy("id")).cast("double")
    )


def new_engagers_by_day(engagers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Engager rows per date of the scrape that recorded them (unmatched rows under NULL)."""
    runs = scrapes.select(F.col("id").alias("scrape_id"), F.to_date("ran_at").alias("day"))
    return (
        engagers.select("scrape_id", "post_url")
        .join(runs, "scrape_id", "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("engagers"),
            F.countDistinct("post_url").alias("posts"),
            F.countDistinct("scrape_id").alias("scrapes"),
        )
    )


def engager_overlap(engagers: DataFrame, posts: DataFrame, min_shared: int = 25) -> DataFrame:
    """Pairs of posts sharing at least ``min_shared`` engaged people, with Jaccard similarity."""
    members = person_posts(engagers, posts, ("id",)).select(F.col("id").alias("set"), F.col("url_key").alias("member")).distinct()
    return shared_members(members, int(min_shared)).select(
        F.col("set_a").alias("post_a"),
        F.col("set_b").alias("post_b"),
        "shared",
        "size_a",
        "size_b",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def approx_distinct_engagers_by_label(engagers: DataFrame, posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per post target-audience label (HyperLogLog++)."""
    rows = person_posts(engagers, posts, ("target_audience",))
    return rows.groupBy("target_audience").agg(F.approx_count_distinct("url_key", rsd).alias("people"))


def approx_reaction_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the posts' reported reaction totals."""
    qs = [0.5, 0.9, 0.99]
    summary = posts.filter(F.col("total_reactions").isNotNull()).agg(
        F.percentile_approx("total_reactions", qs, accuracy).alias("values"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.zip_with(
        F.array(*[F.lit(q) for q in qs]), F.col("values"), lambda q, v: F.struct(q.alias("q"), v.alias("value"))
    )
    return summary.filter(F.col("n") > 0).select(F.explode(pairs).alias("z"), "n").select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("int").alias("value"), "n"
    )


def approx_heavy_posts(engagers: DataFrame, share: float = 0.01) -> DataFrame:
    """Posts holding more than ``share`` of all engager rows.

    Counting per post with map-side partial aggregation is cheap even for a hot post, so the
    counts reported are exact (well inside the allowed error).
    """
    spark = engagers.sparkSession
    counts = engagers.groupBy("post_url").agg(F.count(F.lit(1)).alias("rows"))
    return spark.sql(
        "SELECT post_url, rows FROM {counts} "
        "WHERE post_url IS NOT NULL AND rows > {share} * (SELECT count(*) FROM {all_rows})",
        counts=counts,
        all_rows=engagers.select("id"),
        share=float(share),
    )
