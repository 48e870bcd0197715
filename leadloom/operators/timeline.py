"""Engagement and CRM updates over time: first contact, return visits, outdated and lost labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions import contains_profile_path, url_key
from leadloom.functions.classification import AUDIENCES, FALLBACK
from leadloom.operators.enrichment import ENRICHED_FIELDS
from leadloom.operators.leads import crm_keys
from leadloom.operators.skew import spread_nulls
from leadloom.schemas import LABEL_COLUMNS

#: Updates older than this count as outdated unless a report is given another date.
PATCHED_BEFORE = "2024-04-01 00:00:00"
SPECIFIC_AUDIENCES = tuple(a for a in AUDIENCES if a != FALLBACK)


def dated_engagements(engagers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Engager rows with ``url_key`` and ``engaged_at``, the time of the scrape that recorded them.

    Rows without such a time are left out. Those without a scrape id never enter the join.
    """
    runs = scrapes.where("ran_at is not null").select(F.col("id").alias("scrape_id"), F.col("ran_at").alias("engaged_at"))
    known = engagers.where("scrape_id is not null").select("id", "scrape_id", "linkedin_url", url_key("linkedin_url").alias("url_key"), "post_url")
    return known.join(runs, "scrape_id").drop("scrape_id")


def people_on_posts(engagers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Dated engagements of personal profiles on a post."""
    return dated_engagements(engagers.where(contains_profile_path("linkedin_url") & F.col("post_url").isNotNull()), scrapes)


def first_touch_by_post(engagers: DataFrame, scrapes: DataFrame, posts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per post: people whose earliest engagement it was, people who came back, and how many new ones the CRM has."""
    seen = people_on_posts(engagers, scrapes).groupBy("url_key", "post_url").agg(F.min(F.struct("engaged_at", "id")).alias("at"))
    first = seen.groupBy("url_key").agg(F.min(F.struct("at", "post_url")).alias("first")).select("url_key", F.col("first.post_url").alias("first_post"))
    crm = crm_keys(contacts).withColumn("known", F.lit(True))
    pairs = seen.select("url_key", "post_url").join(first.join(crm, "url_key", "left"), "url_key")
    new = F.col("post_url") == F.col("first_post")
    counts = pairs.groupBy("post_url").agg(
        F.count_if(new).alias("new_people"), F.count_if(~new).alias("returning_people"), F.count_if(new & F.col("known").isNotNull()).alias("new_in_crm")
    )
    return posts.select("id", "post_url").join(counts, "post_url").select("id", "post_url", "new_people", "returning_people", "new_in_crm")


def engager_cohorts(engagers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """How many of the people who first engaged in a month were active that many months later."""
    month = F.trunc(F.col("engaged_at").cast("date"), "month")
    active = people_on_posts(engagers, scrapes).select("url_key", month.alias("month")).distinct()
    first = active.groupBy("url_key").agg(F.min("month").alias("cohort_month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.join(first, "url_key").groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("people"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "people", "cohort_size", (F.col("people") / F.col("cohort_size")).alias("share"))


def stale_contacts(contacts: DataFrame, patches: DataFrame, engagers: DataFrame, scrapes: DataFrame, patched_before: str = PATCHED_BEFORE) -> DataFrame:
    """Contacts last enriched before ``patched_before`` who have engaged since that update."""
    sets_field = F.exists(F.map_keys("properties"), lambda k: k.isin(*ENRICHED_FIELDS))
    updated = patches.where((F.col("status_code") == 200) & sets_field).groupBy("vid").agg(F.max("sent_at").alias("last_patched_at"))
    old = updated.where(F.col("last_patched_at") < F.lit(patched_before).cast("timestamp_ntz"))
    due = contacts.select("vid", "hs_linkedin_url", url_key("hs_linkedin_url").alias("url_key")).where("url_key <> ''").join(old, "vid")
    # A post counts if its latest engagement came after the update, so one row per person and post is enough.
    latest = dated_engagements(engagers, scrapes).groupBy("url_key", "post_url").agg(F.max("engaged_at").alias("engaged_at"))
    later = due.join(latest, "url_key").where("engaged_at > last_patched_at")
    return later.groupBy("vid", "hs_linkedin_url", "last_patched_at").agg(F.max("engaged_at").alias("last_engaged_at"), F.count("post_url").alias("posts_since"))


def lost_audience_labels(contacts: DataFrame, patches: DataFrame) -> DataFrame:
    """Contacts now labelled 'Other' that once had a specific audience, with the last one to restore."""
    props = F.col("properties")
    audience, position = F.try_element_at(props, F.lit("engager_audience")), F.try_element_at(props, F.lit("engager_bucketed_position"))
    specific = patches.where(F.col("status_code") == 200).select("vid", "sent_at", audience.alias("audience"), position.alias("position"))
    last = specific.where(F.col("audience").isin(*SPECIFIC_AUDIENCES)).groupBy("vid").agg(F.max(F.struct("sent_at", "audience", "position")).alias("last"))
    now_other = contacts.where(F.col("engager_audience") == FALLBACK).select("vid")
    return now_other.join(last, "vid").select("vid", "last.audience", "last.position", F.col("last.sent_at").alias("set_at"))


def company_engagement(engagers: DataFrame, contacts: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Per company: its people who engaged, their reactions and posts, and when the last reaction was recorded."""
    employers = contacts.where("hs_linkedin_url is not null").groupBy(url_key("hs_linkedin_url").alias("url_key")).agg(F.min_by("company", "vid").alias("company"))
    employers = employers.select("url_key", url_key("company").alias("company")).where("company <> ''")
    runs = scrapes.select(F.col("id").alias("scrape_id"), "ran_at")
    rows = engagers.where(contains_profile_path("linkedin_url")).select(url_key("linkedin_url").alias("url_key"), "post_url", "scrape_id")
    # One row per person, post and scrape, so that later steps don't handle every reaction.
    counted = rows.groupBy("url_key", "post_url", "scrape_id").agg(F.count("*").alias("reactions")).join(employers, "url_key")
    dated = counted.where("scrape_id is not null").join(runs, "scrape_id", "left").unionByName(counted.where("scrape_id is null"), allowMissingColumns=True)
    return dated.groupBy("company").agg(
        F.countDistinct("url_key").alias("people"), F.countDistinct("post_url").alias("posts"), F.sum("reactions").alias("reactions"), F.max("ran_at").alias("last_engaged_at")
    )


def contact_history(patches: DataFrame) -> DataFrame:
    """What the CRM said about each contact in each period, rebuilt from the updates it accepted.

    Per contact and time, the greatest value sent for a field counts; a NULL counts as not sent. A period ends when
    some field changes.
    """
    sent = [F.max(F.try_element_at(F.col("properties"), F.lit(f))).alias(f) for f in ENRICHED_FIELDS]
    updates = patches.where(F.col("status_code") == 200).groupBy("vid", F.col("sent_at").alias("valid_from")).agg(*sent)
    updates = updates.where(F.coalesce(*ENRICHED_FIELDS).isNotNull())
    by_time = Window.partitionBy("vid").orderBy("valid_from")
    states = updates.select("vid", "valid_from", *[F.last(f, ignorenulls=True).over(by_time).alias(f) for f in ENRICHED_FIELDS])
    state = F.struct(*ENRICHED_FIELDS)
    changed = states.withColumn("same", F.lag(state).over(by_time).eqNullSafe(state)).where("not same")
    return changed.select("vid", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *ENRICHED_FIELDS)


def dashboard_engagements(engagers: DataFrame, posts: DataFrame, scrapes: DataFrame, contacts: DataFrame, patches: DataFrame) -> DataFrame:
    """Every engagement of a personal profile with a known post: its time, the post's labels, and the audience that the
    CRM gave the person at that time. Later updates never change it.
    """
    labels = ["post_type", *(c for c in LABEL_COLUMNS if c != "time_to_create")]
    known = posts.where("post_url is not null").groupBy("post_url").agg(F.min_by(F.struct(F.col("id").alias("post_id"), *labels), "id").alias("post"))
    rows = engagers.where(contains_profile_path("linkedin_url")).select("id", "scrape_id", "engagement_type", "post_url", url_key("linkedin_url").alias("url_key"))
    rows = rows.join(known, "post_url").select("id", "scrape_id", "engagement_type", "url_key", "post.*")

    runs = scrapes.select(F.col("id").cast("string").alias("run"), F.col("ran_at").alias("engaged_at"))
    rows = rows.withColumn("run", spread_nulls("scrape_id", "id")).join(runs, "run", "left")
    vids = contacts.where("hs_linkedin_url is not null").groupBy(url_key("hs_linkedin_url").alias("url_key")).agg(F.min("vid").alias("vid"))
    rows = rows.join(vids, "url_key", "left").withColumn("person", spread_nulls("vid", "id"))
    periods = contact_history(patches).select(F.col("vid").cast("string").alias("person"), "valid_from", "valid_to", F.col("engager_audience").alias("audience"))
    # Periods don't overlap, so each engagement meets one at most.
    then = (rows["person"] == periods["person"]) & (F.col("engaged_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("engaged_at") < F.col("valid_to")))
    return rows.join(periods, then, "left").select("id", "url_key", "vid", "post_id", "engaged_at", "engagement_type", "audience", *labels)
