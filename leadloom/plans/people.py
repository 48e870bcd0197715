"""People and their history over a data folder: who is who, who came back, whose labels need care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import people as P
from leadloom.operators import timeline as T
from leadloom.sources.tables import Tables


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profile URLs belong to one person."""
    t = Tables(spark, data_dir)
    return P.resolve_people(t.engagers, t.contacts)


def merge_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM with one contact per person."""
    t = Tables(spark, data_dir)
    return P.merge_contacts(t.contacts, P.resolve_people(t.engagers, t.contacts))


def first_touch_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which posts bring in people who never engaged before."""
    t = Tables(spark, data_dir)
    return T.first_touch_by_post(t.engagers, t.scrapes, t.posts, t.contacts)


def engager_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people return in the months after their first engagement."""
    t = Tables(spark, data_dir)
    return T.engager_cohorts(t.engagers, t.scrapes)


def stale_contacts(spark: SparkSession, data_dir: str, patched_before: str = T.PATCHED_BEFORE) -> DataFrame:
    """Contacts to enrich again: last updated long ago, but active since."""
    t = Tables(spark, data_dir)
    return T.stale_contacts(t.contacts, t.contact_patches, t.engagers, t.scrapes, patched_before)


def lost_audience_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specific audiences that a failed classification overwrote."""
    t = Tables(spark, data_dir)
    return T.lost_audience_labels(t.contacts, t.contact_patches)


def company_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies by the number of their people who engage."""
    t = Tables(spark, data_dir)
    return T.company_engagement(t.engagers, t.contacts, t.scrapes)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the CRM said about each contact in each period."""
    return T.contact_history(Tables(spark, data_dir).contact_patches)


def publish_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's table: every engagement with its post's labels and the person's audience at that time."""
    t = Tables(spark, data_dir)
    return T.dashboard_engagements(t.engagers, t.posts, t.scrapes, t.contacts, t.contact_patches)
