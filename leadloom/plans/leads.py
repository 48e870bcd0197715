"""Lead sync and engagement analytics queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import engagement as E
from leadloom.operators import leads as L
from leadloom.sources.tables import Tables


def lead_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagers on known posts rolled up to leads."""
    t = Tables(spark, data_dir)
    return L.lead_rollup(t.engagers, t.posts)


def crm_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised profile URLs the CRM holds."""
    return L.crm_keys(Tables(spark, data_dir).contacts)


def new_leads_frame(t: Tables) -> DataFrame:
    return L.new_leads(L.lead_rollup(t.engagers, t.posts), t.contacts)


def new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-profile leads the CRM does not hold yet."""
    return new_leads_frame(Tables(spark, data_dir))


def sync_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CRM create record per new lead."""
    return L.create_records(new_leads_frame(Tables(spark, data_dir)))


def sync_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engagers, engagers flagged as pushed, posts with engagers."""
    return L.sync_stats(Tables(spark, data_dir).engagers)


def lead_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """People new leads would create more than once."""
    return L.lead_duplicates(new_leads_frame(Tables(spark, data_dir)))


def duplicate_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts sharing a normalised profile URL."""
    return L.duplicate_crm_contacts(Tables(spark, data_dir).contacts)


def crm_coverage_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, how many personal-profile engagers the CRM already holds."""
    t = Tables(spark, data_dir)
    return E.crm_coverage_by_post(t.engagers, t.posts, t.contacts)


def lead_funnel_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: reactions, personal profiles, people, people in the CRM, enriched, still to create."""
    t = Tables(spark, data_dir)
    return E.lead_funnel_by_post(t.engagers, t.posts, t.contacts)


def top_engagers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """People who engaged with the most distinct posts."""
    return E.top_engagers(Tables(spark, data_dir).engagers, k)


def audience_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engaged people per post and CRM audience."""
    t = Tables(spark, data_dir)
    return E.audience_by_post(t.engagers, t.posts, t.contacts)


def audience_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engaged people and posts per post label value and CRM audience."""
    t = Tables(spark, data_dir)
    return E.audience_by_label(t.engagers, t.posts, t.contacts)


def engager_overlap(spark: SparkSession, data_dir: str, min_shared: int = 25) -> DataFrame:
    """Pairs of posts sharing many engaged people."""
    t = Tables(spark, data_dir)
    return E.engager_overlap(t.engagers, t.posts, min_shared)


def reaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the split of recorded engagers across reaction types."""
    t = Tables(spark, data_dir)
    return E.reaction_type_mix(t.engagers, t.posts)


def new_engagers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engager rows added per scrape date."""
    t = Tables(spark, data_dir)
    return E.new_engagers_by_day(t.engagers, t.scrapes)


def approx_distinct_engagers_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct engaged people per target-audience label."""
    t = Tables(spark, data_dir)
    return E.approx_distinct_engagers_by_label(t.engagers, t.posts)


def approx_reaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of reported reaction totals."""
    return E.approx_reaction_quantiles(Tables(spark, data_dir).posts)


def approx_heavy_posts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Posts holding a large share of engager rows."""
    return E.approx_heavy_posts(Tables(spark, data_dir).engagers, share)
