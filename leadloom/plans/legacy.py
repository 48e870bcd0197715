"""Legacy engager table: one-time CRM migration, profile backfill and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import migration as MG
from leadloom.operators import schema as S
from leadloom.sources.tables import Tables


def legacy_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct enriched rows of the legacy engager table."""
    return MG.legacy_enriched_rows(Tables(spark, data_dir).legacy_engagers)


def match_legacy_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts paired with enriched legacy rows of the same person."""
    t = Tables(spark, data_dir)
    return MG.match_legacy_contacts(t.contacts, MG.legacy_enriched_rows(t.legacy_engagers))


def diff_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched legacy row, the CRM fields it would overwrite."""
    return MG.diff_migration(match_legacy_contacts(spark, data_dir))


def migrate_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged migration patch per CRM contact."""
    return MG.migration_patches(diff_migration(spark, data_dir))


def unenriched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy profile URLs still missing a company or title."""
    return MG.unenriched_profiles(Tables(spark, data_dir).legacy_engagers)


def mark_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and title per unenriched legacy profile, failed lookups marked."""
    t = Tables(spark, data_dir)
    return MG.mark_failed_lookups(MG.unenriched_profiles(t.legacy_engagers), t.profiles)


def bulk_update_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows updated with looked-up company and title."""
    t = Tables(spark, data_dir)
    marks = MG.mark_failed_lookups(MG.unenriched_profiles(t.legacy_engagers), t.profiles)
    return MG.bulk_update_legacy(t.legacy_engagers, marks)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy engager table in the current engager shape."""
    return S.conform_engagers(Tables(spark, data_dir).legacy_engagers)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and reference violations of the stored tables."""
    t = Tables(spark, data_dir)
    return S.audit_constraints(t.posts, t.scrapes, t.engagers)
