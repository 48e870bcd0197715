"""CRM snapshot queries: assembled contact lists, their status and changes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sources import contact_pages as C
from leadloom.sources.tables import Tables


def assemble_list_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offset-paged CRM snapshot rebuilt from its landed pages."""
    return C.assemble_list_contacts(Tables(spark, data_dir).contact_pages)


def contact_snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: pages and contacts kept, and whether a failed page cut it short."""
    return C.list_snapshot_pages(Tables(spark, data_dir).contact_pages)


def assemble_all_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cursor-paged CRM snapshot rebuilt by following next-page cursors."""
    return C.assemble_all_contacts(Tables(spark, data_dir).cursor_contact_pages)


def contact_snapshot_changes(
    spark: SparkSession, data_dir: str, snapshot_a: int | None = None, snapshot_b: int | None = None
) -> DataFrame:
    """Contacts added, removed or changed between two list snapshots (default: first and last)."""
    pages = Tables(spark, data_dir).contact_pages
    if snapshot_a is None or snapshot_b is None:
        lo, hi = pages.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        snapshot_a = lo if snapshot_a is None else snapshot_a
        snapshot_b = hi if snapshot_b is None else snapshot_b
    return C.snapshot_changes(C.assemble_list_contacts(pages), snapshot_a, snapshot_b)


def load_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts of the newest complete list snapshot, as lead sync and enrichment read them."""
    pages = Tables(spark, data_dir).contact_pages
    return C.snapshot_contacts(pages, C.newest_complete_snapshot(pages))[0]
