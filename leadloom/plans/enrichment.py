"""Contact enrichment over a data folder: queue, profile lookups, classification and patches."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.classification import keyword_classifier
from leadloom.operators import audience_model as A
from leadloom.operators import enrichment as EN
from leadloom.operators import leads as L
from leadloom.operators.fetch import Fetch, fetch_by_key
from leadloom.sources import lookups as K
from leadloom.sources.tables import Tables


class EnrichmentRun:
    """The frames of one enrichment run after a lead sync.

    ``uploads`` are the leads the sync just created (no vid yet); ``replies`` are classifier replies
    already landed for contexts; ``snapshot`` is the CRM snapshot that ``contacts`` come from.
    """

    def __init__(self, contacts: DataFrame, uploads: DataFrame, profiles: DataFrame, responses: DataFrame,
                 limit: int | None = EN.DEFAULT_LIMIT, snapshot: int | None = None):
        self.contacts = contacts
        self.snapshot = snapshot
        self.uploads = uploads
        self.profiles = profiles
        self.responses = responses
        self.limit = limit

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> "EnrichmentRun":
        t = Tables(spark, data_dir)
        uploads = L.new_leads(L.lead_rollup(t.engagers, t.posts), t.contacts)
        return cls(t.contacts, uploads, t.profiles, t.classifier_responses, limit)

    @cached_property
    def queue(self) -> DataFrame:
        return EN.enrichment_queue(self.contacts, self.uploads, self.limit)

    @cached_property
    def results(self) -> DataFrame:
        return EN.lookup_results(self.queue, self.profiles)

    @cached_property
    def contexts(self) -> DataFrame:
        return EN.contexts(self.results)

    @cached_property
    def replies(self) -> DataFrame:
        return EN.landed_replies(self.responses)

    @cached_property
    def diffs(self) -> DataFrame:
        return EN.diff_enrichment(self.contexts, self.results, self.replies)

    @cached_property
    def patches(self) -> DataFrame:
        return EN.patch_records(self.diffs, self.snapshot)

    @cached_property
    def counts(self) -> DataFrame:
        return EN.enrichment_counts(self.results, self.patches)


def needs_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts missing at least one enriched field."""
    return EN.needs_enrichment(Tables(spark, data_dir).contacts)


def enrichment_queue(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """The contacts one enrichment run works on."""
    return EnrichmentRun.from_dir(spark, data_dir, limit).queue


def profile_lookup_requests(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """Distinct profile URLs the run must look up."""
    return EN.lookup_requests(EnrichmentRun.from_dir(spark, data_dir, limit).queue)


def lookup_profiles(
    spark: SparkSession, data_dir: str, fetch: Fetch, target: str, limit: int | None = EN.DEFAULT_LIMIT
) -> DataFrame:
    """Look up the run's profile URLs with a profile service and land the replies at ``target``.

    The landed rows have the shape of the ``profiles`` table, so the next enrichment run reads them.
    """
    requests = profile_lookup_requests(spark, data_dir, limit)
    return fetch_by_key(requests, fetch, schemas.PROFILE_ITEM, target)


def extract_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current company and title from each successful profile lookup."""
    return K.extract_current_job(Tables(spark, data_dir).profiles)


def classification_context(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """Classifier input text for each looked-up queued contact."""
    return EnrichmentRun.from_dir(spark, data_dir, limit).contexts


def parse_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context's latest landed classifier reply turned into an audience and position."""
    return EN.landed_replies(Tables(spark, data_dir).classifier_responses)


def classify_audience(
    spark: SparkSession,
    data_dir: str,
    classifier: Callable[[str], str | None] = keyword_classifier,
    limit: int | None = EN.DEFAULT_LIMIT,
) -> DataFrame:
    """Classify each distinct queued context with a supplied model (default: keyword rules)."""
    return EN.classify_audience(EnrichmentRun.from_dir(spark, data_dir, limit).contexts, classifier)


def diff_enrichment(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """Field-level changes contact enrichment would send."""
    return EnrichmentRun.from_dir(spark, data_dir, limit).diffs


def enrich_contacts(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """Patch records of a whole enrichment run."""
    return EnrichmentRun.from_dir(spark, data_dir, limit).patches


def company_title_patch(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """Two-field company and title patch per looked-up contact."""
    return EN.company_title_patch(EnrichmentRun.from_dir(spark, data_dir, limit).contexts)


def enrichment_outcome_counts(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """One-row report of an enrichment run."""
    return EnrichmentRun.from_dir(spark, data_dir, limit).counts


def apply_contact_changes(spark: SparkSession, data_dir: str, limit: int | None = EN.DEFAULT_LIMIT) -> DataFrame:
    """CRM snapshot after the create and patch outboxes are applied."""
    run = EnrichmentRun.from_dir(spark, data_dir, limit)
    return EN.apply_contact_changes(run.contacts, L.create_records(run.uploads), run.patches)


def label_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audiences of contacts that lack one, as a model of the classifier's landed replies gives them."""
    t = Tables(spark, data_dir)
    return A.label_contacts(t.contacts, A.learn_audiences(EN.landed_replies(t.classifier_responses)))
