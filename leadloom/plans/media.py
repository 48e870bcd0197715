"""Post media job over a data folder: decode lookups, match queued posts, write media back."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadloom import DEFAULT_AS_OF, schemas
from leadloom.operators import media as M
from leadloom.operators.fetch import Fetch, fetch_by_key
from leadloom.operators.posts import unenriched_posts
from leadloom.sources import lookups as K
from leadloom.sources.tables import Tables


class MediaRun:
    """The frames of one media run over the posts table and landed post-detail lookups."""

    def __init__(self, posts: DataFrame, details: DataFrame, as_of: str = DEFAULT_AS_OF):
        self.posts = posts
        self.details = details
        self.as_of = as_of

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> "MediaRun":
        t = Tables(spark, data_dir)
        return cls(t.posts, t.post_details, as_of)

    @cached_property
    def queue(self) -> DataFrame:
        return unenriched_posts(self.posts)

    @cached_property
    def decoded(self) -> DataFrame:
        return K.decode_post_details(self.details)

    @cached_property
    def media(self) -> DataFrame:
        return K.extract_post_media(K.post_media_items(self.details, self.decoded))

    @cached_property
    def merged(self) -> DataFrame:
        return M.merge_post_media(self.queue, self.details, self.decoded, self.media)

    @cached_property
    def updates(self) -> DataFrame:
        return M.apply_media_updates(self.posts, self.merged, self.media, self.as_of)

    @cached_property
    def outcomes(self) -> DataFrame:
        return M.queue_outcomes(self.queue, self.details, self.decoded, self.media, self.merged)

    @cached_property
    def counts(self) -> DataFrame:
        return M.media_outcome_counts(self.outcomes, self.merged, self.updates)

    def next_posts(self) -> DataFrame:
        return M.next_posts_with_media(self.posts, self.updates)


def fetch_post_details(spark: SparkSession, data_dir: str, fetch: Fetch, target: str) -> DataFrame:
    """Look up the queued posts with a post-detail service and land the replies at ``target``.

    The landed rows have the shape of the ``post_details`` table (structured items, no text form).
    """
    queue = MediaRun.from_dir(spark, data_dir).queue.select("post_url")
    return fetch_by_key(queue, fetch, schemas.POST_DETAIL_ITEM, target)


def decode_post_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-detail lookups that landed as Python-literal text, decoded and checked."""
    return MediaRun.from_dir(spark, data_dir).decoded


def extract_post_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """One media record per returned post-detail item."""
    return MediaRun.from_dir(spark, data_dir).media


def merge_post_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued posts matched to returned media records."""
    return MediaRun.from_dir(spark, data_dir).merged


def apply_media_updates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Media columns and flags of every post the media job writes."""
    return MediaRun.from_dir(spark, data_dir, as_of).updates


def enrich_post_media(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One outcome per queued post of a media run."""
    return MediaRun.from_dir(spark, data_dir, as_of).outcomes


def media_outcome_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-row report of a media run."""
    return MediaRun.from_dir(spark, data_dir, as_of).counts
