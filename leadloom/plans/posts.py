"""Post refresh queue and monitoring queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import DEFAULT_AS_OF
from leadloom.operators.enrichment import enrichment_queue
from leadloom.operators.leads import lead_rollup, new_leads
from leadloom.operators import performance as V
from leadloom.operators import posts as O
from leadloom.sources.tables import Tables


def posts_due(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Posts whose reactions may be fetched again now."""
    return O.posts_due(Tables(spark, data_dir).posts, as_of).select(
        "id", "post_url", "scrape_count", "last_scraped_at", "total_reactions"
    )


def scrape_queue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, limit: int | None = 5) -> DataFrame:
    """The next posts to fetch reactions for."""
    return O.scrape_queue(Tables(spark, data_dir).posts, as_of, limit)


def unenriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose media details have not been fetched yet."""
    return O.unenriched_posts(Tables(spark, data_dir).posts)


def post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: counter, reported total and recorded engagers."""
    t = Tables(spark, data_dir)
    return O.post_state(t.posts, t.engagers)


def scrape_summary(spark: SparkSession, data_dir: str, per_post: bool = False) -> DataFrame:
    """One-row summary of posts and engagers after scraping."""
    t = Tables(spark, data_dir)
    return O.scrape_summary(t.posts, t.engagers, per_post)


def post_refresh_schedule(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each post's refresh status and next due time."""
    return O.post_refresh_schedule(Tables(spark, data_dir).posts, as_of)


def post_url_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose URLs differ only by query string."""
    return O.post_url_collisions(Tables(spark, data_dir).posts)


def reaction_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in reported reaction totals between consecutive scrapes of a post."""
    return O.reaction_growth(Tables(spark, data_dir).scrapes)


def register_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts after applying hand-entered submissions."""
    t = Tables(spark, data_dir)
    return O.register_posts(t.posts, t.post_submissions)


#: The services that requests are listed for.
SERVICES = ("reactions", "post_details", "profiles")


def work_lists(posts: DataFrame, engagers: DataFrame, contacts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What to ask each outside service for: reactions of due posts, details of new posts, and profiles."""
    queue = O.scrape_queue(posts, as_of, None).select(F.lit("reactions").alias("service"), F.col("post_url").alias("url"), F.col("queue_rank").alias("place"))
    details = O.unenriched_posts(posts).select(F.lit("post_details"), "post_url", "id")
    people = enrichment_queue(contacts, new_leads(lead_rollup(engagers, posts), contacts), None)
    return O.number_requests(queue.union(details).union(people.select(F.lit("profiles"), "lookup_url", "queue_pos")))


def publish_work_lists(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The request lists of one run, none of them capped."""
    t = Tables(spark, data_dir)
    return work_lists(t.posts, t.engagers, t.contacts, as_of)


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which formats, tones and target audiences earn reactions."""
    return V.content_performance(Tables(spark, data_dir).posts)


def predict_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reactions to expect of each post that was never scraped."""
    posts = Tables(spark, data_dir).posts
    return V.expect_reactions(posts.where("scrape_count = 0"), V.learn_reactions(posts))
