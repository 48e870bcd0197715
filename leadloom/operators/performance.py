"""How posts perform: figures for each kind of post, and the reactions to expect of posts not yet scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import url_key
from leadloom.session import checkpoint_root

#: The labels by which posts are compared.
LABELS = ("post_type", "media_type", "sentiment", "target_audience", "video_type", "sponsored")
#: A label value says something about other posts from this many examples.
ENOUGH = 20
#: One example in this many is held out to measure the error.
HELD_OUT = 5
MODEL = "label STRING, value STRING, examples BIGINT, expected DOUBLE, spread DOUBLE, label_spread DOUBLE"
REPORT = "examples BIGINT, held_out BIGINT, mean_error DOUBLE, mean_error_of_median DOUBLE"


def scraped_posts(posts: DataFrame) -> DataFrame:
    """Posts whose reactions were counted; others hold a default of 0."""
    return posts.where("scrape_count >= 1 and total_reactions is not null")


def by_label(value=lambda c: c):
    """One (label, value) a row for each label of a post."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias("label"), value(F.col(c).cast("string")).alias("value")) for c in LABELS]))


def content_performance(posts: DataFrame) -> DataFrame:
    """Posts, reactions, comments and reposts for each value of each label.

    Values are typed by hand: case and outer white space don't count, and blank ones belong to NULL.
    """
    typed = scraped_posts(posts).select("total_reactions", "comments", "reposts", by_label(lambda c: F.nullif(url_key(c), F.lit(""))))
    return typed.groupBy("label", "value").agg(
        F.count("*").alias("posts"),
        F.avg("total_reactions").alias("mean_reactions"),
        F.median("total_reactions").alias("median_reactions"),
        F.avg("comments").alias("mean_comments"),
        F.avg("reposts").alias("mean_reposts"),
    )


def learn_reactions(posts: DataFrame) -> DataFrame:
    """The model: for each label value with enough examples, their median reactions and how far they spread.

    The row without a label describes all examples; without any example there is no row. ``label_spread`` is what
    remains of the spread once the label is known, over all examples.
    """
    checkpoint_root(posts.sparkSession)
    size = F.log1p(F.greatest("total_reactions", F.lit(0)))  # so that a spread is relative to the usual number
    figures = F.count("*").alias("examples"), F.median("total_reactions").alias("expected"), F.stddev_pop(size).alias("spread")
    examples = scraped_posts(posts)
    whole = examples.agg(*figures).where("examples > 0").checkpoint()
    known = examples.select("total_reactions", by_label()).where("value is not null").groupBy("label", "value").agg(*figures)
    known = known.where(F.col("examples") >= ENOUGH).checkpoint()
    of_all = whole.select(F.col("examples").alias("n"), F.col("spread").alias("s"))
    rest = known.groupBy("label").agg(F.sum("examples").alias("seen"), F.sum(F.col("examples") * F.col("spread")).alias("sum")).join(F.broadcast(of_all))
    labels = rest.select("label", ((F.col("sum") + (F.col("n") - F.col("seen")) * F.col("s")) / F.col("n")).alias("label_spread"))
    names = ["label", "value", "examples", "expected", "spread", "label_spread"]
    none = F.lit(None).cast("string")
    return known.join(F.broadcast(labels), "label").select(names).union(
        whole.select(none, none, "examples", "expected", "spread", F.col("spread"))
    )


def expect_reactions(posts: DataFrame, model: DataFrame) -> DataFrame:
    """id, post_url and expected_reactions of every post: the median of the label value whose examples differ least.

    Between values whose examples differ as little, the label that explains most decides. Posts without a known
    value get the median of all examples.
    """
    groups = model.where("label is not null")
    order = F.struct("spread", "label_spread", "label")
    found = posts.select("id", by_label()).where("value is not null").join(groups, ["label", "value"])
    best = found.groupBy("id").agg(F.min_by("expected", order).alias("best"))
    whole = F.broadcast(model.where("label is null").select(F.col("expected").alias("usual")))  # one row at most
    expected = F.greatest(F.coalesce("best", "usual"), F.lit(0.0))
    return posts.select("id", "post_url").join(best, "id", "left").join(whole).select("id", "post_url", expected.alias("expected_reactions"))


def held_out_error(posts: DataFrame) -> DataFrame:
    """One row: the mean error on held-out examples, and that of always naming the median of the others."""
    examples = scraped_posts(posts)
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    test, model = examples.where(held_out), learn_reactions(examples.where(~held_out))
    usual = F.broadcast(model.where("label is null").select(F.col("expected").alias("usual")))
    errors = test.select("id", "total_reactions").join(expect_reactions(test, model), "id").join(usual).agg(
        F.avg(F.abs(F.col("total_reactions") - F.col("expected_reactions"))).alias("mean_error"),
        F.avg(F.abs(F.col("total_reactions") - F.col("usual"))).alias("mean_error_of_median"),
    )
    return examples.agg(F.count("*").alias("examples"), F.count_if(held_out).alias("held_out")).join(errors)
