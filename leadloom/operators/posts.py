"""Refresh rules and monitoring over the posts table and the scrape log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions import strip_query
from leadloom.operators.ids import with_sequential_ids

MAX_SCRAPES = 5
COOLDOWN_DAYS = 2
GIVE_UP_AFTER = 2


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def due_predicate(
    as_of: str, max_scrapes: int = MAX_SCRAPES, cooldown_days: int = COOLDOWN_DAYS, give_up_after: int = GIVE_UP_AFTER
):
    """The refresh rule under SQL three-valued logic (no NULL is defaulted)."""
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {int(cooldown_days)} DAYS")
    sc = F.col("scrape_count")
    return (
        (sc < max_scrapes)
        & (F.col("last_scraped_at").isNull() | (F.col("last_scraped_at") < cutoff))
        & ~((F.col("total_reactions") == 0) & (sc >= give_up_after))
    )


def posts_due(posts: DataFrame, as_of: str, **rule) -> DataFrame:
    """Posts whose reactions may be fetched again at ``as_of``."""
    return posts.filter(due_predicate(as_of, **rule))


def scrape_queue(posts: DataFrame, as_of: str, limit: int | None = 5, **rule) -> DataFrame:
    """Due posts, never-scraped first, then newest id first; the first ``limit`` of them."""
    due = posts_due(posts, as_of, **rule).select(
        "id", "post_url", "last_scraped_at", "scrape_count", "total_reactions"
    )
    order = [F.col("last_scraped_at").isNotNull().asc(), F.col("id").desc()]
    if limit is not None:
        top = due.orderBy(*order).limit(int(limit))
        ranked = top.withColumn("queue_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        keyed = due.withColumn("_scraped", F.col("last_scraped_at").isNotNull()).withColumn("_neg", -F.col("id"))
        ranked = with_sequential_ids(keyed, ["_scraped", "_neg"], "queue_rank", 0).withColumn(
            "queue_rank", F.col("queue_rank").cast("int")
        )
    return ranked.select("queue_rank", "id", "post_url", "last_scraped_at", "scrape_count", "total_reactions")


def unenriched_posts(posts: DataFrame) -> DataFrame:
    """Posts whose enriched flag is FALSE (NULL is not FALSE)."""
    return posts.filter(F.col("enriched") == F.lit(False)).select("id", "post_url", "post_name")


def engager_counts_by_post(engagers: DataFrame) -> DataFrame:
    return (
        engagers.filter(F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(F.count(F.lit(1)).alias("engagers"))
    )


def post_state(posts: DataFrame, engagers: DataFrame) -> DataFrame:
    """Per post: counter, reported total and recorded engagers (0 when none)."""
    counts = engager_counts_by_post(engagers)
    return posts.select("id", "post_url", "scrape_count", "total_reactions").join(
        counts, "post_url", "left"
    ).select(
        "id", "post_url", "scrape_count", "total_reactions", F.coalesce(F.col("engagers"), F.lit(0)).alias("engagers")
    )


def scrape_summary(posts: DataFrame, engagers: DataFrame, per_post: bool = False) -> DataFrame:
    """One-row summary of posts and their engagers.

    By default averages and sums run over the posts-to-engagers join, so a post weighs once per
    engager row; ``per_post=True`` weighs each post once. Engagers are pre-aggregated per post
    before the join, so no row-level fan-out is materialised either way.
    """
    per_post_engagers = (
        engagers.filter(F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = posts.select("post_url", "scrape_count", "total_reactions").join(per_post_engagers, "post_url", "left")
    weight = F.lit(1) if per_post else F.coalesce(F.col("_rows"), F.lit(1))
    matched_people = engagers.filter(F.col("linkedin_url").isNotNull() & F.col("post_url").isNotNull()).join(
        posts.select("post_url").filter(F.col("post_url").isNotNull()), "post_url", "left_semi"
    )
    # Posts and matched engagers are unioned under a tag so the summary is one aggregate.
    rows = joined.select(
        F.lit(True).alias("_post"),
        "post_url",
        "scrape_count",
        "total_reactions",
        weight.alias("_w"),
        F.lit(None).cast("string").alias("linkedin_url"),
    ).unionByName(
        matched_people.select(
            F.lit(False).alias("_post"),
            F.lit(None).cast("string").alias("post_url"),
            F.lit(None).cast("int").alias("scrape_count"),
            F.lit(None).cast("int").alias("total_reactions"),
            F.lit(0).alias("_w"),
            "linkedin_url",
        )
    )
    sc = F.col("scrape_count")
    tr = F.col("total_reactions")
    w = F.col("_w")
    return rows.agg(
        F.countDistinct("post_url").alias("total_posts"),
        (F.sum(F.when(sc.isNotNull(), sc * w)) / F.sum(F.when(sc.isNotNull(), w))).cast("double").alias(
            "avg_scrape_count"
        ),
        F.sum(tr.cast("bigint") * w).cast("bigint").alias("total_reactions"),
        F.countDistinct("linkedin_url").alias("total_engagers"),
    )


def post_refresh_schedule(posts: DataFrame, as_of: str, **rule) -> DataFrame:
    """Each post's refresh status (due, cooling or done) and when it next becomes due."""
    max_scrapes = rule.get("max_scrapes", MAX_SCRAPES)
    give_up = rule.get("give_up_after", GIVE_UP_AFTER)
    days = rule.get("cooldown_days", COOLDOWN_DAYS)
    sc = F.col("scrape_count")
    tr = F.col("total_reactions")
    done = sc.isNull() | (sc >= max_scrapes) | ((sc >= give_up) & (tr.isNull() | (tr == 0)))
    due = F.coalesce(due_predicate(as_of, **rule), F.lit(False))
    status = F.when(due, F.lit("due")).when(done, F.lit("done")).otherwise(F.lit("cooling"))
    due_from = F.when(
        (status != "done") & F.col("last_scraped_at").isNotNull(),
        F.col("last_scraped_at") + F.expr(f"INTERVAL {int(days)} DAYS"),
    )
    return posts.select("id", "post_url", status.alias("status"), due_from.cast("timestamp_ntz").alias("due_from"))


def post_url_collisions(posts: DataFrame) -> DataFrame:
    """Posts whose URLs differ only by query string, with the size of their group."""
    keyed = posts.filter(F.col("post_url").isNotNull()).select(
        "id", "post_url", strip_query("post_url").alias("stripped_url")
    )
    sizes = keyed.groupBy("stripped_url").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size >= 2")
    return keyed.join(sizes, "stripped_url").select("id", "post_url", "stripped_url", "group_size")


def reaction_growth(scrapes: DataFrame) -> DataFrame:
    """Change in a post's reported total between consecutive logged scrapes (by time, then id).

    No window per post: a busy post would put all of its scrapes in one task. Instead the scrapes
    with a URL get dense ranks in (post URL, time, id) order from a range-partitioned sort, and each
    row meets its predecessor through an equi-join on rank - 1; the predecessor counts only when it
    belongs to the same post. Rows without a URL have no predecessor and skip the sort entirely.
    """
    has_url = F.col("post_url").isNotNull()
    order = [F.col("post_url").asc(), F.col("ran_at").asc_nulls_last(), F.col("id").asc()]
    ranked = with_sequential_ids(
        scrapes.filter(has_url).select("id", "post_url", "ran_at", "reactions_count"), order, "_rank", 0
    )
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        F.col("post_url").alias("_prev_url"),
        F.col("reactions_count").alias("_prev_count"),
        F.col("ran_at").alias("_prev_at"),
    )
    same_post = F.col("_prev_url") == F.col("post_url")
    # Zone-less timestamps are subtracted as they are, so no clock change of the session's zone counts.
    seconds = (F.col("ran_at") - F.col("_prev_at")).cast("interval second").cast("decimal(24, 6)").cast("double")
    prev_count = F.when(same_post, F.col("_prev_count")).cast("int")
    with_prev = ranked.join(prev, "_rank", "left").select(
        "id",
        "post_url",
        "ran_at",
        "reactions_count",
        prev_count.alias("prev_reactions_count"),
        (F.col("reactions_count") - prev_count).cast("int").alias("delta"),
        F.when(same_post, seconds / F.lit(3600.0)).alias("hours_since_prev"),
    )
    without_url = scrapes.filter(~has_url).select(
        "id",
        "post_url",
        "ran_at",
        "reactions_count",
        F.lit(None).cast("int").alias("prev_reactions_count"),
        F.lit(None).cast("int").alias("delta"),
        F.lit(None).cast("double").alias("hours_since_prev"),
    )
    return with_prev.unionByName(without_url)


def register_posts(posts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Posts after applying hand-entered submissions (one row per distinct submitted URL).

    Each label takes the latest non-NULL submitted value (ties: greatest value), else the post's
    current value. Known posts keep their id and refresh state; new URLs get the defaults and ids
    above the current maximum in order of first submission, then URL.
    """
    from leadloom.functions import py_strip
    from leadloom.operators.ids import next_id_base

    fields = ["post_name", "sponsored", "time_to_create", "sentiment", "target_audience", "video_type"]
    subs = submissions.withColumn("post_url", py_strip("post_url")).filter(
        F.col("post_url").isNotNull() & (F.col("post_url") != "")
    )
    # max_by skips rows whose ordering is NULL, so NULL labels never win over earlier values.
    latest = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.struct(F.col("submitted_at"), F.col(f)))).alias(f"_s_{f}")
        for f in fields
    ]
    agg = subs.groupBy("post_url").agg(F.min("submitted_at").alias("_first_at"), *latest)
    known = posts.filter(F.col("post_url").isNotNull()).select(
        "post_url", "id", "scrape_count", "total_reactions", "enriched", *[F.col(f).alias(f"_p_{f}") for f in fields]
    )
    joined = agg.join(known, "post_url", "left")
    label_cols = [F.coalesce(F.col(f"_s_{f}"), F.col(f"_p_{f}")).alias(f) for f in fields]
    old = joined.filter(F.col("id").isNotNull()).select(
        "id", "post_url", *label_cols, "scrape_count", "total_reactions", "enriched", F.lit(False).alias("is_new")
    )
    new = with_sequential_ids(
        joined.filter(F.col("id").isNull()).drop("id"), ["_first_at", "post_url"], "id", next_id_base(posts)
    ).select(
        "id",
        "post_url",
        *label_cols,
        F.lit(0).alias("scrape_count"),
        F.lit(0).alias("total_reactions"),
        F.lit(False).alias("enriched"),
        F.lit(True).alias("is_new"),
    )
    return old.unionByName(new).select(
        "id", "post_url", *fields, "scrape_count", "total_reactions", "enriched", "is_new"
    )


def next_posts_after_registration(posts: DataFrame, registered: DataFrame) -> DataFrame:
    """The whole posts table with registrations applied; untouched posts unchanged."""
    fields = ["post_name", "sponsored", "time_to_create", "sentiment", "target_audience", "video_type"]
    upd = registered.filter(~F.col("is_new")).select("id", *[F.col(f).alias(f"_r_{f}") for f in fields], F.lit(True).alias("_hit"))
    merged = posts.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in posts.columns]
    new = registered.filter(F.col("is_new")).drop("is_new")
    return merged.select(*cols).unionByName(new, allowMissingColumns=True).select(*posts.columns)


def number_requests(requests: DataFrame) -> DataFrame:
    """Request lists with gapless positions from 1: one row per service and URL, at the URL's earliest ``place``.

    URLs are raw text; NULL and empty ones can't be requested.
    """
    first = requests.where("url <> ''").groupBy("service", "url").agg(F.min("place").alias("place"))
    lined = with_sequential_ids(first, ["service", "place", "url"], "line", 0)
    starts = lined.groupBy("service").agg(F.min("line").alias("start"))  # one row per service
    return lined.join(F.broadcast(starts), "service").select("service", "url", (F.col("line") - F.col("start") + 1).cast("int").alias("position"))
