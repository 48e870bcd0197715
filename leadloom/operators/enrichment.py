"""Contact enrichment: queue incomplete contacts, look up profiles, classify, emit minimal patches."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions import is_blank_or_null
from leadloom.functions.classification import FALLBACK, classification_context, parse_reply
from leadloom.functions.text import well_formed
from leadloom.operators.ids import next_id_base, with_sequential_ids
from leadloom.schemas import CONTACT_PROPERTIES
from leadloom.session import scratch_path
from leadloom.sources.lookups import SUCCEEDED, extract_current_job, latest_landing

ENRICHED_FIELDS = ("company", "jobtitle", "engager_audience", "engager_bucketed_position")
DEFAULT_LIMIT = 100


def needs_enrichment(contacts: DataFrame) -> DataFrame:
    """Contacts missing (NULL or '') any of company, job title, audience or position."""
    cond = F.lit(False)
    for f in ENRICHED_FIELDS:
        cond = cond | is_blank_or_null(f)
    return contacts.filter(cond)


def enrichment_queue(contacts: DataFrame, uploads: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The contacts one run enriches.

    Candidates in arrival order: CRM contacts by vid, then just-uploaded leads (no vid, nothing
    filled) by URL, name and headline. The cap applies before unusable rows are marked: a row whose
    lookup URL is NULL or '' keeps its place but is never looked up.
    """
    null_s = F.lit(None).cast("string")
    crm = needs_enrichment(contacts).select(
        F.lit(0).alias("_src"),
        "vid",
        "hs_linkedin_url",
        null_s.alias("linkedin_url"),
        null_s.alias("name"),
        null_s.alias("headline"),
        *ENRICHED_FIELDS,
    )
    leads = uploads.select(
        F.lit(1).alias("_src"),
        F.lit(None).cast("bigint").alias("vid"),
        null_s.alias("hs_linkedin_url"),
        "linkedin_url",
        "name",
        "headline",
        *[null_s.alias(f) for f in ENRICHED_FIELDS],
    )
    candidates = crm.unionByName(leads)
    keys = ["_src", "vid", "linkedin_url", "name", "headline"]
    order = [F.col(k).asc_nulls_first() for k in keys]
    if limit is not None:
        top = candidates.orderBy(*order).limit(int(limit))
        ranked = top.withColumn("queue_pos", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = with_sequential_ids(candidates, keys, "queue_pos", 0)
    return ranked.select(
        F.col("queue_pos").cast("int").alias("queue_pos"),
        "vid",
        F.coalesce(F.col("hs_linkedin_url"), F.col("linkedin_url")).alias("lookup_url"),
        "name",
        "headline",
        *ENRICHED_FIELDS,
    )


def lookup_requests(queue: DataFrame) -> DataFrame:
    """Distinct usable lookup URLs of a queue (raw text)."""
    return queue.filter(~is_blank_or_null("lookup_url")).select("lookup_url").distinct()


def lookup_results(queue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each queued row with its lookup status: no_url, lookup_failed or looked_up, plus company/title."""
    latest = latest_landing(profiles, ["status"]).select(
        F.col("requested_url").alias("lookup_url"), F.col("fetched_at").alias("_fetched_at"), F.col("status").alias("_status")
    )
    jobs = extract_current_job(profiles).select(
        F.col("requested_url").alias("lookup_url"), F.col("fetched_at").alias("_fetched_at"), "company", "title"
    ).dropDuplicates(["lookup_url", "_fetched_at"])
    usable = ~is_blank_or_null("lookup_url")
    joined = (
        queue.select(
            "queue_pos",
            "vid",
            "lookup_url",
            "name",
            "headline",
            *[F.col(f).alias(f"cur_{f}") for f in ENRICHED_FIELDS],
        )
        .join(latest, "lookup_url", "left")
        .join(jobs, ["lookup_url", "_fetched_at"], "left")
    )
    status = (
        F.when(~usable, F.lit("no_url"))
        .when(F.coalesce(F.col("_status") == SUCCEEDED, F.lit(False)), F.lit("looked_up"))
        .otherwise(F.lit("lookup_failed"))
    )
    looked = F.col("_status") == SUCCEEDED
    return joined.select(
        "queue_pos",
        "vid",
        "lookup_url",
        "name",
        "headline",
        *[f"cur_{f}" for f in ENRICHED_FIELDS],
        status.alias("lookup_status"),
        F.when(looked, F.col("company")).alias("company"),
        F.when(looked, F.col("title")).alias("title"),
    )


def contexts(results: DataFrame) -> DataFrame:
    """The classifier text of every looked-up queued contact."""
    return results.filter(F.col("lookup_status") == "looked_up").select(
        "queue_pos",
        "vid",
        "company",
        "title",
        classification_context(F.col("company"), F.col("title"), F.col("name"), F.col("headline")).alias("context"),
    )


def landed_replies(responses: DataFrame) -> DataFrame:
    """Per distinct context, its latest landed reply read by the reply rules."""
    latest = responses.groupBy("context").agg(
        F.max_by(F.struct("status", "response"), F.struct("responded_at", "status", "response")).alias("_r")
    )
    return latest.select("context", parse_reply(F.col("_r.status"), F.col("_r.response")).alias("p")).select(
        "context", "p.audience", "p.position", "p.parsed"
    )


def classify_audience(contexts_df: DataFrame, classifier: Callable[[str], str | None]) -> DataFrame:
    """Classify each distinct context once with a user-supplied model, never failing the run.

    The model runs in ``mapInPandas`` over the distinct contexts and its raw replies are written
    once to the shared checkpoint folder before being read, so a recomputed partition never calls
    the model again. A raised error or a reply that is not text counts as status 'error' (Other, Other).
    """
    distinct = contexts_df.select("context").filter(F.col("context").isNotNull()).distinct()

    def call(batches):
        for pdf in batches:
            replies, statuses = [], []
            for text in pdf["context"]:
                try:
                    reply = classifier(text)
                except Exception:
                    reply = None
                reply = well_formed(reply) if isinstance(reply, str) else None
                replies.append(reply)
                statuses.append("ok" if reply is not None else "error")
            yield pd.DataFrame({"context": pdf["context"], "response": replies, "status": statuses})

    raw = distinct.mapInPandas(call, "context STRING, response STRING, status STRING")
    spark = contexts_df.sparkSession
    path = scratch_path(spark, "classifier-replies")
    raw.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema("context STRING, response STRING, status STRING").parquet(path)
    return stored.select("context", parse_reply(F.col("status"), F.col("response")).alias("p"), "status").select(
        "context", "p.audience", "p.position", "status"
    )


def _changed(new, old):
    return new.isNotNull() & (new != F.lit("")) & (old.isNull() | (new != old))


def diff_enrichment(ctx: DataFrame, results: DataFrame, replies: DataFrame) -> DataFrame:
    """Field changes per contact: new values that are non-NULL, non-empty and differ from the CRM's.

    The audience and position come from the context's reply, or Other and Other when none landed.
    """
    current = results.select("queue_pos", *[f"cur_{f}" for f in ENRICHED_FIELDS])
    answers = replies.select("context", F.col("audience").alias("_aud"), F.col("position").alias("_pos"), F.lit(True).alias("_has"))
    joined = ctx.filter(F.col("vid").isNotNull()).join(current, "queue_pos").join(answers, "context", "left")
    has = F.col("_has").isNotNull()
    new_values = {
        "company": F.col("company"),
        "jobtitle": F.col("title"),
        "engager_audience": F.when(has, F.col("_aud")).otherwise(F.lit(FALLBACK)),
        "engager_bucketed_position": F.when(has, F.col("_pos")).otherwise(F.lit(FALLBACK)),
    }
    entries = []
    for prop, new in new_values.items():
        entries += [F.lit(prop), F.when(_changed(new, F.col(f"cur_{prop}")), new)]
    changes = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return joined.select("vid", changes.alias("changes")).filter(F.size("changes") > 0)


def patch_records(diffs: DataFrame, snapshot: int | None = None) -> DataFrame:
    """One update record per contact with changes.

    The key names the contact, the changes and the CRM ``snapshot`` they are changes to. A rerun gives the same
    keys; another change, or one that a newer snapshot still lacks, is another request.
    """
    values = [F.coalesce(F.try_element_at("changes", F.lit(f)), F.lit("")) for f in ENRICHED_FIELDS]  # no change is ''
    content = F.concat_ws("\u0001", F.lit("" if snapshot is None else str(snapshot)), *values)
    return diffs.select(
        F.concat_ws(":", F.lit("update"), "vid", F.md5(content.cast("binary"))).alias("request_key"),
        F.lit("update").alias("action"),
        "vid",
        F.col("changes").alias("properties"),
    )


def company_title_patch(ctx: DataFrame) -> DataFrame:
    """Company and job-title patch per looked-up contact: NULLs omitted, '' kept, emitted even if empty."""
    props = F.map_filter(
        F.create_map(F.lit("company"), F.col("company"), F.lit("jobtitle"), F.col("title")),
        lambda k, v: v.isNotNull(),
    )
    return ctx.filter(F.col("vid").isNotNull()).select("vid", props.alias("properties"))


def enrichment_counts(results: DataFrame, patches: DataFrame) -> DataFrame:
    """One-row report of an enrichment run."""
    props = F.col("properties")
    tagged = results.select(
        F.lit("q").alias("tag"),
        F.col("lookup_status").alias("status"),
        F.col("vid").isNull().alias("no_vid"),
        F.lit(None).cast("map<string,string>").alias("properties"),
    ).unionByName(
        patches.select(
            F.lit("p").alias("tag"),
            F.lit(None).cast("string").alias("status"),
            F.lit(False).alias("no_vid"),
            "properties",
        )
    )
    tag = F.col("tag")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    looked = (tag == "q") & (F.col("status") == "looked_up")
    return tagged.agg(
        n(tag == "q").alias("queued"),
        n((tag == "q") & (F.col("status") == "no_url")).alias("no_url"),
        n((tag == "q") & (F.col("status") == "lookup_failed")).alias("lookup_failed"),
        n(looked).alias("looked_up"),
        n(looked & F.col("no_vid")).alias("no_vid"),
        n(tag == "p").alias("patched"),
        *[
            n((tag == "p") & F.map_contains_key(props, F.lit(p))).alias(name)
            for p, name in (
                ("company", "companies"),
                ("jobtitle", "titles"),
                ("engager_audience", "audiences"),
                ("engager_bucketed_position", "positions"),
            )
        ],
    )


def apply_contact_changes(contacts: DataFrame, creates: DataFrame, patches: DataFrame) -> DataFrame:
    """The CRM snapshot after the create and patch outboxes are applied.

    Created contacts take fresh vids above the current maximum (in request-key order) and only
    their profile URL; each patch replaces exactly the fields it holds.
    """
    created = with_sequential_ids(
        creates.select("request_key", F.col("properties")["hs_linkedin_url"].alias("hs_linkedin_url")),
        ["request_key"],
        "vid",
        next_id_base(contacts, "vid"),
    ).select(
        "vid",
        "hs_linkedin_url",
        *[F.lit(None).cast("string").alias(f) for f in ENRICHED_FIELDS],
        F.lit("created").alias("source"),
    )
    p = patches.select("vid", F.col("properties").alias("_p"))
    merged = contacts.join(p, "vid", "left")
    hit = F.col("_p").isNotNull()

    def field(f):
        return F.when(hit & F.map_contains_key(F.col("_p"), F.lit(f)), F.col("_p")[f]).otherwise(F.col(f)).alias(f)

    existing = merged.select(
        "vid",
        field("hs_linkedin_url"),
        *[field(f) for f in ENRICHED_FIELDS],
        F.when(hit, F.lit("patched")).otherwise(F.lit("existing")).alias("source"),
    )
    return existing.unionByName(created).select("vid", *CONTACT_PROPERTIES, "source")
