"""Recognising the people behind profile URLs, and keeping one CRM contact for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import url_key
from leadloom.operators.ids import with_sequential_ids
from leadloom.operators.skew import hot_keys, join_unique
from leadloom.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``first`` (the smallest id that links reach) of every id in ``links`` (a, b).

    Every id points to a smaller one. In turns, ids that share a neighbour are pointed to the smallest one near
    them, until each points to the first of its component, which takes a number of rounds that grows with the
    logarithm of the longest chain. Rows are grouped by neighbour, never by component.
    """
    checkpoint_root(links.sparkSession)
    points = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    points = points.checkpoint()
    rows = points.count()
    while rows:
        # Larger neighbours of an id point to the smallest id near it ...
        near = points.union(points.select("b", "a")).toDF("id", "other")
        smallest = near.groupBy("id").agg(F.min("other").alias("least"), F.count("*").alias("n"))
        smallest = smallest.select("id", F.least("id", "least").alias("least"), "n").checkpoint()
        hot = hot_keys(smallest, "id", "n", rows)
        raised = join_unique(near.where("other > id"), smallest.drop("n"), hot, "id").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        # ... and then the smaller ones do, and the id itself.
        least = raised.groupBy("a").agg(F.min("b").alias("least"))
        lowered = raised.join(least, "a")
        new = lowered.where("b > least").select("b", "least").union(lowered.select("a", "least")).toDF("a", "b").distinct().checkpoint()
        changed = new.join(points, ["a", "b"], "left_anti").limit(1).count() or points.join(new, ["a", "b"], "left_anti").limit(1).count()
        points, rows = new, new.count()
        if not changed:
            break
    ends = points.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("first"))
    return points.toDF("id", "first").union(ends)


def same_person_marks(engagers: DataFrame) -> DataFrame:
    """url_key and mark: profiles that share a mark belong to one person.

    A mark is the key without trailing slashes, or the name together with the headline if neither is blank.
    """
    name, headline = url_key("name"), url_key("headline")
    both = (name != "") & (headline != "")
    named = F.when(both, F.md5(F.to_json(F.array(name, headline)).cast("binary")))
    return engagers.select(url_key("linkedin_url").alias("url_key"), named.alias("mark"))


def resolve_people(engagers: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per personal profile: the person it belongs to, their number of profiles, and whether the CRM has them.

    The person is named by the smallest key of their profiles. Profiles that share a name and headline are
    linked through their first one, so a very common name costs one link a profile.
    """
    crm = contacts.select(url_key("hs_linkedin_url").alias("url_key"), F.lit(True).alias("in_crm"))
    seen = engagers.select(url_key("linkedin_url").alias("url_key"), F.lit(False).alias("in_crm"))
    keys = crm.union(seen).where(F.col("url_key").contains("/in/")).groupBy("url_key").agg(F.max("in_crm").alias("in_crm"))
    # Numbers in the order of the keys: the smallest number of a person is their smallest key.
    profiles = with_sequential_ids(keys, ["url_key"], "id", 0).checkpoint()
    total = profiles.count()

    bare = profiles.select("url_key", F.rtrim("url_key", F.lit("/")).alias("mark"))
    marks = same_person_marks(engagers).where("mark is not null").distinct().union(bare)
    marked = marks.join(profiles.select("url_key", "id"), "url_key").select("id", "mark").checkpoint()
    shared = marked.groupBy("mark").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").checkpoint()
    links = join_unique(marked, shared.drop("n"), hot_keys(shared, "mark", "n", total), "mark").select(F.col("id").alias("a"), "b")

    found = profiles.join(connected(links), "id", "left").select("url_key", "in_crm", "id", F.coalesce("first", "id").alias("first")).checkpoint()
    people = found.groupBy("first").agg(F.min("url_key").alias("person_key"), F.count("*").alias("profiles"), F.max("in_crm").alias("in_crm"))
    people = people.checkpoint()
    return join_unique(found.select("url_key", "first"), people, hot_keys(people, "first", "profiles", total), "first").select(
        "url_key", "person_key", "profiles", "in_crm"
    )


def merge_contacts(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """One contact per person: that with the smallest vid, its gaps filled from the person's others by vid.

    ``people`` is the result of ``resolve_people``. A position comes with its audience. ``merged_vids`` lists the
    contacts that are folded into the one that stays.
    """
    persons = people.select("url_key", "person_key")
    keyed = contacts.withColumn("url_key", url_key("hs_linkedin_url")).join(persons, "url_key", "left")
    alone = F.concat(F.lit("vid:"), F.col("vid").cast("string"))
    keyed = keyed.withColumn("person", F.coalesce(F.concat(F.lit("key:"), F.col("person_key")), alone))

    def filled(field, *more):
        """The field (and what goes with it) of the first contact that has it."""
        value = F.struct(field, *more)
        has = F.coalesce(F.col(field), F.lit("")) != ""
        return F.coalesce(F.min_by(value, F.when(has, F.col("vid"))), F.min_by(value, "vid"))

    merged = keyed.groupBy("person").agg(
        F.min("vid").alias("vid"),
        F.min_by(F.struct("hs_linkedin_url"), "vid").alias("url"),
        filled("company").alias("company"),
        filled("jobtitle").alias("jobtitle"),
        filled("engager_audience", "engager_bucketed_position").alias("audience"),
        F.array_sort(F.collect_list("vid")).alias("vids"),
    )
    return merged.select(
        "vid", "url.hs_linkedin_url", "company.company", "jobtitle.jobtitle", "audience.engager_audience",
        "audience.engager_bucketed_position", F.slice("vids", 2, F.greatest(F.size("vids") - 1, F.lit(0))).alias("merged_vids"),
    )


def merge_requests(merged: DataFrame) -> DataFrame:
    """One CRM request per contact to fold into another."""
    return merged.select("vid", F.explode("merged_vids").alias("merged_vid")).select(
        F.concat_ws(":", F.lit("merge"), "merged_vid", "vid").alias("request_key"), F.lit("merge").alias("action"), "vid", "merged_vid"
    )
