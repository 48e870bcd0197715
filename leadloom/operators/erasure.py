"""Erasing people who ask for it from every stored and landed table.

What may name a person is a *mark*: ``url:`` and a profile's key without trailing slashes, ``vid:`` and a contact's
number, or ``name:`` and a name in a classifier's context. Rows and page entries go if a mark of theirs is covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions import url_key
from leadloom.operators.people import resolve_people
from leadloom.operators.skew import spread_nulls
from leadloom.session import checkpoint_root

#: The tables that hold people: those with one person a row, and landed pages with many.
TABLES = (
    "engagers", "legacy_engagers", "contacts", "profiles", "contact_patches",
    "classifier_responses", "contact_pages", "cursor_contact_pages", "reaction_pages",
)
#: Columns that hold a profile's URL wherever they appear.
URL_COLUMNS = ("linkedin_url", "hs_linkedin_url", "url_key")


def url_column(name: str, columns: list[str]) -> str | None:
    """The column of a table that says by URL whom a row is about."""
    return "requested_url" if name == "profiles" else next((c for c in URL_COLUMNS if c in columns), None)


def is_personal(name: str, columns: list[str]) -> bool:
    return name in TABLES or "vid" in columns or url_column(name, columns) is not None


def url_mark(url) -> Column:
    """NULL for a missing or blank URL."""
    bare = F.rtrim(url_key(url), F.lit("/"))
    return F.when(bare != "", F.concat(F.lit("url:"), bare))


def vid_mark(vid) -> Column:
    return F.concat(F.lit("vid:"), vid.cast("string"))


def covered_profiles(urls: DataFrame, engagers: DataFrame, contacts: DataFrame) -> DataFrame:
    """``mark`` of every profile that a request in ``urls`` (profile_url) covers: all those of the same person."""
    asked = urls.select(url_mark("profile_url").alias("mark")).where("mark is not null").distinct()
    profiles = resolve_people(engagers, contacts).select("person_key", url_mark("url_key").alias("mark"))
    people = profiles.join(asked, "mark").select("person_key").distinct()
    return profiles.join(people, "person_key").select("mark").union(asked).distinct()


def split_rows(rows: DataFrame, mark: Column, covered: DataFrame) -> DataFrame:
    """``rows`` with ``gone``: whether their mark is covered."""
    marked = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_mark", mark)
    marked = marked.withColumn("mark", spread_nulls("_mark", "_row")).drop("_row", "_mark")
    return marked.join(covered.withColumn("gone", F.lit(True)), "mark", "left").drop("mark").withColumn("gone", F.coalesce("gone", F.lit(False)))


def find_marks(rows: DataFrame, marks: Column, covered: DataFrame) -> DataFrame:
    """``rows`` with ``found``: the covered ones among their ``marks``, an array.

    The answer depends on the marks alone, so it is found once for equal lists, and the rows' other columns are
    shuffled once.
    """
    marked = rows.withColumn("_marks", F.array_sort(F.array_distinct(F.array_compact(marks)))).withColumn("_row", F.monotonically_increasing_id())
    marked = marked.withColumn("_hash", F.when(F.size("_marks") > 0, F.sha2(F.to_json("_marks"), 256)))
    marked = marked.withColumn("_list", spread_nulls("_hash", "_row")).drop("_hash", "_row")
    each = marked.select("_list", F.explode("_marks").alias("mark")).distinct()
    found = each.join(covered, "mark").groupBy("_list").agg(F.collect_list("mark").alias("found"))
    none = F.array().cast("array<string>")
    return marked.join(found, "_list", "left").drop("_marks", "_list").withColumn("found", F.coalesce("found", none))


def without_reactor(item: Column, item_type) -> Column:
    """A reaction whose reactor has no data left."""
    fields = item_type["reactor"].dataType.fields
    return item.withField("reactor", F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))


class Erasure:
    """The next versions of all tables that hold personal data, without the people behind ``urls`` (profile_url).

    ``tables`` maps names to DataFrames: those in ``TABLES``, and any others with a vid or a profile URL. ``kept`` holds
    the next versions, ``counts`` one row per table with the number of rows or page entries erased and kept. A reaction
    page keeps its length, which ends a fetch: only the data about the reactor goes. Erasing again finds nothing.
    """

    def __init__(self, tables: dict[str, DataFrame], urls: DataFrame):
        checkpoint_root(urls.sparkSession)
        profiles = covered_profiles(urls, tables["engagers"], tables["contacts"]).checkpoint()
        self.kept: dict[str, DataFrame] = {}
        self._counts: list[DataFrame] = []

        urls_of = {name: url_column(name, rows.columns) for name, rows in tables.items()}
        flagged = {name: split_rows(tables[name], url_mark(column), profiles) for name, column in urls_of.items() if column}
        vids = flagged["contacts"].where("gone").select(vid_mark(F.col("vid")).alias("mark")).distinct().checkpoint()
        for name, rows in tables.items():
            if "vid" in rows.columns and name not in flagged:
                flagged[name] = split_rows(rows, vid_mark(F.col("vid")), vids)
        names = flagged["engagers"].where("gone and name is not null").select(F.concat(F.lit("name:"), "name").alias("mark")).distinct()
        lines = F.filter(F.split("context", "\n"), lambda line: line.startswith("Name: "))
        said = F.transform(lines, lambda line: F.concat(F.lit("name:"), F.substr(line, F.lit(7))))
        flagged["classifier_responses"] = find_marks(tables["classifier_responses"], said, names).withColumn("gone", F.size("found") > 0)
        for name, rows in flagged.items():
            self.kept[name] = rows.where("not gone").select(tables[name].columns)
            self._count(name, rows.select(F.col("gone").cast("long").alias("gone"), F.lit(1).alias("entries")))

        either = profiles.union(vids)
        url = lambda entry: url_mark(F.try_element_at(entry["properties"], F.lit("hs_linkedin_url")))
        listed = lambda entry: url_mark(F.try_element_at(entry["properties"], F.lit("hs_linkedin_url"))["value"])
        self._entries("contact_pages", tables, "body.contacts", lambda e: [listed(e), vid_mark(e["vid"])], either)
        self._entries("cursor_contact_pages", tables, "body.results", lambda e: [url(e), vid_mark(e["id"])], either)
        self._entries("reaction_pages", tables, "items", lambda e: [url_mark(e["reactor"]["profile_url"])], profiles)

    def _count(self, name: str, rows: DataFrame) -> None:
        gone, entries = F.coalesce(F.sum("gone"), F.lit(0)), F.coalesce(F.sum("entries"), F.lit(0))
        self._counts.append(rows.agg(F.lit(name).alias("table_name"), gone.cast("long").alias("erased"), (entries - gone).cast("long").alias("kept")))

    def _entries(self, name: str, tables: dict[str, DataFrame], path: str, marks, covered: DataFrame) -> None:
        """Erase entries of the array at ``path`` in landed pages; the pages stay."""
        entries = F.col(path)
        pages = find_marks(tables[name], F.flatten(F.transform(entries, lambda e: F.array(*marks(e)))), covered)
        gone = lambda e: F.arrays_overlap(F.array_compact(F.array(*marks(e))), F.col("found"))
        self._count(name, pages.select(F.size(F.filter(entries, gone)).alias("gone"), F.size(entries).alias("entries")).where(entries_known()))
        column, _, field = path.partition(".")
        if field:
            left = F.filter(entries, lambda e: ~F.coalesce(gone(e), F.lit(False)))
            new = F.when(F.size("found") > 0, F.col(column).withField(field, left)).otherwise(F.col(column))
        else:
            item_type = tables[name].schema[column].dataType.elementType
            new = F.transform(entries, lambda e: F.when(gone(e), without_reactor(e, item_type)).otherwise(e))
        self.kept[name] = pages.withColumn(column, new).select(tables[name].columns)

    @property
    def counts(self) -> DataFrame:
        out = self._counts[0]
        for rows in self._counts[1:]:
            out = out.union(rows)
        return out


def entries_known() -> Column:
    """Pages without an array have no entries; the size of NULL may read as -1."""
    return F.col("entries") >= 0

