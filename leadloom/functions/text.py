"""Text rules for profile URLs, post URLs and person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split()/str.strip() whitespace set (29 characters), as a Java regex class.
# Spark's trim() only removes spaces, so it is not used for these rules.
PY_WHITESPACE = (
    "[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
#: The same characters as a text: trimming them needs no search through the whole value.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove leading and trailing whitespace the way Python's ``str.strip()`` does."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def url_key(c) -> Column:
    """Identity key of a profile URL: stripped and lower-cased; scheme, slash and query untouched.

    Lower-casing maps each character by itself. ``lower`` would turn a dotted capital I into two
    characters and a capital sigma at a word's end into its final form, so these two go first.
    """
    return F.lower(F.translate(py_strip(c), "\u0130\u03a3", "i\u03c3"))


def strip_query(c) -> Column:
    """The URL text before its first ``?`` (the whole text when there is none)."""
    return F.substring_index(_col(c), "?", 1)


def contains_profile_path(c) -> Column:
    """A personal profile URL contains ``/in/`` (case-sensitive); NULL is not one."""
    return F.coalesce(_col(c).contains("/in/"), F.lit(False))


def is_blank_or_null(c) -> Column:
    """NULL or exactly the empty string (whitespace counts as a value)."""
    return F.coalesce(_col(c) == F.lit(""), F.lit(True))


def split_name(c) -> tuple[Column, Column]:
    """First and last name from a display name.

    The first whitespace-separated token is the first name and the remaining tokens, joined by
    single spaces, are the last name. NULL or blank names give ``''`` and ``''``.
    """
    tokens = F.filter(F.split(F.coalesce(_col(c), F.lit("")), f"{PY_WHITESPACE}+"), lambda t: t != "")
    first = F.coalesce(F.get(tokens, 0), F.lit(""))
    rest = F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), " ")
    return first, F.coalesce(rest, F.lit(""))


def well_formed(text: str) -> str:
    """Text that can be stored as UTF-8: half a surrogate pair, as a cut reply may hold, becomes U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
