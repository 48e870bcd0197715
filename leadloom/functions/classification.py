"""Audience classification: the text a classifier sees, and how its replies are read."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import well_formed

# The valid audience labels; anything else falls back to "Other".
AUDIENCES = (
    "Venture Capital Related",
    "Venture Capital Backed Startup",
    "Marketing Agency",
    "Other",
)

FALLBACK = "Other"


def classification_context(company: Column, title: Column, name: Column, headline: Column) -> Column:
    """Classifier input: company and title lines always (NULL printed as None), then name and
    headline lines only when they are non-empty."""

    def optional(label: str, c: Column) -> Column:
        return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(label), c))

    return F.concat_ws(
        "\n",
        F.concat(F.lit("Company: "), F.coalesce(company, F.lit("None"))),
        F.concat(F.lit("Title: "), F.coalesce(title, F.lit("None"))),
        optional("Name: ", name),
        optional("Headline: ", headline),
    )


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def read_reply(status: str | None, response: str | None) -> tuple[str, str | None, bool]:
    """(audience, position, parsed) of one reply; see ``parse_reply``."""
    try:
        reply = json.loads(response, parse_constant=_reject_constant) if status == "ok" and response else None
    except (ValueError, RecursionError):
        reply = None
    if not isinstance(reply, dict):
        return FALLBACK, FALLBACK, False
    if reply.get("audience", FALLBACK) not in list(AUDIENCES):
        return FALLBACK, FALLBACK, True
    position = reply.get("position", FALLBACK)
    if position is not None:
        position = well_formed(position) if isinstance(position, str) else json.dumps(position)
    return reply.get("audience", FALLBACK), position, True


def _read_batch(status: pd.Series, response: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_reply(*r) for r in zip(status, response)], columns=["audience", "position", "parsed"])


def parse_reply(status: Column, response: Column) -> Column:
    """``STRUCT<audience, position, parsed>`` from a classifier reply.

    A reply counts only when its status is 'ok' and the whole text is one JSON object; the built-in
    JSON functions also accept single quotes and text after the object, so replies are read in Arrow
    batches. Missing keys default to Other; an explicit null position stays NULL; an audience outside
    the valid labels turns both fields into Other.
    """
    return F.pandas_udf(_read_batch, "audience STRING, position STRING, parsed BOOLEAN")(status, response)


# A person's company tells the audience, their title the position. The first match counts.
_COMPANY_WORDS = (
    (re.compile(r"capital|ventures|vc\b|invest|fund", re.I), "Venture Capital Related"),
    (re.compile(r"agency|media|studio|creative|marketing", re.I), "Marketing Agency"),
    (re.compile(r"labs|analytics|software|tech|ai\b|\.io|systems|cloud", re.I), "Venture Capital Backed Startup"),
)


def keyword_classifier(context: str) -> str:
    """A deterministic keyword model with the classifier interface (context in, JSON text out).

    It stands in for a hosted model when none is supplied: the audience comes from words in the company
    line, and the position is the title as it stands.
    """
    lines = dict(line.split(": ", 1) for line in context.split("\n") if ": " in line)
    company = lines.get("Company", "")
    audience = next((label for words, label in _COMPANY_WORDS if words.search(company)), FALLBACK)
    return json.dumps({"audience": audience, "position": lines.get("Title", FALLBACK)})
