"""Classifier input text and reply rules."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from leadloom.functions.classification import AUDIENCES, classification_context, keyword_classifier, parse_reply
from leadloom.operators.enrichment import classify_audience


def test_context_lines(spark):
    df = spark.createDataFrame(
        [("Acme", None, "Ana", ""), (None, "CEO", None, "Builder"), ("", "", " ", None)],
        "company STRING, title STRING, name STRING, headline STRING",
    )
    got = [r[0] for r in df.select(classification_context(F.col("company"), F.col("title"), F.col("name"), F.col("headline"))).collect()]
    assert got == [
        "Company: Acme\nTitle: None\nName: Ana",
        "Company: None\nTitle: CEO\nHeadline: Builder",
        "Company: \nTitle: \nName:  ",
    ]


def test_reply_rules(spark):
    replies = [
        ("ok", '{"audience": "Marketing Agency", "position": "Partnerships"}', ("Marketing Agency", "Partnerships", True)),
        ("ok", '{"audience": "Marketing Agency", "position": null}', ("Marketing Agency", None, True)),
        ("ok", '{"audience": "Marketing Agency"}', ("Marketing Agency", "Other", True)),
        ("ok", "{}", ("Other", "Other", True)),
        ("ok", '{"audience": "marketing agency", "position": "CEO"}', ("Other", "Other", True)),
        ("ok", '{"audience": null, "position": "CEO"}', ("Other", "Other", True)),
        ("ok", '```json\n{"audience": "Other"}\n```', ("Other", "Other", False)),
        ("ok", "[1, 2]", ("Other", "Other", False)),
        ("ok", None, ("Other", "Other", False)),
        ("error", '{"audience": "Marketing Agency"}', ("Other", "Other", False)),
        # A made-up reply cut in the middle of an emoji.
        ("ok", '{"audience": "Marketing Agency", "position": "CEO \\ud83d"}', ("Marketing Agency", "CEO \ufffd", True)),
    ]
    df = spark.createDataFrame([(s, r) for s, r, _ in replies], "status STRING, response STRING")
    got = [tuple(r[0]) for r in df.select(parse_reply(F.col("status"), F.col("response"))).collect()]
    assert got == [e for _, _, e in replies]


def test_keyword_classifier_answers_valid_json():
    for ctx in ["Company: Bridor Ventures\nTitle: Partner", "Company: None\nTitle: None", "Company: X Labs\nTitle: CEO"]:
        reply = json.loads(keyword_classifier(ctx))
        assert reply["audience"] in AUDIENCES


def test_a_model_answer_that_cannot_be_stored_ends_no_job(spark):
    # A made-up model whose answers break off inside an emoji.
    contexts = spark.createDataFrame([("a",), ("b",)], "context STRING")
    answers = {"a": '{"audience": "Other", "position": "\ud83d"}', "b": "\ud83d"}
    rows = {r["context"]: tuple(r)[1:] for r in classify_audience(contexts, answers.get).collect()}
    assert rows == {"a": ("Other", "\ufffd", "ok"), "b": ("Other", "Other", "ok")}
