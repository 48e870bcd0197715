"""Text rules at their edges, with hand-written expectations. All inputs are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadloom.functions.classification import parse_reply
from leadloom.functions.literals import decode_text
from leadloom.functions.text import url_key
from leadloom.operators.enrichment import classify_audience
from leadloom.operators.fetch import fetch_by_key
from leadloom.operators.posts import reaction_growth
from leadloom.session import scratch_path


def test_url_key_maps_single_characters(spark):
    rows = spark.createDataFrame([(" \u0130N/\u039f\u03a3 ",)], "url STRING")
    assert rows.select(url_key("url")).first()[0] == "in/\u03bf\u03c3"


def test_url_key_strips_white_space_without_a_search(spark):
    space = "".join(c for c in map(chr, range(0x11000)) if c.isspace())
    texts = [f"{space}In/a{space}b{space}", space, "", None, "\u200bx\u200b", "a//"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, url STRING").select("i", url_key("url").alias("k"))
    assert [r["k"] for r in rows.orderBy("i").collect()] == [t and t.strip().lower() for t in texts]
    assert "regexp" not in rows._jdf.queryExecution().toString()


def test_replies_must_be_json(spark):
    good = '{"audience": "Other", "position": null}'
    texts = [good, good.replace('"', "'"), good + " thanks", '{"audience": NaN}', "[]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    parsed = rows.select("i", parse_reply(F.lit("ok"), F.col("t")).alias("p")).orderBy("i").collect()
    assert [r["p"]["parsed"] for r in parsed] == [True] + [False] * 6
    assert parsed[0]["p"]["position"] is None


def test_bad_payloads_are_invalid_rows():
    assert decode_text("[{[1]: 2}]")["ok"] is False
    huge = decode_text("[{'media': [{'duration': " + "9" * 400 + "}]}]")
    assert huge["ok"] and huge["items"][0]["valid"] is False
    assert decode_text(" [{'media': None}]")["items"][0]["valid"] is True


def test_one_bad_reply_is_one_failed_row(spark):
    keys = spark.createDataFrame([("good",), ("bad",)], "k STRING")
    reply = lambda key: ("SUCCEEDED", [{"duration": 1.5 if key == "good" else "long"}])
    landed = fetch_by_key(keys, reply, "STRUCT<duration: DOUBLE>", scratch_path(spark, "replies"), 1)
    assert {r["requested_url"]: r["status"] for r in landed.collect()} == {"good": "SUCCEEDED", "bad": "FAILED"}
    answers = classify_audience(spark.createDataFrame([("c",)], "context STRING"), lambda text: {"audience": "Other"})
    assert [tuple(r) for r in answers.collect()] == [("c", "Other", "Other", "error")]


def test_growth_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql(
            "SELECT id, 'u' AS post_url, ran_at, 1 AS reactions_count FROM VALUES "
            "(1L, TIMESTAMP_NTZ'2024-03-09 12:00:00'), (2L, TIMESTAMP_NTZ'2024-03-10 12:00:00') AS t(id, ran_at)"
        )
        assert [r["hours_since_prev"] for r in reaction_growth(rows).orderBy("id").collect()] == [None, 24.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
