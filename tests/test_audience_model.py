"""The learned audiences: what a title decides is learned, odd contacts are handled, and the model is kept."""

from __future__ import annotations

import tempfile

from leadloom import schemas
from leadloom.functions.classification import AUDIENCES
from leadloom.operators import audience_model as A

# Made-up titles that share words, and companies that say nothing about the audience.
TITLES = ["Partner", "Partner Manager", "Head of Partner Sales", "Manager", "Sales Manager", "Head of Sales", "Founder & CEO", "CEO"]


def replies(spark, n=480):
    rows = [(f"Company: {'None' if i % 7 == 0 else f'Acme {i % 90}'}\nTitle: {TITLES[i % 8]}\nName: N{i}", AUDIENCES[i % 8 % 4], True) for i in range(n)]
    return spark.createDataFrame(rows + [("Company: A\nTitle: CEO", "Other", False)], "context string, audience string, parsed boolean")


def test_titles_that_decide_the_audience_are_learned(spark):
    contacts = [(i, None, f"Acme {i % 50}" if i % 3 else None, TITLES[i % 8], "" if i % 2 else None, None) for i in range(80)]
    contacts += [(100, None, None, " ", None, None), (101, None, "", None, None, None), (102, None, "Acme", "CEO", "Other", None), (103, None, "New\nCo", None, None, None)]
    frame = spark.createDataFrame(contacts, schemas.CONTACTS)
    model = A.learn_audiences(replies(spark))
    labels = {r["vid"]: r for r in A.label_contacts(frame, model).collect()}
    assert set(labels) == {*range(80), 103}
    assert all(0 <= r["confidence"] <= 1 and r["audience"] in AUDIENCES for r in labels.values())
    assert sum(labels[i]["audience"] == AUDIENCES[i % 8 % 4] for i in range(80)) >= 72
    report = A.held_out_accuracy(replies(spark)).first()
    assert report["examples"] == 480 and report["accuracy"] > 0.9 > 0.5 > report["most_frequent_accuracy"]


def test_no_examples_give_no_labels(spark):
    none = replies(spark).where("not parsed")
    assert A.learn_audiences(none) is None
    assert A.label_contacts(spark.createDataFrame([(1, None, "Acme", None, None, None)], schemas.CONTACTS), None).count() == 0
    assert A.held_out_accuracy(none).first()["accuracy"] is None
