"""A model of the classifier's audiences, learned from its landed replies, that labels contacts without further calls.

Features are the whole title and company as they stand, and their words; multinomial logistic regression weighs
them. A share of the examples is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import py_strip, url_key
from leadloom.functions.classification import AUDIENCES
from leadloom.session import checkpoint_root

FEATURES = 1 << 16
#: One example in this many is held out.
HELD_OUT = 5
REPORT = "examples BIGINT, held_out BIGINT, accuracy DOUBLE, most_frequent STRING, most_frequent_accuracy DOUBLE"


def described(company, title):
    """What the model sees of a person: each text as a whole, and its words. Missing texts read 'None', as in a context."""
    def traits(label, text):
        text = F.coalesce(text, F.lit("None"))
        words = F.filter(F.split(url_key(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.concat(F.array(F.concat(F.lit(label + "="), text)), F.transform(words, lambda w: F.concat(F.lit(label + ":"), w)))

    return F.concat(traits("company", company), traits("title", title))


def examples(replies: DataFrame) -> DataFrame:
    """Traits, audience and label of each context with a readable reply."""
    line = lambda n: F.regexp_extract("context", r"(?s)\ACompany: (.*?)\nTitle: (.*?)(?:\n(?:Name|Headline): .*)?\z", n)
    label = F.array_position(F.array(*map(F.lit, AUDIENCES)), F.col("audience")) - 1
    fold = F.pmod(F.xxhash64("context"), F.lit(HELD_OUT))
    return replies.where("parsed").select(described(line(1), line(2)).alias("traits"), "audience", label.cast("double").alias("label"), (fold == 0).alias("held_out"))


def train(rows: DataFrame) -> PipelineModel:
    hashed = HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4)]).fit(rows)


def learn_audiences(replies: DataFrame) -> PipelineModel | None:
    """A model of all examples in ``replies`` (context, audience, parsed); None if there are none."""
    rows = examples(replies)
    return None if rows.isEmpty() else train(rows)


def held_out_accuracy(replies: DataFrame) -> DataFrame:
    """One row: how often a model trained without the held-out examples names their audience, and how often one that
    always names the most frequent audience would."""
    checkpoint_root(replies.sparkSession)
    rows = examples(replies).checkpoint()
    seen = {r["held_out"]: r["count"] for r in rows.groupBy("held_out").count().collect()}
    held_out = seen.get(True, 0)
    accuracy = frequent = frequent_accuracy = None
    if held_out and seen.get(False):
        kept, test = rows.where("not held_out"), rows.where("held_out")
        frequent = kept.groupBy("audience").count().orderBy(F.col("count").desc(), "audience").first()["audience"]
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        accuracy, frequent_accuracy = train(kept).transform(test).agg(right, F.avg((F.col("audience") == frequent).cast("double"))).first()
    return rows.sparkSession.createDataFrame([(sum(seen.values()), held_out, accuracy, frequent, frequent_accuracy)], REPORT)


def label_contacts(contacts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """vid, audience and confidence of each contact that has no audience, but a company or title."""
    known = lambda c: F.coalesce(py_strip(c) != "", F.lit(False))
    due = contacts.where((F.coalesce("engager_audience", F.lit("")) == "") & (known("company") | known("jobtitle")))
    due = due.select("vid", described(F.col("company"), F.col("jobtitle")).alias("traits"))
    if model is None:
        return due.where("false").select("vid", F.lit("").alias("audience"), F.lit(0.0).alias("confidence"))
    audience = F.element_at(F.array(*map(F.lit, AUDIENCES)), F.col("prediction").cast("int") + 1)
    return model.transform(due).select("vid", audience.alias("audience"), F.array_max(vector_to_array("probability")).alias("confidence"))
