"""From raw documents to training sequences: filter by quality and toxicity, keep one document of each
group of near duplicates, and pack what is left.

``run(spark, folder)`` applies the stages to the folder's documents. Each stage's result is written to
the shared scratch folder and read again, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import packing, quality, shingle_join, toxicity
from leadloom.llm.common import documents, stored, tokenizer_file
from leadloom.llm.queries import GOOD, TOXIC, training_labels


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    score = quality.scorer(docs, training_labels(spark, folder, "quality"))
    return docs.where(score(F.col("text")) >= GOOD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    score = toxicity.scorer(docs, training_labels(spark, folder, "toxic"))
    return docs.where(score(F.col("text")) < TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Rows that share an id, or
    have none, are documents of their own if their texts differ; equal rows are one document."""
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = shingle_join.near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(docs.select("row_key", "doc_id").distinct(), "row_key")
    # Rows without an id come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return docs.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of all documents, as pieces."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
