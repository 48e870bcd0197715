"""The text operators applied to the tables of a data folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import byte_bpe, fingerprints, language, lattice, licences, packing, quality, ranked_search, sharding, shingle_join, top_k, toxicity
from leadloom.llm.common import documents, fold, labels, tokenizer_file

#: A text is kept as good, or called toxic, from these scores.
GOOD, TOXIC = 0.3, 0.5
#: Every fifth document is held out from learning, by the remainder of its id's crc32.
FOLDS = 5


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    rows = top_k.integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", 256)
    return top_k.top_k(rows.where("id % 50 = 0"), rows, 5)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    decoded = byte_bpe.encode_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return labels(spark, folder).where(fold("doc_id", FOLDS) != 0).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good."""
    scored = quality.score_quality(documents(spark, folder), training_labels(spark, folder, "quality"))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = documents(spark, folder)
    found = language.identify_languages(docs, docs.where(fold("doc_id", FOLDS) != 0))
    return found.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, folder)
    scored = toxicity.score_toxicity(docs, training_labels(spark, folder, "toxic"))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document by word counts and by the subword lattice."""
    docs = documents(spark, folder).select("doc_id", "text", (fold("doc_id", 7) != 2).alias("train"))
    scored = lattice.score_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "mixed_score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited version's and the next document's."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return shingle_join.near_duplicates(documents(spark, folder))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    found = licences.scan_licences(documents(spark, folder))
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"),
        F.array_max("phrase_starts").cast("long").alias("last_word"),
        named(F.col("phrase_labels")).alias("base_labels"),
        named(F.concat("phrase_labels", "notice_labels")).alias("labels"),
        "score",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with equal texts kept together and equally many documents in each shard."""
    placed = sharding.shard_documents(documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by their words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").withColumnRenamed("item_id", "query_id")
    return ranked_search.ranked_search(documents(spark, folder), items, 50).withColumnRenamed("query_id", "item_id")
