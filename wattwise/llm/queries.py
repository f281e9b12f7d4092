"""The operators applied to the text tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns the result over the whole
table.  Held-out rows, set apart by a checksum of their id, never take part in
training.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm import (
    chat_format,
    decontamination,
    fingerprints,
    languages,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    quality,
    ranked_search,
    secret_scan,
    toxicity,
)
from wattwise.llm.batches import checksum_share
from wattwise.session import work_dir
from wattwise.sources.history import read_note, write_note
from wattwise.sources.tables import read_table

KEY_SETTING = "spark.wattwise.pseudonymKey"
TOXIC_FROM = 0.5


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the cluster's settings, or else a random one, drawn once and kept with the stored layers."""
    place = work_dir(spark, "pseudonym-key")
    key = spark.conf.get(KEY_SETTING, None) or read_note(spark, place)
    if not key:
        key = secrets.token_hex(32)
        write_note(spark, place, key)
    return key


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    pieces = packing.packed(read_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    held_out = checksum_share(F.col("doc_id"), 3) == 1
    known = documents.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    found = languages.identified(documents, languages.trained(documents, known))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    found = secret_scan.secret_spans(documents, secret_scan.trained(documents))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda span: span["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def _training_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").filter(checksum_share(F.col("doc_id"), 5) != 0)
    return labels.select("doc_id", F.col(label).alias("label"))


def _judged(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (checksum_share(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= cut).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.trained(documents, _training_labels(spark, tables_dir, "toxic"))
    return _judged(toxicity.toxicity_scores(documents, model), TOXIC_FROM)


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    documents = read_table(spark, tables_dir, "documents")
    return quality.trained(documents, _training_labels(spark, tables_dir, "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    return _judged(quality.quality_scores(documents, quality_model(spark, tables_dir)), quality.CUT_SCORE)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stands for it."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the component of close fingerprints."""
    return fingerprints.fingerprint_groups(read_table(spark, tables_dir, "documents"))


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents whose words match each benchmark item best."""
    return ranked_search.ranked_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pseudonyms.pseudonymized(read_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of what a model learns, read back from the text."""
    return chat_format.digests(chat_format.formatted_turns(conversations))
