"""Runnable jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import (
    byte_pairs, exact_dedup, fingerprints, languages, mixing, quality_classifier, quality_rules, ranked_search,
    repeated_passages, secrets, similar_texts, whitening,
)
from layerline.sources.files import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.dedup_once(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base signals and the certified verdict of every document."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, their digest and all spans."""
    report, _ = secrets.scan_versions(read_table(spark, data_dir, "documents"))
    of_kind = lambda i: F.size(F.filter("spans", lambda s: s.kind_no == i)).cast("long")
    base = F.filter("spans", lambda s: s.kind_no < len(secrets.BASE_RULES))
    return report.select(
        "doc_id", *[of_kind(i).alias(f"n_{r.kind}") for i, r in enumerate(secrets.BASE_RULES)],
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_texts.similar_classes(read_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's languages."""
    return quality_classifier.classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    return byte_pairs.round_trip(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of the document half rewritten, and how alike they are."""
    found = fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))
    return found.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight main components, scaled to variance 1."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
