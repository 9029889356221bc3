"""Exact deduplication against a persistent digest index.

The index is a table of the digests of all texts kept so far, bucketed and sorted by
digest. New documents are reduced to one row per digest, anti-joined with the index by a
sort-merge join that leaves the index where it lies, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.session import configure, materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000  # about 80 MB of digests and ids


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, digest): SHA-256 of each text without white space; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.length(text).alias("n_chars"),
                       F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"))


class DigestIndex:
    """A catalog table (digest, keep_id) bucketed and sorted by digest.

    ``buckets`` is fixed when the table is made; choose it so that a bucket of the
    expected index fits one task (a digest and its id take about 40 bytes).
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = LEAST_BUCKETS):
        self.spark, self.table, self.buckets = configure(spark), table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` (doc_id, text, ...) against the index and themselves, and append what is new.

        Texts are equal when they agree after deleting white space. Of equal new texts, the
        longest original stays, then the smallest doc_id; a text already in the index stays
        with the document that brought it. Returns one row per input row: doc_id, keep_id,
        group_size (rows of ``docs`` with this text), kept and text_sha256.

        A null text counts as empty. Rows that repeat a doc_id with the same text are one
        document: all of them are kept or none. Adding the same documents again, as after a
        stopped run, gives the same decisions. No rows give no rows.
        """
        texts = materialize(text_digests(docs))
        groups = materialize(
            texts.groupBy("digest")
            .agg(F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).alias("first"),
                 F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.col("first.doc_id").alias("keep_id"), "group_size")
            .repartition(self.buckets, "digest"))
        new = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id").repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .saveAsTable(self.table))
        kept = materialize(groups.select("digest", "group_size").join(self.spark.table(self.table), "digest"))
        return texts.join(kept, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def dedup_once(docs: DataFrame) -> DataFrame:
    """Decisions of ``DigestIndex.add`` for one closed set of documents; its index is removed again."""
    buckets = max(LEAST_BUCKETS, -(-docs.count() // ROWS_PER_BUCKET))
    index = DigestIndex(docs.sparkSession, f"digest_index_{uuid.uuid4().hex}", buckets)
    try:
        return materialize(index.add(docs))
    finally:
        index.drop()
