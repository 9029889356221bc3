"""From raw documents to encoded training data, in stages that each read what the last one kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import byte_pairs, exact_dedup, languages, mixing, similar_texts
from layerline.session import lake_root


def _with_ids(docs: DataFrame) -> DataFrame:
    """Give each row without a doc_id one made from its text; ``_as_given`` takes it away again."""
    return docs.withColumns({"__given": F.col("doc_id"), "doc_id": similar_texts.id_or_text_id()})


def _as_given(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("__given")).drop("__given")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; only the ids are held in memory."""
    ids = ids.select(F.col("doc_id").alias("__kept"))
    return docs.join(ids.hint("shuffle_hash"), F.col("doc_id") == F.col("__kept"), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the predicted language; drop null texts and texts without a letter, which have none."""
    found = languages.with_languages(docs, "__lang", "__score")
    return found.where(F.col("__lang") != languages.UNKNOWN).withColumn("lang", F.col("__lang")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    known = _with_ids(docs)
    kept = _only(known, exact_dedup.dedup_once(known).where("kept")).withColumn("__text", F.xxhash64("text"))
    return _as_given(kept.dropDuplicates(["doc_id", "__text"]).drop("__text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of similar texts."""
    known = _with_ids(docs)
    return _as_given(_only(known, similar_texts.similar_classes(known).where("doc_id = class_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' target weights, some more than once, shuffled in shards."""
    known = _with_ids(docs)
    return _as_given(mixing.write_order(known, mixing.mix(known)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests that prove by decoding that nothing is lost."""
    return byte_pairs.encode_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again.

    The stages lie in a folder of this run below the session's shared folder.
    """
    folder = lake_root(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
