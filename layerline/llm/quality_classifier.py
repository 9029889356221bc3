"""Document quality from the text and from the site it comes from.

A logistic regression on simple text features gives each document's own evidence. Hosts and
paths add theirs by hierarchical empirical Bayes: a host's share of good documents is shrunk
towards the share of all, a path's towards its host's, the more so the fewer documents a site
has. How strongly is estimated from how much sites really differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.batches import small_batches
from layerline.llm.similar_texts import word_hashes
from layerline.operators.models import logistic_probability
from layerline.session import materialize

FEATURES = ("log_words", "word_chars", "distinct_words", "distinct_lines", "upper", "digit", "symbol", "mark", "space", "other")
_CLASSES = np.full(256, 5, np.int64)
for _place, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@\\^_{}[]~=+", b"!?.,;:'\"()-/`", b" \t\n\r\x0b\x0c")):
    _CLASSES[list(_members)] = _place
_CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = 6


def text_features(text: str) -> list[float]:
    data = text.encode()
    words, lines = word_hashes(data), [x for x in text.split("\n") if x.strip()]
    shares = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7)[:6] / max(1, len(data))
    return [float(np.log1p(len(words))), min(50.0, len(data) / max(1, len(words))),
            len(np.unique(words)) / max(1, len(words)) ** 0.8, len(set(lines)) / max(1, len(lines)), *map(float, shares)]


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = np.array([text_features(t.as_py() or "") for t in batch.column(3)]).reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, table.T.copy())], [*batch.schema.names[:3], *FEATURES])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.ln(p / (1 - p))


def shrinkage(groups: DataFrame) -> float:
    """How many documents the prior of a group counts for, from (n, good) of all groups.

    Moment estimate of a beta-binomial: small if groups differ more than chance allows.
    """
    g = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("good").alias("good"),
                   F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("between")).first()
    if not g.n or g.groups < 2:
        return 1.0
    mean = g.good / g.n
    spread = g.between - g.n * mean * mean  # sum of n (share - mean)^2
    variance = (spread - (g.groups - 1) * mean * (1 - mean)) / max(1e-9, g.n - g.squares / g.n)
    return float(min(1e6, max(1.0, mean * (1 - mean) / max(variance, 1e-9) - 1)))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                     threshold: float = 0.5) -> DataFrame:
    """Probability that each document is good, from its text, its host and its path.

    Learns from ``labels`` (doc_id, quality 0 or 1). Returns doc_id, text_score (text alone),
    host_share and path_share (shrunk shares of good documents, this one left out), score and
    kept (score of ``threshold`` or more).

    A null text counts as empty, a null host or path as one of its own. Repeated rows score
    alike. Without labels of both kinds nothing can be learned and every score is 0.5. No rows
    give no rows.
    """
    small_batches(docs.sparkSession)
    kinds = ", ".join(f"{f} double" for f in FEATURES)
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
    features = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.mapInArrow(_featurize, f"doc_id bigint, host string, path string, {kinds}")).select("doc_id", "host", "path", "features"))
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    examples = materialize(features.join(known, "doc_id"))
    if examples.select("quality").distinct().count() < 2:
        scored, text_score = features, F.lit(0.5)
    else:
        model = LogisticRegression(labelCol="quality", regParam=1e-3, maxIter=50).fit(examples)
        scored, text_score = features, logistic_probability(model)
    scored = materialize(scored.select("doc_id", "host", "path", text_score.alias("text_score")))

    paths = materialize(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    all_docs = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = all_docs.good / all_docs.n if all_docs.n else 0.5
    host_weight = shrinkage(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")))
    path_weight = shrinkage(paths)
    sites = materialize(paths.join(hosts, "host"))
    own = F.col("text_score")
    host_share = (F.col("host_good") - own + host_weight * prior) / (F.col("host_n") - 1 + host_weight)
    path_share = (F.col("good") - own + path_weight * F.col("host_share")) / (F.col("n") - 1 + path_weight)
    score = 1 / (1 + F.exp(-(_logit(own) + _logit(F.col("path_share")) - _logit(F.lit(prior)))))
    return (scored.join(sites, ["host", "path"]).withColumn("host_share", host_share).withColumn("path_share", path_share)
            .withColumn("score", score).select("doc_id", "text_score", "host_share", "path_share", "score", (F.col("score") >= threshold).alias("kept")))
