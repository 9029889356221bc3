"""How well next purchases are foretold, and that nothing later leaks into the scores."""

import os
from collections import Counter
from itertools import islice

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from layerline.jobs.common import silver
from layerline.operators.models import logistic_probability
from layerline.plans.shopping_patterns import next_purchase_scores, product_recommendations
from layerline.session import materialize


def test_next_purchases_are_foretold_from_earlier_lines_only(spark, data_root):
    lines = materialize(silver(spark, os.path.join(data_root, "sf0.1")).where("invoice_ts IS NOT NULL"))
    cutoff, latest = lines.select(F.max("invoice_ts") - F.expr("INTERVAL 2160 HOURS"), F.max("invoice_ts")).first()
    later = (F.col("invoice_ts") > F.lit(cutoff)) & ~F.col("is_return")
    truth = lines.where(~F.col("is_return")).groupBy("customer_id").agg(
        F.max(later).alias("bought"), F.min("invoice_ts").alias("first")).where(F.col("first") <= F.lit(cutoff))
    rows = [(r.probability, r.bought) for r in next_purchase_scores(lines).join(truth, "customer_id", "full").collect()]
    assert all(b is not None and 0 <= p <= 1 for p, b in rows)
    hits, misses = [p for p, b in rows if b], [p for p, b in rows if not b]
    better = sum((h > m) + (h == m) / 2 for h in hits for m in misses) / (len(hits) * len(misses))
    assert better >= 0.66, better
    assert abs(sum(p for p, _ in rows) / len(rows) - len(hits) / len(rows)) <= 0.05

    # Only the latest time may matter after the cutoff: all later lines but the last are taken away.
    blind = lines.where((F.col("invoice_ts") <= F.lit(cutoff)) | (F.col("invoice_ts") == F.lit(latest)))
    before = {r.customer_id: r.probability for r in next_purchase_scores(lines).collect()}
    # The order in which tasks add up doubles moves the last digits.
    assert {r.customer_id: r.probability for r in next_purchase_scores(blind).collect()} == pytest.approx(before, abs=1e-6)


def test_recommended_products_are_bought_later(spark, data_root):
    """At least 80 % as many hits as the ten most widely bought products that the customer lacks."""
    lines = materialize(silver(spark, os.path.join(data_root, "sf0.1")).where(
        "invoice_ts IS NOT NULL AND stock_code IS NOT NULL AND NOT is_return"))
    cutoff, latest = lines.select(F.max("invoice_ts") - F.expr("INTERVAL 2160 HOURS"), F.max("invoice_ts")).first()
    before, after = {}, {}
    for r in lines.groupBy("customer_id", "stock_code", (F.col("invoice_ts") <= F.lit(cutoff)).alias("early")).count().collect():
        (before if r.early else after).setdefault(r.customer_id, set()).add(r.stock_code)
    buyers = Counter(code for customer, codes in before.items() if customer for code in codes)
    common = [code for code, _ in buyers.most_common()]
    got = {}
    for r in product_recommendations(lines).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(r.stock_code)
    assert set(got) == set(before) - {0} and all(not before[c] & set(codes) for c, codes in got.items())
    hits = sum(len(after.get(c, set()) & set(codes)) for c, codes in got.items())
    plain = sum(len(after.get(c, set()) & set(islice((x for x in common if x not in before[c]), 10))) for c in got)
    assert hits >= 0.8 * plain > 0, (hits, plain)

    blind = lines.where((F.col("invoice_ts") <= F.lit(cutoff)) | (F.col("invoice_ts") == F.lit(latest)))
    assert {tuple(r) for r in product_recommendations(blind).collect()} == {
        (c, i + 1, code) for c, codes in got.items() for i, code in enumerate(codes)}


def test_next_purchases_without_history(spark, data_root):
    lines = silver(spark, os.path.join(data_root, "sf0.001"))
    assert next_purchase_scores(lines.where("false")).count() == 0
    first = lines.agg(F.min("invoice_ts")).first()[0]
    short = lines.where(F.col("invoice_ts") < F.lit(first) + F.expr("INTERVAL 2400 HOURS"))
    assert {r.probability for r in next_purchase_scores(short).collect()} <= {0.0, 0.5, 1.0}


def test_models_score_after_a_query_was_observed(spark):
    """An observed query leaves something in the session that can't be sent to tasks."""
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).count()
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.range(50).selectExpr("double(id % 5) a", "double(id % 3) b", "double(id % 5 > 2 or id = 5) label"))
    model = LogisticRegression(regParam=0.01).fit(rows)
    got = [r[0] for r in rows.orderBy("a", "b").select(logistic_probability(model)).collect()]
    expected = [model.predictProbability(r.features)[1] for r in rows.orderBy("a", "b").collect()]
    assert got == pytest.approx(expected)
