import os

from pyspark.sql import functions as F

from layerline.plans import classifier
from layerline.plans.classifier import survival_classifier
from layerline.sources.files import read_table


def test_held_out_accuracy(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.1"), "passenger_manifest")
    scored = survival_classifier(raw)
    people = raw.dropDuplicates(["passenger_id"]).select("passenger_id", "survived")
    joined = scored.join(people, "passenger_id")
    r = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("survived")).cast("double")).alias("accuracy"),
        F.avg(F.col("survived").cast("double")).alias("positive_share"),
        F.min("probability").alias("pmin"), F.max("probability").alias("pmax"),
        F.count_if((F.col("probability") >= 0.5) != (F.col("predicted") == 1)).alias("inconsistent"),
    ).first()
    assert r.n == people.where(F.col("passenger_id") % 5 == 0).count()
    assert r.n >= 1000
    assert r.accuracy >= 0.70
    assert r.accuracy > max(r.positive_share, 1 - r.positive_share)
    assert 0.0 <= r.pmin and r.pmax <= 1.0 and r.inconsistent == 0


def test_training_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(classifier, "ROWS_PER_TASK", 100)
    people = spark.range(1000).selectExpr(
        "id AS passenger_id", "if(id < 950, 1, null) AS survived", "3 AS pclass", "'Doe, Mr. A' AS name", "'male' AS sex",
        "30D AS age", "0 AS sibsp", "0 AS parch", "8D AS fare", "'S' AS embarked")
    sizes = classifier.training_rows(people).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 950 and len(sizes) == 10 and max(r["count"] for r in sizes) < 200
