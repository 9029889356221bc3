"""Survival classifier: a Spark ML pipeline trained on passenger features.

Missing ages and fares are imputed by the pipeline (medians learned from the training
rows only), categories are hashed, so no list of their values is ever needed, and a title
taken from the name ("Mr", "Mrs", "Master", ...) adds age and status information.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("pclass", "age", "sibsp", "parch", "fare", "family_size")
CATEGORY_FEATURES = ("sex", "embarked", "title")
HASHED_FEATURES = 256
ROWS_PER_TASK = 50_000


def passenger_features(df: DataFrame) -> DataFrame:
    """Model inputs derived from the raw manifest columns."""
    title = F.regexp_extract(F.col("name"), r",\s*([^.]+)\.", 1)
    return df.withColumns({
        "title": F.when(title == "", F.lit(None)).otherwise(title),
        "family_size": (F.coalesce(F.col("sibsp"), F.lit(0)) + F.coalesce(F.col("parch"), F.lit(0)) + 1).cast(
            "double"),
        "age": F.col("age").cast("double"),
        "fare": F.col("fare").cast("double"),
        "pclass": F.col("pclass").cast("double"),
        "sibsp": F.col("sibsp").cast("double"),
        "parch": F.col("parch").cast("double"),
        "label": F.col("survived").cast("double"),
    })


def survival_pipeline(seed: int = 7) -> Pipeline:
    imputer = Imputer(strategy="median", inputCols=["age", "fare"], outputCols=["age_f", "fare_f"])
    hasher = FeatureHasher(inputCols=list(CATEGORY_FEATURES), outputCol="categories", numFeatures=HASHED_FEATURES)
    numeric = ["pclass", "age_f", "sibsp", "parch", "fare_f", "family_size"]
    assembler = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features",
                                handleInvalid="keep")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=[imputer, hasher, assembler, model])


def training_rows(train: DataFrame) -> DataFrame:
    """Features of the passengers with a known outcome, at some ``ROWS_PER_TASK`` to a task.

    Training keeps a number for every hashed feature of a row, which takes some 3 KB. Tasks
    sized by the bytes of the manifest would each read a large part of that.
    """
    labelled = passenger_features(train).where(F.col("label").isNotNull())
    return labelled.repartition(max(1, math.ceil(labelled.count() / ROWS_PER_TASK)), "passenger_id")


def train_survival_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit on passengers with a known outcome."""
    return survival_pipeline(seed).fit(training_rows(train))


def score_passengers(model: PipelineModel, people: DataFrame) -> DataFrame:
    """(passenger_id, probability of survival, predicted = probability >= 0.5)."""
    scored = model.transform(passenger_features(people))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "passenger_id",
        prob.alias("probability"),
        (prob >= 0.5).cast("int").alias("predicted"),
    )


def holdout_split(people: DataFrame, is_test: Column) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a deterministic rule on the rows, never by random sampling."""
    return people.where(~is_test), people.where(is_test)


def survival_classifier(raw: DataFrame, seed: int = 7) -> DataFrame:
    """Train on passengers whose id is not a multiple of 5 and score the others.

    Repeated rows count once per passenger_id.
    """
    people = raw.dropDuplicates(["passenger_id"])
    train, test = holdout_split(people, (F.col("passenger_id") % 5) == 0)
    model = train_survival_model(train, seed)
    return score_passengers(model, test)
