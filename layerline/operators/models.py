"""Scoring with fitted models by plain column expressions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_probability(model: LogisticRegressionModel, features: str = "features") -> Column:
    """Probability of class 1 for a vector column, from the model's coefficients.

    The model's own ``transform`` sends its training summary to the tasks, and with it the session,
    which can't be serialized once any query of the session has been observed.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    parts = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(parts, F.lit(float(model.intercept)), lambda total, part: total + part)))
