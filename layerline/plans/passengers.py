"""Passenger layers and profiles: cleaning with imputation, bands, outcome rates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.operators.binning import adaptive_score, equal_width_bins, fixed_bins, quantile_bins
from layerline.operators.cleaning import (
    add_lineage,
    drop_columns,
    drop_null_rows,
    family_features,
    impute_median,
    impute_mode,
)
from layerline.operators.outcomes import outcome_rate_by, outcome_summary
from layerline.schemas import PASSENGER_COLUMNS, PASSENGER_GOLD_COLUMNS

IDENTIFIER_COLUMNS = ("passenger_id", "name", "ticket", "cabin")

# Age bands: right-closed bins on edges 0, 18, 35, 60, 100.
AGE_EDGES = (0, 18, 35, 60, 100)
AGE_LABELS = ("child", "young", "adult", "senior")
# Fare bands: right-closed bins on edges 0, 10, 30, 100, 1000.
FARE_EDGES = (0, 10, 30, 100, 1000)
FARE_LABELS = ("low", "medium", "high", "premium")


def bronze_passengers(raw: DataFrame, source: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Raw manifest untouched plus ``ingested_at`` and ``source``."""
    return add_lineage(raw, "ingested_at", run_ts=run_ts, source=source)


def silver_passengers(raw: DataFrame) -> DataFrame:
    """Drop identifiers, impute age (median) and port (mode), then drop rows with nulls.

    Imputation uses all rows, repeated rows included; repeated rows are not merged.
    """
    trimmed = drop_columns(raw, IDENTIFIER_COLUMNS)
    imputed = impute_mode(impute_median(trimmed, ["age"]), ["embarked"])
    return drop_null_rows(imputed.select(*PASSENGER_COLUMNS))


def gold_passengers(silver: DataFrame) -> DataFrame:
    """Adds age and fare bands, family size and the travelling-alone flag."""
    banded = silver.withColumns({
        "age_band": fixed_bins("age", AGE_EDGES, AGE_LABELS),
        "fare_band": fixed_bins("fare", FARE_EDGES, FARE_LABELS),
    })
    return family_features(banded).select(*PASSENGER_GOLD_COLUMNS)


def passenger_outcome_summary(passengers: DataFrame) -> DataFrame:
    """Survival rate in percent, survivors and non-survivors as (metric, value)."""
    return outcome_summary(passengers, "survived", ("survival_rate_pct", "survivors", "non_survivors"))


def class_sex_profile(passengers: DataFrame) -> DataFrame:
    """Per class and sex: survival rate (fraction), count, mean age, mean fare."""
    return passengers.groupBy("pclass", "sex").agg(
        F.avg(F.col("survived").cast("double")).alias("rate"),
        F.count(F.lit(1)).alias("total"),
        F.avg("age").alias("avg_age"),
        F.avg("fare").alias("avg_fare"),
    )


def port_profile(passengers: DataFrame) -> DataFrame:
    """Per embarkation port: survival rate (fraction), count, mean fare."""
    return passengers.groupBy("embarked").agg(
        F.avg(F.col("survived").cast("double")).alias("rate"),
        F.count(F.lit(1)).alias("total"),
        F.avg("fare").alias("avg_fare"),
    )


def class_sex_summary(passengers: DataFrame) -> DataFrame:
    """Validation report: count, mean age and survivors per class and sex, in key order."""
    return passengers.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("age").alias("avg_age"),
        F.sum("survived").cast("bigint").alias("survivors"),
    ).orderBy("pclass", "sex")


def outcome_rate_by_key(passengers: DataFrame, key: str) -> DataFrame:
    """Survival rate in percent and count per value of ``key`` (null key left out)."""
    return outcome_rate_by(passengers, "survived", [key], percent=True)


def distinct_passengers(raw: DataFrame) -> DataFrame:
    """One row per passenger id (repeated rows are copies)."""
    return raw.dropDuplicates(["passenger_id"])


def fare_quartile_bins(raw: DataFrame) -> DataFrame:
    people = distinct_passengers(raw).select("passenger_id", "fare")
    return quantile_bins(people, "fare", [0.0, 0.25, 0.5, 0.75, 1.0])


def age_equal_width_bins(raw: DataFrame) -> DataFrame:
    people = distinct_passengers(raw).select("passenger_id", "age")
    return equal_width_bins(people, "age", 5)


def fare_adaptive_score(raw: DataFrame) -> DataFrame:
    people = distinct_passengers(raw).select("passenger_id", "fare")
    return adaptive_score(people, "fare", out_col="score")
