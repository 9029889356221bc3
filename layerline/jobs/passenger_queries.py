"""Passenger cleaning, features and profiles as jobs over the raw manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerline.jobs.common import passenger_manifest
from layerline.operators import quality
from layerline.plans import passengers as p


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.silver_passengers(passenger_manifest(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.gold_passengers(silver(spark, data_dir))


def run_passenger_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate in percent, survivors and non-survivors as (metric, value)."""
    return p.passenger_outcome_summary(gold(spark, data_dir))


def run_class_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and sex: survival rate (fraction), count, mean age, mean fare."""
    return p.class_sex_profile(gold(spark, data_dir))


def run_outcome_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate in percent and count per ticket class."""
    return p.outcome_rate_by_key(gold(spark, data_dir), "pclass")


def run_outcome_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate in percent and count per sex."""
    return p.outcome_rate_by_key(gold(spark, data_dir), "sex")


def run_outcome_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate in percent and count per age band."""
    return p.outcome_rate_by_key(gold(spark, data_dir), "age_band")


def run_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric manifest column."""
    return quality.describe_numeric(passenger_manifest(spark, data_dir))


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest column's position and type, with the row and column counts."""
    return quality.table_profile(passenger_manifest(spark, data_dir))


def run_fare_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's fare quartile at exact quantile edges (repeated edges dropped)."""
    return p.fare_quartile_bins(passenger_manifest(spark, data_dir))


def run_age_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's age in one of five equal-width bins from minimum to maximum."""
    return p.age_equal_width_bins(passenger_manifest(spark, data_dir))


def run_adaptive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's adaptive quintile score of fare."""
    return p.fare_adaptive_score(passenger_manifest(spark, data_dir))


def run_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability and prediction for held-out passengers (id divisible by 5)."""
    from layerline.plans.classifier import survival_classifier

    return survival_classifier(passenger_manifest(spark, data_dir))
