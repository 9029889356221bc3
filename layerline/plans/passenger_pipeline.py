"""The passenger chain as layer jobs: ingest, profile, clean, derive, aggregate, publish, validate.

Stages read what the previous stage wrote and overwrite their own outputs. The three
published tables are created with typed columns when absent and have their contents
replaced on every run; the port profile stays a file in the gold folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from layerline.operators import quality
from layerline.operators.quality import require_rows
from layerline.plans import passengers as p
from layerline.plans.lake import Lake, clear_stage, input_key, log, mark_stage, observed_count, stage_done, with_count
from layerline.schemas import CLASS_SEX_PROFILE_DDL, OUTCOME_SUMMARY_DDL, PASSENGERS_TABLE_DDL
from layerline.sources.files import parquet_scan, parquet_sink
from layerline.sources.tables import create_table, overwrite_table, table_row_counts, validate_load

PUBLISHED_PASSENGER_TABLES = ("passengers", "outcome_summary", "class_sex_profile")
_DDL = {
    "passengers": PASSENGERS_TABLE_DDL,
    "outcome_summary": OUTCOME_SUMMARY_DDL,
    "class_sex_profile": CLASS_SEX_PROFILE_DDL,
}


def run_key(source: str, run_ts: _dt.datetime) -> str:
    return f"{source}@{run_ts.isoformat()}"


def load_passenger_bronze(spark: SparkSession, raw: DataFrame, lake: Lake, source: str,
                          run_ts: _dt.datetime, key: str | None = None) -> DataFrame:
    require_rows(raw, "passenger bronze load")
    clear_stage(spark, lake, "passenger_bronze")
    counted, obs = with_count(p.bronze_passengers(raw, source, run_ts), "passenger_bronze")
    parquet_sink(counted, lake.table("bronze", "passengers"))
    log.info("passenger bronze: %d rows written", observed_count(obs))
    mark_stage(spark, lake, "passenger_bronze", key or run_key(source, run_ts))
    return parquet_scan(spark, lake.table("bronze", "passengers"))


def profile_passengers(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Missing values, table profile and numeric description of the landed manifest."""
    bronze = parquet_scan(spark, lake.table("bronze", "passengers")).drop("ingested_at", "source")
    reports = {
        "missing_values": quality.missing_values(bronze),
        "table_profile": quality.table_profile(bronze),
        "describe_numeric": quality.describe_numeric(bronze),
    }
    for name, df in reports.items():
        parquet_sink(df, lake.table("profile", f"passengers_{name}"))
    return {name: parquet_scan(spark, lake.table("profile", f"passengers_{name}")) for name in reports}


def clean_passenger_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    bronze = require_rows(parquet_scan(spark, lake.table("bronze", "passengers")), "passenger silver clean")
    parquet_sink(p.silver_passengers(bronze.drop("ingested_at", "source")), lake.table("silver", "passengers"))
    return parquet_scan(spark, lake.table("silver", "passengers"))


def derive_passenger_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    silver = require_rows(parquet_scan(spark, lake.table("silver", "passengers")), "passenger gold features")
    parquet_sink(p.gold_passengers(silver), lake.table("gold", "passengers"))
    return parquet_scan(spark, lake.table("gold", "passengers"))


def aggregate_passengers(spark: SparkSession, lake: Lake) -> None:
    gold = require_rows(parquet_scan(spark, lake.table("gold", "passengers")), "passenger aggregates")
    parquet_sink(p.passenger_outcome_summary(gold), lake.table("gold", "outcome_summary"))
    parquet_sink(p.class_sex_profile(gold), lake.table("gold", "class_sex_profile"))
    parquet_sink(p.port_profile(gold), lake.table("gold", "port_profile"))


def publish_passengers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create the three tables when absent, replace their contents, return read-back counts."""
    for name in PUBLISHED_PASSENGER_TABLES:
        create_table(spark, name, _DDL[name], lake.table("published", name))
        overwrite_table(parquet_scan(spark, lake.table("gold", name)), name)
    return table_row_counts(spark, PUBLISHED_PASSENGER_TABLES)


def validate_passengers(spark: SparkSession, lake: Lake) -> DataFrame:
    expected = {name: parquet_scan(spark, lake.table("gold", name)) for name in PUBLISHED_PASSENGER_TABLES}
    return validate_load(spark, expected)


def run_passenger_pipeline(spark: SparkSession, raw: DataFrame, lake: Lake, source: str,
                           run_ts: _dt.datetime, resume: bool = True) -> DataFrame:
    """Full refresh; returns the class and sex summary read from the published table.

    With ``resume``, a run stopped after landing the same input files for the same run time
    does not land them again. All later steps are redone, as each is short.
    """
    key = input_key(raw, source, run_ts)
    if not resume or stage_done(spark, lake, "passenger_published", key) or not stage_done(
            spark, lake, "passenger_bronze", key):
        clear_stage(spark, lake, "passenger_published")
        load_passenger_bronze(spark, raw, lake, source, run_ts, key)
    profile_passengers(spark, lake)
    clean_passenger_silver(spark, lake)
    derive_passenger_gold(spark, lake)
    aggregate_passengers(spark, lake)
    publish_passengers(spark, lake)
    validate_passengers(spark, lake)
    mark_stage(spark, lake, "passenger_published", key)
    return p.class_sex_summary(spark.table("passengers"))
