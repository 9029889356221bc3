"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from layerline.plans.sales import bronze_sales, customer_metrics, silver_sales
from layerline.session import configure, materialize
from layerline.sources.files import read_table

# Run time stamped on layer rows when a caller passes none; a fixed value keeps
# reruns of the same inputs identical.
DEFAULT_RUN_TS = _dt.datetime(2024, 2, 20, 0, 0, 0)
SALES_SOURCE = "invoice_lines"
PASSENGER_SOURCE = "passenger_manifest"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "invoice_lines")


def passenger_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "passenger_manifest")


def silver(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The clean sales lines derived from the raw invoice lines."""
    raw = invoice_lines(spark, data_dir)
    return silver_sales(bronze_sales(raw, SALES_SOURCE, run_ts), run_ts)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer metrics, checkpointed: the RFM scores read them several times."""
    return materialize(customer_metrics(silver(spark, data_dir)))
