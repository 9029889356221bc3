"""Quality reports that write their companion tables next to the main result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerline.operators import quality
from layerline.plans.lake import Lake
from layerline.sources.files import parquet_scan, parquet_sink


def _write_all(spark: SparkSession, lake: Lake, prefix: str, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in reports.items():
        parquet_sink(df, lake.table("quality", f"{prefix}_{name}"))
    return {name: parquet_scan(spark, lake.table("quality", f"{prefix}_{name}")) for name in reports}


def passenger_quality_check(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Columns with missing values; also writes the table profile and numeric description."""
    written = _write_all(spark, lake, "passengers", {
        "missing_values": quality.missing_values(raw),
        "table_profile": quality.table_profile(raw),
        "describe_numeric": quality.describe_numeric(raw),
    })
    return written["missing_values"]


def sales_quality_report(spark: SparkSession, silver: DataFrame, lake: Lake) -> DataFrame:
    """Quality score of the silver lines; also writes per-column completeness against the
    95 % target, the columns holding nulls, and a numeric summary of quantity, unit
    price and amount. The lines are stored first, so they are cleaned once for all reports."""
    parquet_sink(silver, lake.table("work", "quality_lines"))
    silver = parquet_scan(spark, lake.table("work", "quality_lines"), silver.schema)
    written = _write_all(spark, lake, "sales", {
        "quality_score": quality.quality_score(silver),
        "column_completeness": quality.column_completeness(silver, target=95.0),
        "missing_values": quality.missing_values(silver),
        "numeric_summary": quality.numeric_summary(silver, ["quantity", "unit_price", "amount"]),
    })
    return written["quality_score"]
