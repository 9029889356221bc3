"""Ingest a partner's raw CSV export lines into typed invoice lines with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerline.operators.quality import EmptyInputError, require_rows
from layerline.plans.lake import Lake, log, observed_count, with_count
from layerline.sources.csv_lines import check_export_lines, parse_export_lines, split_checked_lines
from layerline.sources.files import parquet_scan, parquet_sink


def ingest_sales_csv(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Parse export lines; writes valid rows and quarantined lines; returns the valid rows.

    Lines are parsed once, into a staged table. Without any data line (only blank or header
    lines, or none) it fails and leaves the earlier tables as they are.
    """
    require_rows(lines, "sales csv ingest")
    parquet_sink(check_export_lines(lines), lake.table("work", "sales_csv_checked"))
    checked = parquet_scan(spark, lake.table("work", "sales_csv_checked"))
    if checked.where("NOT skipped").isEmpty():
        raise EmptyInputError("sales csv ingest: no data line found")
    valid, quarantined, _ = split_checked_lines(checked)
    q_counted, q_obs = with_count(quarantined, "csv_quarantine")
    parquet_sink(q_counted, lake.table("quarantine", "sales_csv_lines"))
    v_counted, v_obs = with_count(valid, "csv_valid")
    parquet_sink(v_counted, lake.table("bronze", "sales_csv"))
    log.info("sales csv ingest: %d valid, %d quarantined", observed_count(v_obs), observed_count(q_obs))
    return parquet_scan(spark, lake.table("bronze", "sales_csv"))


def quarantined_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    return parquet_scan(spark, lake.table("quarantine", "sales_csv_lines"))


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per export file and reason: how many lines could not be read.

    Columns: file_name, reason, lines. Files without a quarantined line are absent.
    """
    from pyspark.sql import functions as F

    _, quarantined, _ = parse_export_lines(lines)
    return quarantined.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
