"""Layer-writing jobs over a data folder; layers live under the session's shared folder."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from layerline.jobs.common import DEFAULT_RUN_TS, invoice_lines, passenger_manifest
from layerline.plans import passenger_pipeline as pp
from layerline.plans import sales_pipeline as sp
from layerline.plans.lake import Lake
from layerline.session import lake_root
from layerline.sources.files import parquet_scan, parquet_sink, table_path
from layerline.sources.tables import table_row_counts, validate_load
from layerline.streaming.daily_store import DailyStore
from layerline.streaming.sales_store import SalesStore, month_report, quarters, version_changes, years
from layerline.streaming.upsert import upsert_daily_metrics


def lake(spark: SparkSession) -> Lake:
    return Lake(lake_root(spark))


def run_sales_bronze_load(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the raw lines in bronze with lineage; returns the table read back."""
    raw = invoice_lines(spark, data_dir)
    return sp.load_sales_bronze(spark, raw, lake(spark), table_path(data_dir, "invoice_lines"), run_ts)


def run_sales_silver_clean(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load bronze, then clean it into silver; returns silver read back."""
    run_sales_bronze_load(spark, data_dir, run_ts)
    return sp.clean_sales_silver(spark, lake(spark), run_ts, table_path(data_dir, "invoice_lines"))


def run_sales_gold_refresh(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the six marts from silver; returns each mart's row count."""
    run_sales_silver_clean(spark, data_dir, run_ts)
    return sp.refresh_sales_gold(spark, lake(spark))


def run_sales_publish(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the fact, marts and dimensions as tables; returns their read-back counts."""
    run_sales_gold_refresh(spark, data_dir, run_ts)
    return sp.publish_sales(spark, lake(spark))


def run_sales_full_refresh(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bronze to published tables, resuming finished stages; returns the published counts."""
    raw = invoice_lines(spark, data_dir)
    return sp.run_sales_pipeline(spark, raw, lake(spark), table_path(data_dir, "invoice_lines"), run_ts)


def run_sales_load_validation(spark: SparkSession, data_dir: str,
                              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish, then compare every published table's count with the rows computed for it.

    The contents are compared too, before a table is switched to its new rows.
    """
    run_sales_publish(spark, data_dir, run_ts)
    return validate_load(spark, sp.meant_rows(spark, lake(spark)))


def run_passenger_bronze_load(spark: SparkSession, data_dir: str,
                              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the raw manifest in bronze with lineage; returns the table read back."""
    raw = passenger_manifest(spark, data_dir)
    return pp.load_passenger_bronze(spark, raw, lake(spark), table_path(data_dir, "passenger_manifest"), run_ts)


def run_passenger_silver_clean(spark: SparkSession, data_dir: str,
                               run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the manifest, then clean it into the silver table; returns silver read back."""
    run_passenger_bronze_load(spark, data_dir, run_ts)
    return pp.clean_passenger_silver(spark, lake(spark))


def run_passenger_gold_features(spark: SparkSession, data_dir: str,
                                run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write silver, then the gold table with bands and family features; returns gold read back."""
    run_passenger_silver_clean(spark, data_dir, run_ts)
    return pp.derive_passenger_gold(spark, lake(spark))


def run_port_profile(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the port profile as a file of the gold folder; returns it read back."""
    from layerline.plans.passengers import port_profile

    profile = port_profile(run_passenger_gold_features(spark, data_dir, run_ts))
    parquet_sink(profile, lake(spark).table("gold", "port_profile"))
    return parquet_scan(spark, lake(spark).table("gold", "port_profile"), profile.schema)


def run_return_metrics(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the returns mart, also when it is empty; returns it read back."""
    from layerline.jobs.common import silver
    from layerline.plans.sales import return_metrics

    mart = return_metrics(silver(spark, data_dir, run_ts))
    parquet_sink(mart, lake(spark).table("gold", "return_metrics"))
    return parquet_scan(spark, lake(spark).table("gold", "return_metrics"), mart.schema)


def run_passenger_publish(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean, derive, aggregate and publish the passenger tables; returns their counts."""
    run_passenger_bronze_load(spark, data_dir, run_ts)
    the_lake = lake(spark)
    pp.clean_passenger_silver(spark, the_lake)
    pp.derive_passenger_gold(spark, the_lake)
    pp.aggregate_passengers(spark, the_lake)
    return pp.publish_passengers(spark, the_lake)


def run_passenger_full_refresh(spark: SparkSession, data_dir: str,
                               run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The passenger chain end to end; returns the class and sex summary from the published table."""
    raw = passenger_manifest(spark, data_dir)
    return pp.run_passenger_pipeline(spark, raw, lake(spark), table_path(data_dir, "passenger_manifest"), run_ts)


def run_class_sex_summary(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The validation report, read from the published passengers table."""
    from layerline.plans.passengers import class_sex_summary

    run_passenger_publish(spark, data_dir, run_ts)
    return class_sex_summary(spark.table("passengers"))


def run_table_row_counts(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the sales and passenger tables, then list them with row counts."""
    run_sales_publish(spark, data_dir, run_ts)
    run_passenger_publish(spark, data_dir, run_ts)
    return table_row_counts(spark, sp.PUBLISHED_SALES_TABLES + pp.PUBLISHED_PASSENGER_TABLES)


def run_sales_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines parsed from the partner's export lines (declared schema)."""
    from layerline.plans.csv_ingest import ingest_sales_csv
    from layerline.schemas import SALES_CSV_LINES
    from layerline.sources.files import parquet_scan

    lines = parquet_scan(spark, table_path(data_dir, "sales_csv_lines"), schema=SALES_CSV_LINES)
    return ingest_sales_csv(spark, lines, lake(spark))


def run_sales_csv_full_refresh(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                               source: str | None = None) -> DataFrame:
    """The partner's export lines to published tables of the database ``partner_sales``, with a quarantine."""
    from layerline.schemas import SALES_CSV_LINES
    from layerline.session import configure

    path = table_path(data_dir, "sales_csv_lines")
    lines = parquet_scan(configure(spark), path, schema=SALES_CSV_LINES)
    return sp.run_sales_pipeline_from_exports(spark, lines, Lake(lake_root(spark, "partner_lake")), source or path, run_ts,
                                              "partner_sales")


def _store_of(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a store that follows the invoice lines of one data folder over many runs."""
    key = hashlib.sha1(table_path(data_dir, "invoice_lines").encode()).hexdigest()[:16]
    return lake(spark).table(name, key)


def run_daily_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice lines into a stored daily mart, one landing date per batch.

    The store lives under the shared folder, keyed by the input table, so a rerun or a
    restart continues from the last finished batch. A backlog is merged in one pass that
    keeps the mart as of each landing date. Files added later are merged whatever date they
    landed on; a replaced input starts the store anew.
    """
    return upsert_daily_metrics(spark, invoice_lines(spark, data_dir), DailyStore(_store_of(spark, data_dir, "daily_changes")))


def run_sales_incremental_refresh(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bring the nine sales tables up to date with each quarter's landed lines, oldest first.

    Only invoice months with new lines are written again. Returns a row per invoice month: its lines,
    the number of batches that changed it, and the latest of these.
    """
    raw, store = invoice_lines(spark, data_dir), SalesStore(spark, _store_of(spark, data_dir, "sales_by_quarter"))
    store.bring_up_to_date(raw, quarters(raw), run_ts)
    return month_report(store)


def run_sales_version_changes(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the nine sales tables as one version per year-end close, and one with all lines.

    Returns, per version and table, its rows and how many of them the close added and removed.
    """
    raw, store = invoice_lines(spark, data_dir), SalesStore(spark, _store_of(spark, data_dir, "sales_by_year"))
    store.bring_up_to_date(raw, years(raw), run_ts, all_marts=True)
    return version_changes(store)


def run_csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined partner CSV lines per file and reason."""
    from layerline.plans.csv_ingest import quarantine_report
    from layerline.schemas import SALES_CSV_LINES
    from layerline.sources.files import parquet_scan

    return quarantine_report(parquet_scan(spark, table_path(data_dir, "sales_csv_lines"), schema=SALES_CSV_LINES))


def run_sales_pipeline_from_csv(spark: SparkSession, uri: str, root: str,
                                run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Full refresh from retail export CSV files at ``uri`` into the lake at ``root``."""
    from layerline.session import configure
    from layerline.sources.files import read_sales_csv

    configure(spark)
    return sp.run_sales_pipeline(spark, read_sales_csv(spark, uri), Lake(root), uri, run_ts)


def run_passenger_pipeline_from_csv(spark: SparkSession, uri: str, root: str,
                                    run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Full passenger refresh from a passenger-list CSV at ``uri`` into the lake at ``root``."""
    from layerline.session import configure
    from layerline.sources.files import read_passenger_csv

    configure(spark)
    return pp.run_passenger_pipeline(spark, read_passenger_csv(spark, uri), Lake(root), uri, run_ts)


def run_passenger_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the raw manifest; the profile and numeric description are written too."""
    from layerline.plans.quality_reports import passenger_quality_check

    return passenger_quality_check(spark, passenger_manifest(spark, data_dir), lake(spark))


def run_sales_quality_report(spark: SparkSession, data_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quality score of the clean lines; completeness, nulls and numeric summary are written too."""
    from layerline.jobs.common import silver
    from layerline.plans.quality_reports import sales_quality_report

    return sales_quality_report(spark, silver(spark, data_dir, run_ts), lake(spark))


def run_feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing day's data compared with the four weeks before it, from stored profiles of the export files."""
    from layerline.plans.feed_health import feed_health, stored_profiles

    return feed_health(stored_profiles(spark, invoice_lines(spark, data_dir), _store_of(spark, data_dir, "feed_profiles")))
