"""The sales chain as layer jobs: bronze load, silver clean, gold refresh, publish.

Each stage reads what the previous stage wrote, overwrites its own outputs (so a
rerun never appends), fails on missing or empty input before writing anything, and
records that it finished. A restarted run skips stages already finished for the same
run parameters and redoes the rest, ending in the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.operators.quality import require_rows
from layerline.plans import sales
from layerline.plans.csv_ingest import ingest_sales_csv, quarantined_lines
from layerline.plans.lake import Lake, clear_stage, input_key, log, mark_stage, observed_count, stage_done, with_count
from layerline.sources.files import parquet_scan, parquet_sink
from layerline.sources.tables import replace_table, table_row_counts

PUBLISHED_SALES_TABLES = (
    "sales", "daily_metrics", "monthly_metrics", "country_metrics", "product_metrics", "return_metrics",
    "customer_rfm", "dim_customer", "dim_product",
)


def write_concurrently(outputs: dict[str, tuple[DataFrame, str]], max_workers: int = 8) -> list[tuple[str, int]]:
    """Write independent outputs as concurrent Spark jobs; returns (name, rows written).

    Each mart is a small aggregate whose job alone leaves most task slots idle;
    submitting them together lets the scheduler overlap them.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, (df, path) = item
        counted, obs = with_count(df, f"write_{name}")
        parquet_sink(counted, path)
        return name, observed_count(obs)

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(outputs)))) as pool:
        return list(pool.map(write, outputs.items()))


def run_key(source: str, run_ts: _dt.datetime) -> str:
    return f"{source}@{run_ts.isoformat()}"


def load_sales_bronze(spark: SparkSession, raw: DataFrame, lake: Lake, source: str,
                      run_ts: _dt.datetime, key: str | None = None) -> DataFrame:
    """Land raw lines in bronze with lineage; returns the table read back."""
    require_rows(raw, "sales bronze load")
    clear_stage(spark, lake, "sales_publish")
    clear_stage(spark, lake, "sales_bronze")
    counted, obs = with_count(sales.bronze_sales(raw, source, run_ts), "sales_bronze")
    parquet_sink(counted, lake.table("bronze", "sales"))
    stored = parquet_scan(spark, lake.table("bronze", "sales"))
    log.info("sales bronze: %d rows written, %d read back", observed_count(obs), stored.count())
    mark_stage(spark, lake, "sales_bronze", key or run_key(source, run_ts))
    return stored


def clean_sales_silver(spark: SparkSession, lake: Lake, run_ts: _dt.datetime, source: str = "",
                       key: str | None = None) -> DataFrame:
    """Bronze to silver; records the before, after-dedup and after-filter row counts."""
    bronze = require_rows(parquet_scan(spark, lake.table("bronze", "sales")), "sales silver clean")
    clear_stage(spark, lake, "sales_silver")
    raw_counted, raw_obs = with_count(bronze, "sales_silver_raw")
    distinct_counted, dedup_obs = with_count(sales.deduplicate_lines(sales.parse_lines(raw_counted)),
                                             "sales_silver_dedup")
    silver, silver_obs = with_count(sales.clean_lines(distinct_counted, run_ts), "sales_silver_rows")
    parquet_sink(silver, lake.table("silver", "sales"))
    counts = (observed_count(raw_obs), observed_count(dedup_obs), observed_count(silver_obs))
    log.info("sales silver: %d raw, %d after dedup, %d clean rows", *counts)
    spark.createDataFrame([counts], "raw_rows bigint, after_dedup bigint, silver_rows bigint").coalesce(1).write.mode(
        "overwrite").parquet(lake.table("audit", "sales_silver"))
    mark_stage(spark, lake, "sales_silver", key or run_key(source, run_ts))
    return parquet_scan(spark, lake.table("silver", "sales"))


def refresh_sales_gold(spark: SparkSession, lake: Lake, run_key_value: str = "") -> DataFrame:
    """Rebuild the six marts from stored silver; returns (mart, rows) as written."""
    silver = require_rows(parquet_scan(spark, lake.table("silver", "sales")), "sales gold refresh")
    clear_stage(spark, lake, "sales_gold")
    # One pass over the lines gives the invoice totals that four marts are made from.
    parquet_sink(sales.invoice_totals(silver), lake.table("work", "invoice_totals"))
    totals = parquet_scan(spark, lake.table("work", "invoice_totals"))
    # Customer metrics are stored too: the three RFM scores read them repeatedly.
    parquet_sink(sales.customer_metrics(totals), lake.table("work", "customer_metrics"))
    customers = parquet_scan(spark, lake.table("work", "customer_metrics"))
    marts = {
        "daily_metrics": sales.daily_metrics(totals),
        "monthly_metrics": sales.monthly_metrics(totals),
        "country_metrics": sales.country_metrics(totals),
        "product_metrics": sales.product_metrics(silver),
        "return_metrics": sales.return_metrics(silver),
        "customer_rfm": sales.customer_rfm(customers),
    }
    written = dict(write_concurrently({name: (df, lake.table("gold", name)) for name, df in marts.items()}))
    mark_stage(spark, lake, "sales_gold", run_key_value)
    written = [(name, written[name]) for name in marts]
    return spark.createDataFrame(written, "mart string, rows bigint")


def publish_sales(spark: SparkSession, lake: Lake, run_key_value: str = "", database: str | None = None) -> DataFrame:
    """Publish the fact, six marts and two dimensions as tables; returns their read-back counts.

    The tables go to ``database``, made if absent, or to the current one. How many rows each was
    meant to get is kept in the lake's audit layer.
    """
    silver = require_rows(parquet_scan(spark, lake.table("silver", "sales")), "sales publish")
    clear_stage(spark, lake, "sales_publish")
    tables = {"sales": silver}
    for name in sales.GOLD_MARTS:
        tables[name] = parquet_scan(spark, lake.table("gold", name))
    tables["dim_customer"] = sales.dim_customer(silver)
    tables["dim_product"] = sales.dim_product(silver)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {name: f"{database}.{name}" if database else name for name in PUBLISHED_SALES_TABLES}
    written = [(full_name, replace_table(tables[name], full_name, lake.table("published", name))) for name, full_name in names.items()]
    parquet_sink(spark.createDataFrame(written, "table_name string, rows bigint").coalesce(1), lake.table("audit", "published"))
    mark_stage(spark, lake, "sales_publish", run_key_value)
    return table_row_counts(spark, list(names.values())).withColumn("table_name", F.substring_index("table_name", ".", -1))


def run_sales_pipeline(spark: SparkSession, raw: DataFrame, lake: Lake, source: str,
                       run_ts: _dt.datetime, resume: bool = True, database: str | None = None) -> DataFrame:
    """Full refresh: bronze, silver, gold and publish; returns the published counts.

    With ``resume``, a run that was stopped continues after its last finished stage if the
    run time and the input's files are the same. A finished run starts over.
    """
    key = input_key(raw, source, run_ts)
    redo = not resume or stage_done(spark, lake, "sales_publish", key)
    if redo or not stage_done(spark, lake, "sales_bronze", key):
        load_sales_bronze(spark, raw, lake, source, run_ts, key)
        redo = True
    if redo or not stage_done(spark, lake, "sales_silver", key):
        clean_sales_silver(spark, lake, run_ts, source, key)
        redo = True
    if redo or not stage_done(spark, lake, "sales_gold", key):
        refresh_sales_gold(spark, lake, key)
    return publish_sales(spark, lake, key, database)


def run_sales_pipeline_from_exports(spark: SparkSession, lines: DataFrame, lake: Lake, source: str,
                                    run_ts: _dt.datetime, database: str) -> DataFrame:
    """Full refresh from a partner's raw CSV export lines, published in a database of their own.

    Lines that cannot be read go to quarantine. Returns the published counts and the number of
    quarantined lines. Without a valid row it fails and the published tables stay. A stopped run
    starts over and ends in the same tables.
    """
    valid = ingest_sales_csv(spark, lines, lake)
    published = run_sales_pipeline(spark, valid, lake, source, run_ts, resume=False, database=database)
    quarantine = quarantined_lines(spark, lake).agg(F.count(F.lit(1)).alias("rows"))
    return published.unionByName(quarantine.select(F.lit("quarantine").alias("table_name"), "rows"))


def meant_rows(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """How many rows the last publish computed for each table, counted as they were written."""
    return {r.table_name: r.rows for r in parquet_scan(spark, lake.table("audit", "published")).collect()}
