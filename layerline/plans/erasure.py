"""Erase customers from all stored sales tables, keeping the sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.plans.lake import Lake, clear_stage, mark_stage, stage_done
from layerline.plans.sales import ANONYMOUS_CUSTOMER
from layerline.plans.sales_pipeline import PUBLISHED_SALES_TABLES, publish_sales, refresh_sales_gold
from layerline.sources.files import parquet_scan, parquet_sink
from layerline.sources.tables import forget_earlier_rows

BROADCAST_REQUESTS = 2_000_000  # some 16 bytes each in every executor
LAYERS = {"bronze": None, "silver": ANONYMOUS_CUSTOMER}  # what takes the place of an erased customer


def lookup(requested: DataFrame, customers: int) -> DataFrame:
    """The distinct requested ids; sent to all executors unless very many, so that no stored table is shuffled to find them."""
    ids = requested.select("customer_id").distinct()
    return F.broadcast(ids) if customers <= BROADCAST_REQUESTS else ids


def without_customers(lines: DataFrame, requested: DataFrame, instead: int | None) -> DataFrame:
    """``lines`` with ``instead`` for each customer_id among the distinct ids ``requested``; all else stays, repeated lines too."""
    ids = requested.select(F.col("customer_id").alias("__requested"))
    kept = F.when(F.col("__requested").isNull(), F.col("customer_id")).otherwise(F.lit(instead).cast("bigint"))
    return lines.join(ids, F.col("customer_id") == F.col("__requested"), "left").withColumn("customer_id", kept).select(lines.columns)


def erase_customers(spark: SparkSession, lake: Lake, requested: DataFrame, database: str) -> DataFrame:
    """Erase the customers ``requested`` (customer_id) from the lake's sales tables and those published in ``database``.

    Their lines become anonymous: null in bronze, customer 0 in silver. Marts and dimensions are made
    anew from silver. Afterwards no stored file holds a requested customer, also none of the rows
    published before. Returns, for each published table and ``bronze``, its rows and how many held
    a requested customer before.

    Bronze and silver are first written beside the stored ones, then put in their place. A stopped run is
    taken up again by a run with the same requests, and ends in the same tables and counts.
    """
    sums = requested.distinct().agg(F.count("customer_id"), F.sum(F.xxhash64("customer_id").cast("decimal(38,0)"))).first()
    key = f"{sums[0]}#{sums[1]}"
    bronze = lake.table("bronze", "sales")
    counts_path = lake.table("audit", "erased_rows")

    if not stage_done(spark, lake, "erasure_prepared", key):
        requested = lookup(requested, sums[0])
        stored = {"bronze": parquet_scan(spark, bronze)} | {t: spark.table(f"{database}.{t}") for t in PUBLISHED_SALES_TABLES}
        erased = [(t, df.join(requested, "customer_id", "left_semi").count() if "customer_id" in df.columns else 0)
                  for t, df in stored.items()]
        parquet_sink(spark.createDataFrame(erased, "table_name string, erased bigint").coalesce(1), counts_path)
        for layer, instead in LAYERS.items():
            parquet_sink(without_customers(parquet_scan(spark, lake.table(layer, "sales")), requested, instead),
                         lake.table("work", f"anonymous_{layer}"))
        mark_stage(spark, lake, "erasure_prepared", key)

    for layer in LAYERS:
        parquet_sink(parquet_scan(spark, lake.table("work", f"anonymous_{layer}")), lake.table(layer, "sales"))
    refresh_sales_gold(spark, lake)
    published = publish_sales(spark, lake, database=database)
    for name in PUBLISHED_SALES_TABLES:
        forget_earlier_rows(spark, f"{database}.{name}", lake.table("published", name))
    rows = published.unionByName(parquet_scan(spark, bronze).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("bronze").alias("table_name"), "rows"))
    clear_stage(spark, lake, "erasure_prepared")
    return rows.join(F.broadcast(parquet_scan(spark, counts_path)), "table_name").select("table_name", "rows", "erased")
