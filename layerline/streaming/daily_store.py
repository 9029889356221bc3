"""A store that keeps the daily sales mart current, and knows it as of every landing date.

The mart's distinct counts are not additive, but first appearances are: an invoice or a
customer counts for a day from the landing date of its first clean line on. So a merge finds,
for any number of landing dates at once, when each line, invoice and customer first landed,
and stores what each landing date changes:

* ``seen``      - a 128-bit key of every distinct parsed line landed so far. Equal
  lines share their invoice time, hence their month, so a merge looks up only the
  partitions of the months it brings, however late a copy arrives.
* ``members``   - the invoices and customers of every day (one row each), with the landing
  date that brought them first.
* ``changes``   - per day and landing date, the orders, customers and revenue it adds. The
  mart of a day is the sum of its changes, so other days stay untouched.

Tables are written with dynamic partition overwrite under the id of their merge, so running a
merge again replaces exactly what it wrote: a re-run is a no-op and a failed merge can be
retried. Rows of merges not recorded as finished are ignored, so a stop at any point loses and
repeats nothing, and readers see a merge whole or not at all.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.numeric import round_half_even
from layerline.plans import sales
from layerline.plans.lake import join_path


@dataclass(frozen=True)
class DailyStore:
    root: str

    def table(self, name: str) -> str:
        return join_path(self.root, name)


_SCHEMAS = {
    "seen": "k1 bigint, k2 bigint, day date, month string, merge_id bigint",
    "members": "invoice_no string, customer_id bigint, landed_on date, day date, month string, merge_id bigint",
    "changes": "day date, landed_on date, orders bigint, customers bigint, revenue decimal(38,3), merge_id bigint",
    "progress": "batch_id bigint, merge_id bigint",
}


_PARTITIONS = {"seen": ["month", "merge_id"], "members": ["month", "merge_id"], "changes": ["merge_id"],
               "progress": ["merge_id"]}


def ensure_store(spark: SparkSession, store: DailyStore) -> None:
    """Create any missing table of the store, empty; existing data is left as it is."""
    for name, schema in _SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*_PARTITIONS[name]).parquet(
            store.table(name))


def _read(spark: SparkSession, store: DailyStore, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(store.table(name))


def _write(df: DataFrame, store: DailyStore, name: str) -> None:
    cols = _PARTITIONS[name]
    # Gathers a month's rows in one file, or in several of a good size when there are many.
    (df.hint("rebalance", F.col(cols[0])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(store.table(name)))


def line_key(cols: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a line, null positions included."""
    nulls = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in cols])
    k1 = F.xxhash64(nulls, *[F.col(c) for c in cols])
    k2 = F.xxhash64(F.lit("second key"), nulls, *[F.col(c) for c in reversed(cols)])
    return k1, k2


def finished_merges(spark: SparkSession, store: DailyStore) -> DataFrame:
    return _read(spark, store, "progress").select("merge_id").distinct()


def _visible(spark: SparkSession, store: DailyStore, name: str, merge_id: int) -> DataFrame:
    """Rows written by finished merges other than ``merge_id``."""
    rows = _read(spark, store, name).where(F.col("merge_id") != F.lit(merge_id))
    return rows.join(finished_merges(spark, store), "merge_id", "left_semi")


def _of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of the given months, or without one.

    Months are at most one row per calendar month: broadcasting them lets the scan prune to
    their partitions.
    """
    return rows.join(F.broadcast(months), "month", "left_semi").unionByName(rows.where(F.col("month").isNull()))


def keyed_lines(raw_lines: DataFrame) -> DataFrame:
    """Distinct parsed lines with the date they first landed, their day and their 128-bit key."""
    parsed = sales.parse_lines(raw_lines, F.to_date("landed_at").alias("landed_on"))
    first = parsed.groupBy(*sales.DEDUP_COLUMNS).agg(F.min("landed_on").alias("landed_on"))
    k1, k2 = line_key(list(sales.DEDUP_COLUMNS))
    return first.withColumns({"day": F.to_date("invoice_ts"), "month": F.date_format("invoice_ts", "yyyy-MM"),
                              "k1": k1, "k2": k2})


def fresh_lines(spark: SparkSession, keyed: DataFrame, store: DailyStore, merge_id: int) -> DataFrame:
    """Keyed lines that no finished merge has brought before."""
    months = keyed.select("month").where(F.col("month").isNotNull()).distinct()
    seen = _of_months(_visible(spark, store, "seen", merge_id), months)
    cond = [keyed["k1"] == seen["k1"], keyed["k2"] == seen["k2"], keyed["day"].eqNullSafe(seen["day"])]
    return keyed.join(seen, cond, "left_anti").withColumn("merge_id", F.lit(merge_id).cast("bigint"))


def apply_merge(spark: SparkSession, raw_lines: DataFrame, store: DailyStore, merge_id: int) -> None:
    """Merge raw invoice lines of any landing dates into the store under ``merge_id`` (idempotent).

    The merge's new lines are kept (memory, spilling to disk) while their keys, members and
    changes are written from them; they are one merge's lines, not the history.
    """
    from pyspark import StorageLevel

    fresh = fresh_lines(spark, keyed_lines(raw_lines), store, merge_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = sales.clean_lines(fresh, None, "landed_on", "day", "month", "merge_id").where(F.col("day").isNotNull())
        _write(new_members(spark, clean, store, merge_id), store, "members")
        revenue = clean.groupBy("day", "landed_on", "merge_id").agg(F.sum("amount").cast("decimal(38,3)").alias("revenue"))
        # Members are read back, so that they are counted as they were stored.
        counts = _read(spark, store, "members").where(F.col("merge_id") == F.lit(merge_id)).groupBy(
            "day", "landed_on", "merge_id").agg(F.count("invoice_no").alias("orders"), F.count("customer_id").alias("customers"))
        _write(revenue.unionByName(counts, allowMissingColumns=True), store, "changes")
        # Last, as Spark drops kept rows that were made from a table once that table is written.
        _write(fresh.select("k1", "k2", "day", "month", "merge_id"), store, "seen")
    finally:
        fresh.unpersist()


def new_members(spark: SparkSession, clean: DataFrame, store: DailyStore, merge_id: int) -> DataFrame:
    """Invoices and customers that a day has not had before, with the date they first landed."""
    member = ["invoice_no", "customer_id", "day"]

    def first_landed(name: str) -> DataFrame:
        return clean.groupBy(name, "day", "month", "merge_id").agg(F.min("landed_on").alias("landed_on"))

    found = first_landed("invoice_no").unionByName(first_landed("customer_id"), allowMissingColumns=True)
    known = _of_months(_visible(spark, store, "members", merge_id), clean.select("month").distinct())
    return found.join(known, [found[c].eqNullSafe(known[c]) for c in member], "left_anti")


def mark_finished(spark: SparkSession, store: DailyStore, batch_ids: list[int], merge_id: int) -> None:
    rows = [(b, merge_id) for b in batch_ids]
    spark.createDataFrame(rows, _SCHEMAS["progress"]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("merge_id").parquet(store.table("progress"))


def forget_merges(spark: SparkSession, store: DailyStore) -> None:
    """Start the store over: rows of earlier merges are ignored from now on."""
    spark.createDataFrame([], _SCHEMAS["progress"]).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("merge_id").parquet(store.table("progress"))


def finished_batches(spark: SparkSession, store: DailyStore) -> set[int]:
    return {r.batch_id for r in _read(spark, store, "progress").select("batch_id").collect()}


def read_daily_mart(spark: SparkSession, store: DailyStore, as_of: _dt.date | None = None) -> DataFrame:
    """The daily mart over all merged lines, or over those landed up to the date ``as_of``.

    An earlier mart is exact if landing dates were merged oldest first, one or many at a time.
    """
    changes = _read(spark, store, "changes").join(F.broadcast(finished_merges(spark, store)), "merge_id", "left_semi")
    if as_of is not None:
        changes = changes.where(F.col("landed_on") <= F.lit(as_of))
    mart = changes.groupBy("day").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("customers").alias("customers"))
    ticket = round_half_even(F.try_divide(F.col("revenue"), F.col("orders")), 2)
    return mart.withColumn("avg_ticket", ticket).select("day", "orders", "revenue", "customers", "avg_ticket")
