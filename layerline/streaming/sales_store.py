"""The nine sales tables, brought up to date batch by batch and always read as one version.

Clean lines are kept by invoice month. Equal lines share their invoice time, so a batch only needs
the months it brings lines for: what these hold already is recognised by a 128-bit key. Months that
get new lines are written again; other months stay as they are. So do their sums, from which all
marts are made without reading the lines again.

Every write goes to new folders and is checked by content. A version is one row of the log, which
names the folders of its months and marts. It is added last and in one piece, so a stop at any
point leaves readers on the version before, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from layerline.plans import sales
from layerline.plans.lake import join_path
from layerline.plans.sales_pipeline import PUBLISHED_SALES_TABLES
from layerline.schemas import SALES_COLUMNS
from layerline.session import materialize
from layerline.sources.arrivals import TakenFiles
from layerline.sources.checked import write_checked
from layerline.streaming.daily_store import line_key

log = logging.getLogger("layerline")

LOG = "version int, batch string, marts string, months array<struct<year_month:string,part:string,sums:string,batches:array<string>>>"
# Tables kept by invoice month: the lines, and sums of them.
MONTHLY = {
    "sales": "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
             "unit_price decimal(18,3), customer_id bigint, country string, is_return boolean, amount decimal(38,3), "
             "processed_at timestamp, k1 bigint, k2 bigint",
    "invoice_totals": "invoice_no string, customer_id bigint, country string, invoice_ts timestamp_ntz, amount decimal(38,3)",
    "product_totals": "stock_code string, description string, quantity bigint, amount decimal(38,3), orders bigint, "
                      "returned_quantity bigint, returned_amount decimal(38,3), returns bigint, return_lines bigint",
    "customer_firsts": "customer_id bigint, country string, invoice_ts timestamp_ntz, invoice_no string",
    "product_firsts": "stock_code string, description string, unit_price decimal(18,3), invoice_ts timestamp_ntz, invoice_no string",
    "daily_metrics": "day date, orders bigint, revenue double, customers bigint, avg_ticket double",
    "monthly_metrics": "orders bigint, revenue double, customers bigint, avg_ticket double",
}
DATED = ("daily_metrics", "monthly_metrics")  # these leave out lines without a time; all others have rows in every month
# Every mart from the lines themselves.
MARTS = {
    "daily_metrics": sales.daily_metrics, "monthly_metrics": sales.monthly_metrics, "country_metrics": sales.country_metrics,
    "product_metrics": sales.product_metrics, "return_metrics": sales.return_metrics,
    "customer_rfm": lambda lines: sales.customer_rfm(materialize(sales.customer_metrics(lines))),
    "dim_customer": sales.dim_customer, "dim_product": sales.dim_product,
}
MONTH = Row("year_month", "part", "sums", "batches")
WITHOUT_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Batch:
    """Lines landed from ``start`` up to, but not at, ``end``."""

    name: str
    start: _dt.datetime
    end: _dt.datetime

    def of(self, raw: DataFrame) -> DataFrame:
        landed = lambda at: F.lit(at.isoformat(" ")).cast("timestamp_ntz")
        return raw.where((F.col("landed_at") >= landed(self.start)) & (F.col("landed_at") < landed(self.end)))


def _periods(raw: DataFrame, months: int, name: Callable[[_dt.datetime], str]) -> list[Batch]:
    """All periods of so many months from the earliest to the latest landing, oldest first."""
    first, last = raw.agg(F.min("landed_at"), F.max("landed_at")).first()
    out, start = [], first and _dt.datetime(first.year, (first.month - 1) // months * months + 1, 1)
    while first and start <= last:
        month = start.year * 12 + start.month - 1 + months
        end = _dt.datetime(month // 12, month % 12 + 1, 1)
        out.append(Batch(name(start), start, end))
        start = end
    return out


def quarters(raw: DataFrame) -> list[Batch]:
    return _periods(raw, 3, lambda start: f"{start.year}-Q{(start.month + 2) // 3}")


def years(raw: DataFrame) -> list[Batch]:
    return _periods(raw, 12, lambda start: str(start.year))


def product_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Sums and distinct invoices per product, over all lines and over returns."""
    returned = lambda column: F.when(F.col("is_return"), F.col(column))
    return lines.groupBy(*by, "stock_code", "description").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(38,3)").alias("amount"),
        F.count_distinct("invoice_no").alias("orders"), F.sum(returned("quantity")).alias("returned_quantity"),
        F.sum(returned("amount")).cast("decimal(38,3)").alias("returned_amount"),
        F.count_distinct(returned("invoice_no")).alias("returns"), F.count_if("is_return").alias("return_lines"))


def _since_replaced(rows: list[Row]) -> list[Row]:
    return rows[max([i + 1 for i, r in enumerate(rows) if r.batch is None], default=0):]


class SalesStore:
    """The versions kept below the folder ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _log(self) -> list[Row]:
        path = join_path(self.root, "log")
        self.spark.createDataFrame([], LOG).write.mode("append").parquet(path)
        return self.spark.read.schema(LOG).parquet(path).orderBy("version").collect()

    def versions(self) -> list[Row]:
        """Log rows since the input was last replaced, oldest first: one per batch merged."""
        return _since_replaced(self._log())

    def _add_version(self, number: int, batch: str | None, marts: str | None, months: list[tuple]) -> None:
        """One row in one file, which appears as a whole."""
        row = self.spark.createDataFrame([(number, batch, marts, months)], LOG)
        row.coalesce(1).write.mode("append").parquet(join_path(self.root, "log"))

    def months(self, name: str, version: Row | None, only: Iterable[str | None] | None = None) -> DataFrame:
        """Rows of a monthly table as of a version, with ``year_month``; ``only`` some months, if given."""
        schema = f"{MONTHLY[name]}, year_month string, part string"
        root, wanted = join_path(self.root, name), None if only is None else set(only)
        part = lambda m: m.part if name == "sales" else m.sums
        folders = [join_path(root, f"year_month={WITHOUT_MONTH if m.year_month is None else m.year_month}", f"part={part(m)}")
                   for m in (version.months if version else [])
                   if (wanted is None or m.year_month in wanted) and (m.year_month is not None or name not in DATED)]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("part")
        return self.spark.read.schema(schema).option("basePath", root).parquet(*folders).drop("part")

    def table(self, name: str, version: Row | None, only: Iterable[str | None] | None = None) -> DataFrame:
        """One of the nine published tables as of a version; ``only`` some months of those kept by month.

        A version merged amid a backlog has no marts of its own; they are made from its lines.
        """
        lines = self.months("sales", version, only).select(*SALES_COLUMNS)
        if name == "sales":
            return lines
        if version and version.marts is None:
            return MARTS[name](lines)
        if name == "daily_metrics":
            return self.months(name, version, only).drop("year_month")
        if name == "monthly_metrics":
            return self.months(name, version, only).select("year_month", "orders", "revenue", "customers", "avg_ticket")
        return self.spark.read.parquet(join_path(self.root, "marts", version.marts, name))

    def _new_lines(self, landed: DataFrame, before: Row | None, run_ts: _dt.datetime) -> DataFrame:
        """Clean lines that the store lacks, each once."""
        parsed = sales.parse_lines(landed).where("unit_price >= 0")
        k1, k2 = line_key(list(sales.DEDUP_COLUMNS))
        keyed = sales.deduplicate_lines(parsed).withColumns(
            {"k1": k1, "k2": k2, "year_month": F.date_format("invoice_ts", "yyyy-MM")})
        lines = materialize(sales.clean_lines(keyed, run_ts, "k1", "k2", "year_month"))
        brought = [r.year_month for r in lines.select("year_month").distinct().collect()]
        # Sorted and merged by the tasks: as few columns of the history, the keys would be taken for small and broadcast.
        known = self.months("sales", before, brought).select("k1", "k2").hint("merge")
        return lines.join(known, ["k1", "k2"], "left_anti")

    def _write_months(self, name: str, rows: DataFrame, part: str) -> None:
        columns = [c.split()[0] for c in MONTHLY[name].replace("(18,3)", "").replace("(38,3)", "").split(", ")]
        out = rows.select(*columns, "year_month", F.lit(part).alias("part")).hint("rebalance", F.col("year_month"))
        write_checked(out, join_path(self.root, name), ["year_month", "part"], F.col("part") == part)

    def _together(self, writes: list[tuple]) -> None:
        """Run independent writes as concurrent jobs."""
        with ThreadPoolExecutor(len(writes)) as pool:
            for done in [pool.submit(*w) for w in writes]:
                done.result()

    def merge(self, landed: DataFrame, batch: str, run_ts: _dt.datetime, write_marts: bool = True) -> None:
        """Add raw lines as the next version; lines that the store has already change nothing."""
        rows, part = self._log(), uuid.uuid4().hex
        before = (_since_replaced(rows) or [None])[-1]
        new = self._new_lines(landed, before, run_ts)
        changed = {r.year_month for r in new.select("year_month").distinct().collect()}
        months = {m.year_month: m for m in (before.months if before else [])}
        for month in changed:
            brought = list(months[month].batches) if month in months else []
            months[month] = MONTH(month, part, None, brought if batch in brought else [*brought, batch])
        if changed:
            self._write_months("sales", self.months("sales", before, changed).unionByName(new), part)
        marts = None if changed or before is None else before.marts
        if write_marts and marts is None:
            marts, stale = part, {month for month, m in months.items() if m.sums is None}
            lines = self.months("sales", Row(months=list(months.values())), stale)
            months |= {month: MONTH(month, months[month].part, part, months[month].batches) for month in stale}
            after = Row(months=list(months.values()))
            if stale:
                self._write_sums(lines, after, stale, part)
            products = materialize(self._products(after))
            self._together([(write_checked, self._mart(name, after, products), join_path(self.root, "marts", part, name))
                            for name in PUBLISHED_SALES_TABLES if name not in MONTHLY])
        self._add_version(rows[-1].version + 1 if rows else 1, batch, marts, list(months.values()))
        log.info("sales store: %s merged, %d months changed", batch, len(changed))

    def _write_sums(self, lines: DataFrame, version: Row, months: set, part: str) -> None:
        self._together([
            (self._write_months, "invoice_totals", sales.invoice_totals(lines, "year_month"), part),
            (self._write_months, "product_totals", product_totals(lines, "year_month"), part),
            (self._write_months, "customer_firsts", sales.first_customer_lines(lines, "year_month"), part),
            (self._write_months, "product_firsts", sales.first_product_lines(lines, "year_month"), part)])
        totals = self.months("invoice_totals", version, months)
        daily = sales.daily_metrics(totals).withColumn("year_month", F.date_format("day", "yyyy-MM"))
        self._together([(self._write_months, "daily_metrics", daily, part),
                        (self._write_months, "monthly_metrics", sales.monthly_metrics(totals), part)])

    def _products(self, version: Row) -> DataFrame:
        """Product totals over all months; an invoice with lines in several months counts once."""
        month = F.coalesce("year_month", F.lit(""))
        parts = self.months("product_totals", version).drop("year_month")
        spread = materialize(self.months("invoice_totals", version).groupBy("invoice_no").agg(
            F.count_distinct(month).alias("n")).where("n > 1").select("invoice_no"))
        if not spread.isEmpty():
            again = (self.months("sales", version).join(spread, "invoice_no", "left_semi")
                     .groupBy("stock_code", "description", "invoice_no")
                     .agg(F.count_distinct(month).alias("n"), F.count_distinct(F.when(F.col("is_return"), month)).alias("r")))
            parts = parts.unionByName(again.select("stock_code", "description", (1 - F.col("n")).alias("orders"),
                                                   (1 - F.greatest("r", F.lit(1))).alias("returns")), allowMissingColumns=True)
        sums = [c for c in parts.columns if c not in ("stock_code", "description")]
        return parts.where(F.col("stock_code").isNotNull()).groupBy("stock_code", "description").agg(*[F.sum(c).alias(c) for c in sums])

    def _mart(self, name: str, version: Row, products: DataFrame) -> DataFrame:
        """A mart over all months, from their sums."""
        whole = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
        money = lambda c, name: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(name)
        if name == "dim_customer":
            return sales.dim_customer(self.months("customer_firsts", version))
        if name == "dim_product":
            return sales.dim_product(self.months("product_firsts", version))
        if name == "country_metrics":
            return sales.country_metrics(self.months("invoice_totals", version))
        if name == "customer_rfm":
            return sales.customer_rfm(materialize(sales.customer_metrics(self.months("invoice_totals", version))))
        if name == "product_metrics":
            return products.select("stock_code", "description", whole("quantity"), money("amount", "revenue"), "orders")
        return products.where("return_lines > 0").select(
            "stock_code", "description", whole("returned_quantity"), money("returned_amount", "returned_amount"), "returns")

    def bring_up_to_date(self, raw: DataFrame, batches: list[Batch], run_ts: _dt.datetime, all_marts: bool = False) -> None:
        """Merge all batches that are not merged yet, oldest first.

        A stopped run goes on after its last finished batch. Files that came since the last run are
        merged even if their batches were finished. If earlier files were changed or removed, the
        store starts over; its earlier versions stay in its folders. Of a backlog, only the last
        version gets its marts written, unless ``all_marts`` is set.
        """
        taken, rows = TakenFiles(self.spark, join_path(self.root, "files")), self._log()
        if rows and taken.replaced(raw):
            self._add_version(rows[-1].version + 1, None, None, [])
            taken.forget()
            rows = []
        finished = {v.batch for v in _since_replaced(rows)}
        late = taken.rows_of_new_files(raw) if finished else raw.limit(0)
        more = [] if late.isEmpty() else [b for b in batches if b.name in finished and not b.of(late).isEmpty()]
        todo = [b for b in batches if b.name not in finished]
        for batch in more:
            self.merge(batch.of(late), batch.name, run_ts, all_marts or (not todo and batch is more[-1]))
        taken.take(raw)  # batches still to be merged read all files, so a stop from here on loses none
        for batch in todo:
            self.merge(batch.of(raw), batch.name, run_ts, all_marts or batch is todo[-1])


def month_report(store: SalesStore) -> DataFrame:
    """Per invoice month of the newest version: its lines, how many batches changed it, and the latest of these."""
    version = store.versions()[-1]
    batches = store.spark.createDataFrame([(m.year_month, len(m.batches), max(m.batches)) for m in version.months],
                                          "of string, batches bigint, last_batch string")
    lines = store.months("sales", version).groupBy("year_month").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(F.broadcast(batches), F.col("year_month").eqNullSafe(F.col("of"))).select(
        "year_month", "lines", "batches", "last_batch")


def row_changes(before: DataFrame, after: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """One row (added, removed): how many whole rows each table has beyond the other, repeats counted."""
    columns = [c for c in after.columns if c not in set(ignore)]
    both = after.select(*columns, F.lit(1).alias("__n")).unionByName(before.select(*columns, F.lit(-1).alias("__n")))
    more = both.groupBy(*columns).agg(F.sum("__n").alias("__n"))
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("bigint")
    return more.agg(total(F.col("__n")).alias("added"), total(-F.col("__n")).alias("removed"))


def version_changes(store: SalesStore) -> DataFrame:
    """Per version (from 1) and table: rows, and rows added and removed since the version before.

    Months that two versions share are not compared, as they are the same files.
    """
    versions = store.versions()

    def compare(no: int, name: str) -> tuple:
        version, earlier = versions[no], versions[no - 1] if no else None
        table = store.table(name, version)
        if name in MONTHLY:
            held = [{(m.year_month, m.part) for m in v.months} if v else set() for v in (earlier, version)]
            changed = {month for month, _ in held[0] ^ held[1]}
            after, before = store.table(name, version, changed), store.table(name, earlier, changed)
        else:
            after, before = table, store.table(name, earlier) if no else table.limit(0)
        return (no + 1, name, table.count(), *row_changes(before, after, ["processed_at"]).first())

    with ThreadPoolExecutor(8) as pool:
        rows = list(pool.map(lambda at: compare(*at), [(no, name) for no in range(len(versions)) for name in PUBLISHED_SALES_TABLES]))
    return store.spark.createDataFrame(rows, "version int, table_name string, rows bigint, added bigint, removed bigint")
