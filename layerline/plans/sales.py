"""Sales layers and marts: bronze lineage, silver cleaning, gold marts and dimensions.

Every function maps DataFrames to a DataFrame and leaves execution to Spark. The
marts read all clean lines, so revenue is net of returns and order counts include
return invoices. Anonymous lines are kept as customer 0 in every result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions.numeric import round_half_even
from layerline.functions.text import normalize_text, strip_space
from layerline.functions.timestamps import calendar_day, days_between, parse_timestamp, year_month
from layerline.operators.aggregates import exact_sum_as_double
from layerline.operators.binning import adaptive_scores
from layerline.operators.cleaning import add_lineage, filter_valid_price, line_amount, return_flag
from layerline.operators.windows import first_per_key, nulls_last
from layerline.schemas import SALES_COLUMNS

ANONYMOUS_CUSTOMER = 0
NO_DESCRIPTION = "NO DESCRIPTION"

# Columns that make two parsed lines the same line.
DEDUP_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country",
)


def bronze_sales(raw: DataFrame, source: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Raw lines untouched, plus ``ingested_at`` (the run time) and ``source``."""
    return add_lineage(raw, "ingested_at", run_ts=run_ts, source=source)


def parse_lines(bronze: DataFrame, *more: Column) -> DataFrame:
    """The business columns with ``invoice_ts`` parsed from ``invoice_date`` (bad text: null), and ``more``."""
    return bronze.select(
        "invoice_no", "stock_code", "description", "quantity",
        parse_timestamp("invoice_date").alias("invoice_ts"),
        "unit_price", "customer_id", "country", *more,
    )


def deduplicate_lines(parsed: DataFrame) -> DataFrame:
    """One row per distinct parsed line, whatever file or landing time it came with."""
    return parsed.dropDuplicates(list(DEDUP_COLUMNS))


def clean_lines(distinct_lines: DataFrame, run_ts: _dt.datetime | None = None, *keep: str) -> DataFrame:
    """Fill, normalize, drop bad prices, flag returns, compute amounts, stamp the run.

    Rows that become identical through filling or normalizing are kept. The columns ``keep``
    are passed on as they are.
    """
    filled = distinct_lines.select(
        "invoice_no",
        "stock_code",
        normalize_text(F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION))).alias("description"),
        "quantity",
        "invoice_ts",
        "unit_price",
        F.coalesce(F.col("customer_id"), F.lit(ANONYMOUS_CUSTOMER).cast("bigint")).alias("customer_id"),
        strip_space("country").alias("country"),
        *keep,
    )
    priced = filter_valid_price(filled)
    flagged = priced.withColumn("is_return", return_flag("quantity"))
    amounted = line_amount(flagged)
    stamped = add_lineage(amounted, "processed_at", run_ts=run_ts)
    return stamped.select(*SALES_COLUMNS, *keep)


def silver_sales(bronze: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Bronze to silver: parse dates, drop repeats, then clean (in that order)."""
    return clean_lines(deduplicate_lines(parse_lines(bronze)), run_ts)


def cleaning_audit(bronze: DataFrame) -> DataFrame:
    """Row counts before cleaning, after removing repeats, and after the price filter."""
    raw = bronze.agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = deduplicate_lines(parse_lines(bronze)).agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("unit_price") >= 0).alias("silver_rows"),
    )
    return raw.crossJoin(distinct).select(
        F.col("raw_rows").cast("bigint"), F.col("after_dedup").cast("bigint"), F.col("silver_rows").cast("bigint")
    )


def invoice_totals(sales: DataFrame, *keep: str) -> DataFrame:
    """The lines of each invoice, customer, country and day as one row, with the columns ``keep`` as further keys.

    A row has the latest ``invoice_ts`` and the exact sum of ``amount``. Distinct invoices and
    customers, revenue and last purchases are the same over these rows as over the lines, so the
    daily, monthly, country and customer marts can all be made from one pass over the lines.
    """
    keys = ["invoice_no", "customer_id", "country", *keep]
    return (sales.groupBy(*keys, F.to_date("invoice_ts").alias("__day"))
            .agg(F.max("invoice_ts").alias("invoice_ts"), F.sum("amount").alias("amount")).drop("__day"))


def _sales_measures(avg_ticket: bool):
    orders = F.count_distinct("invoice_no").alias("orders")
    revenue = exact_sum_as_double("amount").alias("revenue")
    customers = F.count_distinct("customer_id").alias("customers")
    return [orders, revenue, customers]


def _with_ticket(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_ticket", round_half_even(F.try_divide(F.col("revenue"), F.col("orders")), 2))


def daily_metrics(sales: DataFrame) -> DataFrame:
    """Per invoice day: distinct invoices, net revenue, distinct customers, average ticket."""
    dated = sales.where(F.col("invoice_ts").isNotNull()).withColumn("day", calendar_day("invoice_ts"))
    out = dated.groupBy("day").agg(*_sales_measures(True))
    return _with_ticket(out).select("day", "orders", "revenue", "customers", "avg_ticket")


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """Per calendar month (``YYYY-MM``); customers are distinct per month."""
    dated = sales.where(F.col("invoice_ts").isNotNull()).withColumn("year_month", year_month("invoice_ts"))
    out = dated.groupBy("year_month").agg(*_sales_measures(True))
    return _with_ticket(out).select("year_month", "orders", "revenue", "customers", "avg_ticket")


def country_metrics(sales: DataFrame) -> DataFrame:
    """Per country: distinct invoices, net revenue, distinct customers."""
    out = sales.where(F.col("country").isNotNull()).groupBy("country").agg(*_sales_measures(False))
    return out.select("country", "orders", "revenue", "customers")


def product_metrics(sales: DataFrame) -> DataFrame:
    """Per (code, description): net units, net revenue and distinct invoices."""
    return (
        sales.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            exact_sum_as_double("amount").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
        )
    )


def return_metrics(sales: DataFrame) -> DataFrame:
    """Product metrics over returns only; quantities and amounts stay negative."""
    return (
        sales.where(F.col("is_return") & F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("returned_quantity"),
            exact_sum_as_double("amount").alias("returned_amount"),
            F.count_distinct("invoice_no").alias("returns"),
        )
    )


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Per customer: last purchase, distinct invoices, net spend, days since last purchase.

    Recency counts whole 24-hour periods up to the latest invoice time of the whole
    input, a one-row aggregate attached by broadcast.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        exact_sum_as_double("amount").alias("monetary"),
    )
    latest = sales.agg(F.max("invoice_ts").alias("__latest"))
    out = per_customer.crossJoin(F.broadcast(latest))
    return out.select(
        "customer_id",
        "last_purchase",
        "frequency",
        "monetary",
        days_between("last_purchase", "__latest").alias("recency_days"),
    )


def rfm_scores(customers: DataFrame, by: str | None = None) -> DataFrame:
    """Adds the three scores and ``rfm_score``, their total; with ``by``, each of its values is scored apart."""
    scored = adaptive_scores(customers, [
        ("recency_days", (5, 4, 3, 2, 1), "r_score"),
        ("frequency", (1, 2, 3, 4, 5), "f_score"),
        ("monetary", (1, 2, 3, 4, 5), "m_score"),
    ], by=by)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("f_score", "m_score")), F.coalesce(F.col("r_score"), F.lit(0)))
    return scored.withColumn("rfm_score", total.cast("double"))


def customer_rfm(customers: DataFrame) -> DataFrame:
    """Customer metrics plus recency, frequency and monetary scores and their total.

    Recency scores run 5 (most recent) down to 1; the others 1 up to 5. Each score
    follows the adaptive quintile rule over all customers; a null score counts as 0
    in the total. ``customers`` is read once per score edge computation, so pass a
    stored or checkpointed table (see ``materialize``).
    """
    return rfm_scores(customers).select(
        "customer_id", "last_purchase", "frequency", "monetary", "recency_days",
        "r_score", "f_score", "m_score", "rfm_score",
    )


def first_customer_lines(sales: DataFrame, *by: str) -> DataFrame:
    """What ``dim_customer`` needs of each customer's first line, per value of the columns ``by``.

    Lines are ordered by invoice time (nulls last), invoice number, then country (nulls last).
    """
    order = [*nulls_last("invoice_ts"), F.col("invoice_no"), *nulls_last("country")]
    return first_per_key(sales, [*by, "customer_id"], order, ["country", "invoice_ts", "invoice_no"])


def dim_customer(sales: DataFrame) -> DataFrame:
    """Each customer with the country of their first line."""
    return first_customer_lines(sales).select("customer_id", "country")


def first_product_lines(sales: DataFrame, *by: str) -> DataFrame:
    """What ``dim_product`` needs of each stock code's first line, per value of the columns ``by``."""
    order = [*nulls_last("invoice_ts"), F.col("invoice_no"), *nulls_last("description"), *nulls_last("unit_price")]
    return first_per_key(sales, [*by, "stock_code"], order,
                         ["description", "unit_price", "invoice_ts", "invoice_no"])


def dim_product(sales: DataFrame) -> DataFrame:
    """Each stock code with the description and price of its first line."""
    return first_product_lines(sales.where(F.col("stock_code").isNotNull())).select("stock_code", "description", "unit_price")


GOLD_MARTS = ("daily_metrics", "monthly_metrics", "country_metrics", "product_metrics", "return_metrics",
              "customer_rfm")


def gold_sales(sales: DataFrame) -> dict[str, DataFrame]:
    """The six marts, by name."""
    return {
        "daily_metrics": daily_metrics(sales),
        "monthly_metrics": monthly_metrics(sales),
        "country_metrics": country_metrics(sales),
        "product_metrics": product_metrics(sales),
        "return_metrics": return_metrics(sales),
        "customer_rfm": customer_rfm(customer_metrics(sales)),
    }
