"""Sales reports over the silver fact and the gold marts.

Money and percentages in the headline reports are rounded half away from zero to
two places; rankings sort on the rounded value and break ties on the grain's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions.labels import threshold_label, weekday_number, weekday_of
from layerline.functions.numeric import round_half_away
from layerline.functions.timestamps import calendar_day, parse_timestamp, year_month
from layerline.operators.aggregates import exact_sum_as_double
from layerline.operators.ordering import head_tail, top_k
from layerline.operators.windows import period_growth
from layerline.schemas import BUSINESS_COLUMNS

# RFM segments by total score, highest bar first.
SEGMENT_LADDER = ((10, "VIP"), (7, "high value"), (5, "medium"))
SEGMENT_DEFAULT = "low value"


def sales_overview(sales: DataFrame) -> DataFrame:
    """Without returns: distinct customers, invoices, revenue and mean line amount."""
    kept = sales.where(~F.col("is_return"))
    one = kept.agg(
        F.count(F.lit(1)).alias("__lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("amount").cast("double").alias("revenue"),
        F.avg("amount").cast("double").alias("avg_line_amount"),
    )
    has = F.col("__lines") > 0
    return one.select(
        F.when(has, F.col("customers")).alias("customers"),
        F.when(has, F.col("orders")).alias("orders"),
        round_half_away("revenue").alias("revenue"),
        round_half_away("avg_line_amount").alias("avg_line_amount"),
    )


def top_products(product_metrics: DataFrame, k: int = 10) -> DataFrame:
    rounded = product_metrics.select("stock_code", "description", round_half_away("revenue").alias("revenue"),
                                     "quantity")
    return top_k(rounded, F.col("revenue"), k, ["stock_code", "description"])


def top_countries(country_metrics: DataFrame, k: int = 10) -> DataFrame:
    rounded = country_metrics.select("country", round_half_away("revenue").alias("revenue"), "orders", "customers")
    return top_k(rounded, F.col("revenue"), k, ["country"])


def monthly_sales(monthly_metrics: DataFrame) -> DataFrame:
    return monthly_metrics.select(
        "year_month", round_half_away("revenue").alias("revenue"), "orders", "customers"
    ).orderBy("year_month")


def top_customers(customer_metrics: DataFrame, k: int = 10) -> DataFrame:
    rounded = customer_metrics.select("customer_id", round_half_away("monetary").alias("monetary"), "frequency",
                                  "recency_days")
    return top_k(rounded, F.col("monetary"), k, ["customer_id"])


def segment_of(score_col: str = "rfm_score"):
    return threshold_label(score_col, SEGMENT_LADDER, SEGMENT_DEFAULT)


def rfm_segments(customer_rfm: DataFrame) -> DataFrame:
    """Customers, total and mean spend per RFM segment, total spend descending."""
    seg = customer_rfm.withColumn("segment", segment_of())
    # Spend values carry three decimals, so they are summed exactly: a double sum's
    # order-dependent noise could otherwise flip a rounding at half a cent.
    spend = F.col("monetary").cast("decimal(38,3)")
    out = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(spend).cast("double").alias("revenue"),
        F.avg(spend).cast("double").alias("avg_monetary"),
    )
    return out.select(
        "segment", "customers", round_half_away("revenue").alias("revenue"),
        round_half_away("avg_monetary").alias("avg_monetary"),
    ).orderBy(F.col("revenue").desc(), "segment")


def returns_summary(sales: DataFrame) -> DataFrame:
    """Gross sales, absolute returned value and returns as a percent of gross."""
    one = sales.agg(
        F.sum(F.when(~F.col("is_return"), F.col("amount"))).cast("double").alias("gross"),
        F.abs(F.coalesce(F.sum(F.when(F.col("is_return"), F.col("amount"))).cast("double"), F.lit(0.0))).alias(
            "returned"),
    )
    rate = F.when(F.col("gross") == 0, F.lit(None)).otherwise(
        F.try_divide(F.lit(100.0) * F.col("returned"), F.col("gross")))
    return one.select(
        round_half_away("gross").alias("gross_sales"),
        round_half_away("returned").alias("returned_value"),
        round_half_away(rate).alias("return_rate_pct"),
    )


def top_returned_products(return_metrics: DataFrame, k: int = 10) -> DataFrame:
    rounded = return_metrics.select(
        "stock_code", "description",
        round_half_away(F.abs(F.col("returned_amount"))).alias("returned_amount"),
        F.abs(F.col("returned_quantity")).cast("bigint").alias("returned_quantity"),
    )
    return top_k(rounded, F.col("returned_amount"), k, ["stock_code", "description"])


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per weekday without returns, Sunday (0) first."""
    kept = sales.where(~F.col("is_return") & F.col("invoice_ts").isNotNull())
    out = kept.groupBy(weekday_number("invoice_ts").alias("weekday_no")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("amount").cast("double").alias("revenue"),
    )
    return out.select("weekday_no", weekday_of("weekday_no").alias("weekday"), "orders", round_half_away("revenue").alias("revenue")).orderBy(
        "weekday_no")


def monthly_growth(monthly_metrics: DataFrame) -> DataFrame:
    """Revenue and month-over-month growth, both rounded; growth uses unrounded revenue.

    The window has no partition, which is fine: its input is one row per month.
    """
    grown = period_growth(monthly_metrics.select("year_month", "revenue"), "revenue", ["year_month"])
    return grown.select(
        "year_month", round_half_away("revenue").alias("revenue"), round_half_away("growth_pct").alias("growth_pct")
    ).orderBy("year_month")


def latest_daily_metrics(daily_metrics: DataFrame, n: int = 5) -> DataFrame:
    return head_tail(daily_metrics, ["day"], n=n, last=True)


def country_monthly_metrics(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("country").isNotNull() & F.col("invoice_ts").isNotNull())
    return dated.groupBy("country", year_month("invoice_ts").alias("year_month")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        exact_sum_as_double("amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def country_monthly_growth(country_monthly: DataFrame) -> DataFrame:
    """Growth within each country; the window is partitioned by country."""
    grown = period_growth(country_monthly.select("country", "year_month", "revenue"), "revenue", ["year_month"],
                          partition=["country"])
    return grown.select("country", "year_month", "revenue", "growth_pct")


def product_return_rate(sales: DataFrame) -> DataFrame:
    out = sales.where(F.col("stock_code").isNotNull()).groupBy("stock_code", "description").agg(
        F.coalesce(F.sum(F.when(~F.col("is_return"), F.col("quantity"))), F.lit(0)).cast("bigint").alias(
            "sold_quantity"),
        F.abs(F.coalesce(F.sum(F.when(F.col("is_return"), F.col("quantity"))), F.lit(0))).cast("bigint").alias(
            "returned_quantity"),
    )
    rate = F.when(F.col("sold_quantity") > 0, F.col("returned_quantity") / F.col("sold_quantity"))
    return out.withColumn("return_rate", rate.cast("double"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers active N calendar months after their first month, per first-month cohort.

    Lines are reduced to distinct (customer, month) pairs first, so the join on
    customer meets at most one row per customer and month on each side.
    """
    dated = sales.where(F.col("invoice_ts").isNotNull())
    active = dated.select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "customer_id")
    months = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = joined.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "customers", "cohort_size")


def invoice_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        exact_sum_as_double("amount").alias("amount"),
        F.bool_or("is_return").alias("is_return"),
    )


def customer_monthly_spend(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("invoice_ts").isNotNull())
    return dated.groupBy("customer_id", year_month("invoice_ts").alias("year_month")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        exact_sum_as_double("amount").alias("spend"),
    )


def product_code_conflicts(sales: DataFrame) -> DataFrame:
    out = sales.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count_distinct("description").alias("descriptions"),
        F.count_distinct("unit_price").alias("prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return out.where((F.col("descriptions") >= 2) | (F.col("prices") >= 2))


def customer_multi_country(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per = sales.groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"),
        F.count(F.lit(1)).alias("lines"),
    ).where(F.col("countries") >= 2)
    return per.join(dim_customer.select("customer_id", F.col("country").alias("first_country")), "customer_id",
                    "left").select("customer_id", "countries", "first_country", "lines")


def rfm_segments_by_country(customer_rfm: DataFrame, dim_customer: DataFrame) -> DataFrame:
    seg = customer_rfm.select("customer_id", "monetary", segment_of().alias("segment"))
    joined = seg.join(dim_customer.select("customer_id", "country"), "customer_id", "left")
    return joined.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(38,3)")).cast("double").alias("revenue"))


def late_arrival_report(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per landing date: lines, unparsed invoice times, lines over ``late_hours`` late, longest delay."""
    ts = parse_timestamp("invoice_date")
    delay_hours = F.timestamp_diff("MICROSECOND", ts, F.col("landed_at")) / F.lit(3_600_000_000.0)
    staged = raw.select(calendar_day("landed_at").alias("landing_date"), ts.alias("invoice_ts"),
                        delay_hours.alias("delay_hours"))
    return staged.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("invoice_ts").isNull()).alias("unparsed"),
        F.count_if(F.col("delay_hours") > F.lit(late_hours)).alias("late_lines"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def resent_line_report(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, and lines repeating a business row that landed earlier.

    Within a group of equal business rows the first by (landed_at, source_file) is
    new and every other row a repeat, so a file's repeats are its lines minus the
    groups whose first row it holds. The first row per group is a partial
    aggregate; no group is ever gathered in one task.
    """
    lines = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    firsts = raw.groupBy(*BUSINESS_COLUMNS).agg(
        F.min(F.struct("landed_at", "source_file")).alias("first")
    ).groupBy(F.col("first.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("firsts"))
    return lines.join(firsts, "source_file", "left").select(
        "source_file", "lines", (F.col("lines") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated_lines"))



# Smallest value of each bucket; the last is open-ended.
LINE_BUCKETS = (1, 2, 6, 11, 21, 51, 101)
UNIT_BUCKETS = (0, 10, 50, 100, 500, 1000, 5000, 10000)


def repeat_purchase_rate(sales: DataFrame, days: int = 90) -> DataFrame:
    """Per month, customers with a purchase and those who bought again within ``days``.

    A purchase is an invoice of a customer, at the time of its first line, returns aside. It
    counts from the customer's first purchase of the month; one at the very same time is none.
    The anonymous customer 0 counts as one customer. The next purchase is the second one of the
    month or the first one of the next month with any, so no customer's purchases are paired up.
    """
    kept = sales.where(~F.col("is_return") & F.col("invoice_ts").isNotNull())
    times = kept.groupBy("customer_id", "invoice_no").agg(F.min("invoice_ts").alias("at")).select(
        "customer_id", F.trunc("at", "month").alias("month"), "at")
    key = ["customer_id", "month"]
    firsts = times.groupBy(*key).agg(F.min("at").alias("first"))
    seconds = times.join(firsts, key).where(F.col("at") > F.col("first")).groupBy(*key).agg(F.min("at").alias("second"))
    next_month = F.lead("first").over(Window.partitionBy("customer_id").orderBy("month"))
    following = firsts.withColumn("next_month", next_month).join(seconds, key, "left")
    again = F.coalesce("second", "next_month") <= F.col("first") + F.expr(f"INTERVAL {days * 24} HOURS")
    out = following.groupBy(F.date_format("month", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(again).alias("repeat_customers"))
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Invoices per bucket of line count and of summed units, returns aside."""
    def bucket(c, bounds):
        return F.array_max(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b <= F.col(c)))

    baskets = sales.where(~F.col("is_return")).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    return baskets.groupBy(bucket("lines", LINE_BUCKETS).alias("lines_from"), bucket("units", UNIT_BUCKETS).alias("units_from")).agg(
        F.count(F.lit(1)).alias("invoices"))


def price_history(sales: DataFrame) -> DataFrame:
    """First and last day on which each stock code was sold at each unit price, returns aside."""
    sold = sales.where(~F.col("is_return") & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
    return sold.groupBy("stock_code", "unit_price").agg(
        F.to_date(F.min("invoice_ts")).alias("first_day"), F.to_date(F.max("invoice_ts")).alias("last_day"))
