"""Reports on the customer base, and on how far late lines still move a closed month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions.timestamps import year_month
from layerline.operators.aggregates import exact_sum_as_double
from layerline.operators.windows import running_total
from layerline.plans.sales import DEDUP_COLUMNS, clean_lines, parse_lines


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Per invoice month: revenue of the lines landed before the month ended, and of all its lines.

    A line that was sent several times landed with its first copy. Both revenues are net of
    returns. ``change_pct`` is null if the month had no revenue when it closed.
    """
    lines = parse_lines(raw, F.col("landed_at")).groupBy(*DEDUP_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    dated = clean_lines(lines, None, "landed_at").where("invoice_ts IS NOT NULL")
    close = F.add_months(F.trunc("invoice_ts", "month"), 1).cast("timestamp_ntz")
    months = dated.withColumn("late", F.col("landed_at") >= close).groupBy(year_month("invoice_ts").alias("year_month")).agg(
        exact_sum_as_double(F.when(~F.col("late"), F.col("amount"))).alias("revenue_at_close"),
        exact_sum_as_double("amount").alias("revenue"), F.count_if("late").alias("late_lines"))
    at_close = F.nullif(F.col("revenue_at_close"), F.lit(0.0))
    return months.withColumn("change_pct", 100 * (F.col("revenue") - at_close) / at_close)


def active_customers(sales: DataFrame, spans: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per day with sales: how many different customers bought on it or in the days before, for each span.

    Returns aside. A purchase day keeps its customer active until the span is over or the customer
    buys again, when the new purchase takes over. So each customer is counted once, and the
    count of a day is a running sum of customers who became active less those who ceased to be.
    """
    bought = sales.where("NOT is_return AND invoice_ts IS NOT NULL").select(
        "customer_id", F.to_date("invoice_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    ends = [F.struct(F.least(F.date_add("day", n), F.col("following")).alias("day"), F.lit(False).alias("sold"),
                     *[F.lit(-1 if n == m else 0).alias(f"active_{m}") for m in spans]) for n in spans]
    start = F.struct("day", F.lit(True).alias("sold"), *[F.lit(1).alias(f"active_{n}") for n in spans])
    changes = bought.withColumn("following", following).select(F.inline(F.array(start, *ends))).groupBy("day").agg(
        F.max("sold").alias("sold"), *[F.sum(f"active_{n}").alias(f"active_{n}") for n in spans])
    # One row per calendar day from here on.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("day", "sold", *[F.sum(f"active_{n}").over(upto).alias(f"active_{n}") for n in spans]).where(
        "sold").drop("sold")


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Customers ranked by revenue without returns, with the share of all revenue down to each.

    Class A are the customers down to the one who brings the share to 80 %, class B those down to
    95 %, class C the rest. Share and class are null if there is no revenue at all.
    """
    customers = sales.where("NOT is_return").groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,3)").alias("exact"))
    ranked = running_total(customers, "exact", [F.desc("exact"), F.asc("customer_id")], "running", "position")
    total = F.broadcast(customers.agg(F.sum("exact").alias("total")))
    earlier = F.col("running") - F.col("exact")
    abc = (F.when(F.col("total") == 0, None).when(earlier * 100 < F.col("total") * 80, "A")
           .when(earlier * 100 < F.col("total") * 95, "B").otherwise("C"))
    share = F.col("running").cast("double") / F.nullif(F.col("total").cast("double"), F.lit(0.0))
    return ranked.crossJoin(total).select("customer_id", F.col("exact").cast("double").alias("revenue"), "position",
                                          share.alias("running_share"), abc.alias("abc_class"))
