"""Reports on how customers shop: products bought together, where returns come from, who buys again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions.timestamps import days_between, year_month
from layerline.operators.models import logistic_probability
from layerline.operators.windows import running_total
from layerline.plans.sales import ANONYMOUS_CUSTOMER, rfm_scores
from layerline.plans.sales_reports import segment_of
from layerline.session import materialize

RECENT_DAYS = (30, 90, 180, 365)


def products_bought_together(sales: DataFrame, min_per_mille: int = 1) -> DataFrame:
    """Pairs of stock codes that share at least ``min_per_mille`` of 1000 invoices, returns aside.

    support, confidences and lift are fractions of invoices. A pair can only be that frequent if
    both codes are, so rarer codes are dropped before invoices are paired up. At most
    1000 / ``min_per_mille`` times the mean basket size codes remain, which bounds the list of
    an invoice; its pairs are counted where they are made, before any shuffle.
    """
    baskets = materialize(sales.where(~F.col("is_return") & F.col("stock_code").isNotNull())
                          .select("invoice_no", "stock_code").distinct())
    total = baskets.agg(F.count_distinct("invoice_no").alias("total"))
    enough = F.col("invoices") * 1000 >= F.col("total") * min_per_mille
    codes = materialize(baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
                        .crossJoin(F.broadcast(total)).where(enough))
    lists = baskets.join(codes.select("stock_code"), "stock_code").groupBy("invoice_no").agg(
        F.sort_array(F.collect_list("stock_code")).alias("codes")).where(F.size("codes") > 1)
    pairs = (lists.select("codes", F.posexplode("codes").alias("i", "code_a"))
             .select("code_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices")))
    a = codes.select(F.col("stock_code").alias("code_a"), F.col("invoices").alias("with_a"), "total")
    b = codes.select(F.col("stock_code").alias("code_b"), F.col("invoices").alias("with_b"))
    support = F.col("invoices") / F.col("total")
    return pairs.join(a, "code_a").where(enough).join(b, "code_b").select(
        "code_a", "code_b", "invoices", support.alias("support"),
        (F.col("invoices") / F.col("with_a")).alias("confidence_ab"), (F.col("invoices") / F.col("with_b")).alias("confidence_ba"),
        (support / ((F.col("with_a") / F.col("total")) * (F.col("with_b") / F.col("total")))).alias("lift"))


def return_origins(sales: DataFrame) -> DataFrame:
    """Each return line with the customer's latest earlier purchase of the same product.

    Of purchases at the same time, the one with the last invoice number counts. Returns of the
    anonymous customer, and those without a product, a time or an earlier purchase, have none.

    Times are searched month by month, with the last purchase of earlier months carried over, so
    a customer with very many lines of one product is spread over tasks.
    """
    key = ["customer_id", "stock_code"]
    returned = F.col("is_return")
    times = (sales.where((F.col("customer_id") != ANONYMOUS_CUSTOMER) & F.col("stock_code").isNotNull()
                         & F.col("invoice_ts").isNotNull() & (returned | (F.col("quantity") > 0)))
             .groupBy(*key, "invoice_ts").agg(
                 F.max(F.when(~returned, F.col("invoice_no"))).alias("sold_on"), F.max(returned).alias("returned")))
    sale = F.when(F.col("sold_on").isNotNull(), F.struct(F.col("invoice_ts").alias("ts"), F.col("sold_on").alias("invoice_no")))
    times = materialize(times.select(*key, "invoice_ts", "returned", sale.alias("sale"), F.trunc("invoice_ts", "month").alias("month")))

    def earlier(*partition: str, by: str):
        return Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    carried = times.groupBy(*key, "month").agg(F.max("sale").alias("last")).select(
        *key, "month", F.max("last").over(earlier(*key, by="month")).alias("carried"))
    in_month = times.withColumn("latest", F.last("sale", ignorenulls=True).over(earlier(*key, "month", by="invoice_ts")))
    origins = in_month.where("returned").join(carried, [*key, "month"]).select(
        *key, F.col("invoice_ts").alias("return_ts"), F.coalesce("latest", "carried").alias("origin"))
    lines = sales.where(returned).select("invoice_no", "stock_code", "customer_id", "quantity", F.col("invoice_ts").alias("return_ts"))
    return lines.join(origins, [*key, "return_ts"], "left").select(
        "invoice_no", "stock_code", "customer_id", "quantity", "return_ts", F.col("origin.invoice_no").alias("sale_invoice_no"),
        F.col("origin.ts").alias("sale_ts"), days_between("origin.ts", "return_ts").alias("days_kept"))


def _habits(visits: DataFrame, days: int, periods: int) -> DataFrame:
    """Purchase habits of each customer up to the start of each of the last ``periods`` periods.

    Period 0 is the latest one. ``bought`` tells whether the customer bought in the period; it is
    the answer to learn from, and null for period 0.
    """
    ago = F.timestamp_diff("SECOND", F.col("at"), F.col("latest")) / F.lit(86400.0)
    seen = visits.select("customer_id", "amount", ago.alias("ago"), F.explode(F.array(*map(F.lit, range(periods)))).alias("period"))
    since = F.col("ago") - (F.col("period") + 1) * F.lit(float(days))  # days before the period starts; negative after
    seen = seen.withColumn("since", since).where((F.col("since") >= 0) | ((F.col("since") >= -days) & (F.col("period") > 0)))
    before = F.col("since") >= 0
    counts = [F.log1p(F.count_if(before & (F.col("since") < d)).cast("double")).alias(f"visits_{d}") for d in RECENT_DAYS]
    return seen.groupBy("customer_id", "period").agg(
        F.log1p(F.min(F.when(before, F.col("since")))).alias("last"), F.log1p(F.max(F.when(before, F.col("since")))).alias("first"),
        F.log1p(F.count_if(before).cast("double")).alias("visits"), *counts,
        F.log1p(F.greatest(F.lit(0.0), F.sum(F.when(before, F.col("amount"))).cast("double"))).alias("spent"),
        F.when(F.col("period") > 0, F.max((~before).cast("double"))).alias("bought"),
    ).where(F.col("last").isNotNull())


def next_purchase_scores(sales: DataFrame, days: int = 90, learn_periods: int = 2) -> DataFrame:
    """Probability that each customer buys in the latest ``days`` days, foretold from what came before.

    Learns from the ``learn_periods`` periods of that length before, each foretold from the time
    before it. Scores every customer with a purchase before the latest period; the anonymous
    customer counts as one. Returns are no purchases. If the periods before had customers of one
    kind only, or none, everyone gets the share of buyers seen there, or 0.5.
    """
    dated = sales.where(F.col("invoice_ts").isNotNull())
    latest = dated.agg(F.max("invoice_ts").alias("latest"))
    visits = dated.where(~F.col("is_return")).groupBy("customer_id", F.col("invoice_ts").alias("at")).agg(
        F.sum("amount").alias("amount")).crossJoin(F.broadcast(latest))
    habits = _habits(visits, days, learn_periods + 1)
    names = [c for c in habits.columns if c not in ("customer_id", "period", "bought")]
    rows = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(habits).select(
        "customer_id", "period", "bought", "features"))
    known, wanted = rows.where("period > 0"), rows.where("period = 0")
    share = known.agg(F.avg("bought").alias("share")).first().share
    if share is None or share in (0.0, 1.0):
        return wanted.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"))
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=100).fit(known)
    return wanted.select("customer_id", logistic_probability(model).alias("probability"))


def _first_missing(positions: Column, n: int) -> Column:
    """The first ``n`` positive numbers that are not among ``positions``."""
    return F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size(positions) + F.lit(n).cast("long")), positions), 1, n)


def product_recommendations(sales: DataFrame, days: int = 90, n: int = 10, prior_customers: int = 200) -> DataFrame:
    """The ``n`` products each customer is most likely to buy next, of those they have not bought yet.

    Products rank by the share of customers in the customer's own country who bought them. Small
    countries have few customers, so each counts as if ``prior_customers`` more had bought like
    customers everywhere. The home country is that of the first purchase. Only purchases up to
    ``days`` days before the latest one count, so that the days since then can prove the choice.
    Returns and the anonymous customer get no recommendations; products that only the latter
    bought come last. Equal shares are ordered by stock code.

    Products are ranked once for each country and once for all, and a customer takes the first
    places of both rankings that they have not bought. So no customer meets the whole catalogue;
    what is gathered for one is at most the products they bought.
    """
    sold = sales.where(~F.col("is_return") & F.col("invoice_ts").isNotNull() & F.col("stock_code").isNotNull())
    latest = sold.agg(F.max("invoice_ts").alias("latest"))
    first = F.struct("invoice_ts", "invoice_no", F.coalesce("country", F.lit("")).alias("market"))
    bought = materialize(sold.crossJoin(F.broadcast(latest))
                         .where(F.timestamp_diff("SECOND", F.col("invoice_ts"), F.col("latest")) >= days * 86400)
                         .groupBy("customer_id", "stock_code").agg(F.min(first).alias("first")))
    named = F.col("customer_id") != ANONYMOUS_CUSTOMER
    homes = bought.where(named).groupBy("customer_id").agg(F.min("first").getField("market").alias("market"))
    everywhere = running_total(bought.groupBy("stock_code").agg(F.count_if(named).alias("buyers")), "buyers",
                               [F.col("buyers").desc(), F.col("stock_code")], "buyers_so_far", "place").drop("buyers_so_far")
    known = bought.where(named).select("customer_id", "stock_code").join(homes, "customer_id")
    # The share times what is equal for all products of a country, so that whole numbers are compared.
    score = F.col("local_buyers") * F.col("customers") + prior_customers * F.col("buyers")
    in_market = Window.partitionBy("market").orderBy(F.col("score").desc(), "stock_code")
    local = materialize(known.groupBy("market", "stock_code").agg(F.count(F.lit(1)).alias("local_buyers"))
                        .join(everywhere, "stock_code").crossJoin(F.broadcast(homes.agg(F.count(F.lit(1)).alias("customers"))))
                        .select("market", "stock_code", "place", score.alias("score"))
                        .withColumn("local_place", F.row_number().over(in_market).cast("long")))
    taken = materialize(known.join(local, ["market", "stock_code"]).groupBy("customer_id", "market").agg(
        F.collect_list("place").alias("places"), F.collect_list("local_place").alias("local_places")))
    near = taken.select("customer_id", "market", F.explode(_first_missing(F.col("local_places"), n)).alias("local_place")).join(
        local, ["market", "local_place"]).select("customer_id", "stock_code", "score")
    far = taken.select("customer_id", "market", F.explode(_first_missing(F.col("places"), n)).alias("place")).join(
        everywhere, "place").join(local.select("market", "stock_code", "score"), ["market", "stock_code"], "left").select(
        "customer_id", "stock_code", F.coalesce("score", prior_customers * F.col("buyers")).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "stock_code")
    return near.union(far).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "customer_id", "rank", "stock_code")


def rfm_segment_migration(sales: DataFrame) -> DataFrame:
    """Customers per month by their RFM segment at its end and at the end of the month before.

    Every month scores all customers seen so far, from the lines up to its end. Months without
    lines are left out; a customer's first month comes from the segment ``new``.

    Each customer is reduced to one row per month before these are summed up, so no customer's
    lines are gathered. The months are few, and only they are broadcast.
    """
    dated = sales.where(F.col("invoice_ts").isNotNull()).withColumn("year_month", year_month("invoice_ts"))
    key = ["customer_id", "year_month"]
    orders = dated.groupBy("customer_id", "invoice_no").agg(F.min("year_month").alias("year_month")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("orders"))
    active = materialize(dated.groupBy(*key).agg(F.max("invoice_ts").alias("last"), F.sum("amount").alias("spent"))
                         .join(orders, key, "left"))
    months = active.groupBy("year_month").agg(F.max("last").alias("latest"))
    since = active.groupBy("customer_id").agg(F.min("year_month").alias("first_month"))
    all_months = since.join(F.broadcast(months), F.col("year_month") >= F.col("first_month")).join(active, key, "left")
    in_order = Window.partitionBy("customer_id").orderBy("year_month")
    customers = materialize(all_months.select(
        *key, days_between(F.max("last").over(in_order), "latest").alias("recency_days"),
        F.sum("orders").over(in_order).alias("frequency"),
        F.coalesce(F.sum("spent").over(in_order).cast("double"), F.lit(0.0)).alias("monetary")))
    segments = rfm_scores(customers, by="year_month").select(*key, segment_of().alias("to_segment"))
    moved = segments.withColumn("from_segment", F.coalesce(F.lag("to_segment").over(in_order), F.lit("new")))
    return moved.groupBy("year_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
