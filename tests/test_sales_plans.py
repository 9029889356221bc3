"""Sales layers on small hand-made invoice lines (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerline.plans import sales, sales_reports
from layerline.schemas import INVOICE_LINES

RUN = dt.datetime(2024, 2, 1)
LANDED = dt.datetime(2024, 1, 10, 12, 0)


def line(inv, code, desc, qty, date, price, cust, country, src="f1.csv", landed=LANDED):
    return (inv, code, desc, qty, date, None if price is None else Decimal(price), cust, country, src, landed)


def frame(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINES)


def silver(spark, rows):
    return sales.silver_sales(sales.bronze_sales(frame(spark, rows), "test", RUN), RUN)


def test_repeats_are_dropped_before_normalizing(spark):
    rows = [
        line("1", "A", "red mug", 1, "1/5/2021 7:05", "1.000", 5, "Spain"),
        line("1", "A", "red mug", 1, "01/05/2021 07:05", "1.000", 5, "Spain", src="f1-resent.csv"),
        line("1", "A", "RED MUG", 1, "1/5/2021 7:05", "1.000", 5, "Spain"),
    ]
    out = silver(spark, rows).collect()
    assert len(out) == 2
    assert {r.description for r in out} == {"RED MUG"}


def test_fill_filter_flag_and_amount(spark):
    rows = [
        line("1", "A", None, 2, "1/5/2021 7:05", "1.500", None, " Spain "),
        line("2", "A", "x", -1, "1/5/2021 7:05", "2.000", 7, "Spain"),
        line("3", "A", "x", None, "1/5/2021 7:05", "2.000", 7, "Spain"),
        line("4", "A", "x", 1, "1/5/2021 7:05", "0.000", 7, "Spain"),
        line("5", "A", "x", 1, "1/5/2021 7:05", "-1.000", 7, "Spain"),
        line("6", "A", "x", 1, "1/5/2021 7:05", None, 7, "Spain"),
        line("7", "A", "x", 1, "1/5/2021 7:05", "0.001", 7, "Spain"),
    ]
    out = {r.invoice_no: r for r in silver(spark, rows).collect()}
    assert sorted(out) == ["1", "2", "3", "4", "7"]
    assert (out["1"].customer_id, out["1"].description, out["1"].country) == (0, "NO DESCRIPTION", "Spain")
    assert (out["1"].amount, out["2"].amount, out["3"].amount) == (Decimal("3.000"), Decimal("-2.000"), None)
    assert (out["2"].is_return, out["3"].is_return, out["4"].is_return) == (True, False, False)
    assert out["1"].processed_at == RUN


def test_unparseable_date_stays_in_silver_but_not_in_daily(spark):
    rows = [line("1", "A", "x", 1, "2/30/2022 8:26", "1.000", 5, "Spain"),
            line("2", "A", "x", 1, "1/5/2021 7:05", "1.000", 5, "Spain")]
    s = silver(spark, rows)
    assert s.count() == 2
    assert sales.daily_metrics(s).count() == 1
    assert sales.country_metrics(s).first().orders == 2


def test_anonymous_customers_merge_into_zero(spark):
    rows = [line("1", "A", "x", 1, "1/5/2021 7:05", "1.000", None, "Spain"),
            line("2", "A", "x", 1, "1/6/2021 7:05", "1.000", None, "Spain")]
    r = sales.customer_metrics(silver(spark, rows)).first()
    assert (r.customer_id, r.frequency) == (0, 2)


def test_recency_counts_whole_elapsed_days(spark):
    rows = [line("1", "A", "x", 1, "1/5/2021 23:00", "1.000", 5, "Spain"),
            line("2", "A", "x", 1, "1/6/2021 1:00", "1.000", 6, "Spain")]
    got = {r.customer_id: r.recency_days for r in sales.customer_metrics(silver(spark, rows)).collect()}
    assert got == {5: 0, 6: 0}


def test_average_ticket_rounds_half_even(spark):
    rows = [line("1", "A", "x", 1, "1/5/2021 7:05", "0.125", 5, "Spain")]
    assert sales.daily_metrics(silver(spark, rows)).first().avg_ticket == 0.12


def test_no_returns_gives_empty_mart_with_columns_and_zero_rate(spark):
    rows = [line("1", "A", "x", 1, "1/5/2021 7:05", "1.000", 5, "Spain")]
    s = silver(spark, rows)
    mart = sales.return_metrics(s)
    assert mart.count() == 0
    assert mart.columns == ["stock_code", "description", "returned_quantity", "returned_amount", "returns"]
    assert sales_reports.returns_summary(s).first().return_rate_pct == 0.0


def test_dim_customer_takes_earliest_line_whatever_the_row_order(spark):
    rows = [line("9", "A", "x", 1, "3/5/2021 7:05", "1.000", 5, "France"),
            line("3", "A", "x", 1, "1/5/2021 7:05", "1.000", 5, "Spain"),
            line("4", "A", "x", 1, None, "1.000", 5, "Italy")]
    s = silver(spark, rows).repartition(3)
    assert sales.dim_customer(s).first().country == "Spain"


def test_growth_keeps_sign_and_skips_zero_base(spark):
    df = spark.createDataFrame([(f"2021-0{i + 1}", float(v)) for i, v in enumerate([100, 0, 50, -50, 25])],
                               "year_month string, revenue double")
    got = [r.growth_pct for r in sales_reports.monthly_growth(df).collect()]
    assert got == [None, -100.0, None, -200.0, -150.0]


def test_top_k_breaks_ties_on_the_smaller_key(spark):
    df = spark.createDataFrame([("B", 10.0, 1, 1), ("A", 10.0, 1, 1), ("C", 5.0, 1, 1)],
                               "country string, revenue double, orders long, customers long")
    got = [r.country for r in sales_reports.top_countries(df, k=2).collect()]
    assert got == ["A", "B"]


def test_segments(spark):
    df = spark.createDataFrame([(1, 4.0, 10.0), (2, 5.0, 20.0), (3, 7.0, 30.0), (4, 10.0, 40.0)],
                               "customer_id long, rfm_score double, monetary double")
    got = {r.segment: r.customers for r in sales_reports.rfm_segments(df).collect()}
    assert got == {"low value": 1, "medium": 1, "high value": 1, "VIP": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marts_reconcile_with_silver(spark, data_root, folder):
    from layerline.jobs.common import silver as silver_job

    s = silver_job(spark, f"{data_root}/{folder}")
    dated = s.where(F.col("invoice_ts").isNotNull() & F.col("country").isNotNull())
    daily = sales.daily_metrics(dated).agg(F.sum("orders"), F.sum("revenue")).first()
    monthly = sales.monthly_metrics(dated).agg(F.sum("orders"), F.sum("revenue")).first()
    total = dated.agg(F.sum(F.col("amount").cast("double"))).first()[0]
    assert daily[1] == pytest.approx(total) and monthly[1] == pytest.approx(total)
    assert monthly[0] <= daily[0]


def test_daily_metrics_ignore_partitioning_and_row_order(spark, data_root):
    from layerline.jobs.common import silver as silver_job

    s = silver_job(spark, f"{data_root}/odd")
    base = sorted((tuple(r) for r in sales.daily_metrics(s).collect()), key=repr)
    shuffled = s.repartition(7).orderBy(F.rand(11))
    again = sorted((tuple(r) for r in sales.daily_metrics(shuffled).collect()), key=repr)
    assert again == base
