"""Restarts, changed inputs and written tables of the layer jobs, on small made-up lines."""

import datetime as dt
import os
import tempfile

import pytest

from layerline.functions.numeric import round_half_away
from layerline.jobs import pipelines
from layerline.operators.quality import EmptyInputError
from layerline.plans import passenger_pipeline as pp
from layerline.plans import sales, sales_reports
from layerline.plans import sales_pipeline as sp
from layerline.plans.csv_ingest import ingest_sales_csv, quarantined_lines
from layerline.plans.lake import Lake
from layerline.schemas import INVOICE_LINES, SALES_CSV_LINES
from layerline.sources.files import read_table
from layerline.streaming import daily_store, upsert

RUN = dt.datetime(2024, 2, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _lines(spark, *rows):
    """Made-up lines: (invoice, code, quantity, date text, price, customer, landed day)."""
    full = [(i, c, "MUG", q, d, p, u, "Belgium", "f.csv", dt.datetime(2023, 1, day)) for i, c, q, d, p, u, day in rows]
    from decimal import Decimal
    full = [(*r[:5], Decimal(r[5]), *r[6:]) for r in full]
    return spark.createDataFrame(full, INVOICE_LINES)


def test_money_rounds_half_away_by_its_digits(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (37349.715,), (0.004,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x")).collect()] == [1.01, -1.01, 2.68, 37349.72, 0.0, None]


def test_stopped_merge_loses_nothing(spark, monkeypatch):
    raw = _lines(spark, ("1", "A", 1, "1/1/2023 8:00", "2.5", 1, 1), ("2", "A", 2, "1/2/2023 8:00", "2.5", 2, 2),
                 ("3", "B", 3, "1/3/2023 8:00", "1.5", 1, 3), ("1", "A", 1, "1/1/2023 8:00", "2.5", 1, 3))
    expected = _rows(sales.daily_metrics(sales.silver_sales(raw)))
    for stop_at in ("seen", "members", "changes"):
        store = daily_store.DailyStore(tempfile.mkdtemp(prefix="run-"))
        write = daily_store._write

        def stopping(df, at, name):
            write(df, at, name)
            if name == stop_at:
                raise KeyboardInterrupt(name)

        monkeypatch.setattr(daily_store, "_write", stopping)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_daily_metrics(spark, raw, store)
        monkeypatch.setattr(daily_store, "_write", write)
        upsert.upsert_daily_metrics(spark, raw, store, batch_ids=[20230101])  # goes on with another batch size
        assert _rows(upsert.upsert_daily_metrics(spark, raw, store)) == expected


def test_upsert_takes_later_files_of_merged_dates_and_replaced_files(spark):
    folder, store = tempfile.mkdtemp(prefix="run-"), daily_store.DailyStore(tempfile.mkdtemp(prefix="run-"))
    one, two = ("1", "A", 1, "1/1/2023 8:00", "2.5", 1, 1), ("2", "A", 2, "1/1/2023 9:00", "2.5", 2, 1)

    def upserted(path):
        raw = spark.read.parquet(path)
        assert _rows(upsert.upsert_daily_metrics(spark, raw, store)) == _rows(sales.daily_metrics(sales.silver_sales(raw)))

    _lines(spark, one).write.parquet(f"{folder}/a")
    upserted(f"{folder}/a")
    _lines(spark, one, two).write.mode("append").parquet(f"{folder}/a")
    upserted(f"{folder}/a")
    upserted(f"{folder}/a")
    _lines(spark, two).write.mode("overwrite").parquet(f"{folder}/a")
    upserted(f"{folder}/a")


def test_refresh_follows_a_changed_input_and_resumes_a_stopped_run(spark, monkeypatch):
    folder, lake = tempfile.mkdtemp(prefix="run-"), Lake(tempfile.mkdtemp(prefix="run-"))
    path = os.path.join(folder, "lines")

    def refresh():
        return {r.table_name: r.rows for r in sp.run_sales_pipeline(spark, spark.read.parquet(path), lake, path, RUN).collect()}

    one = ("1", "A", 1, "1/1/2023 8:00", "2.5", 1, 1)
    _lines(spark, one).write.parquet(path)
    assert refresh()["sales"] == 1
    _lines(spark, ("2", "A", 1, "1/1/2023 9:00", "2.5", 1, 1), ("3", "A", 1, "1/1/2023 9:00", "2.5", 1, 1)).write.mode("append").parquet(path)
    with monkeypatch.context() as m:
        m.setattr(sp, "refresh_sales_gold", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh()
    with monkeypatch.context() as m:
        m.setattr(sp, "load_sales_bronze", lambda *a: 1 / 0)  # landed before the stop
        assert refresh()["sales"] == 3


def test_passenger_refresh_follows_a_changed_input(spark, data_root):
    manifest = read_table(spark, os.path.join(data_root, "sf0.001"), "passenger_manifest")
    path, lake = os.path.join(tempfile.mkdtemp(prefix="run-"), "manifest"), Lake(tempfile.mkdtemp(prefix="run-"))
    manifest.where("passenger_id % 2 = 0").write.parquet(path)
    refresh = lambda: sum(r.total for r in pp.run_passenger_pipeline(spark, spark.read.parquet(path), lake, path, RUN).collect())
    half = refresh()
    manifest.where("passenger_id % 2 = 1").write.mode("append").parquet(path)
    assert refresh() > half


def test_csv_lines_with_odd_fields(spark):
    long = "x" * 100_000
    lines = [",85123A,MUG,6,1/1/2023 8:00,2.55,17850.0,France", f'1,A,"{long}, ""y""",6,1/1/2023 8:00,2.55,17850,France',
             "1,A,MUG,6,1/1/2023 8:00,2.55,17850.0000001,France"]
    df = spark.createDataFrame([("f", i, x.encode()) for i, x in enumerate(lines)], SALES_CSV_LINES)
    lake = Lake(tempfile.mkdtemp(prefix="run-"))
    found = {r.line_no: r for r in ingest_sales_csv(spark, df, lake).collect()}
    assert set(found) == {0, 1} and found[0].invoice_no is None and found[0].customer_id == 17850
    assert found[1].description == f'{long}, "y"'
    assert [r.reason for r in quarantined_lines(spark, lake).collect()] == ["CustomerID is not a whole number"]
    with pytest.raises(EmptyInputError):
        ingest_sales_csv(spark, spark.createDataFrame([("g", 1, b"\r\n")], SALES_CSV_LINES), lake)
    assert spark.read.parquet(lake.table("bronze", "sales_csv")).count() == 2


def test_jobs_write_their_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job, layer, name in ((pipelines.run_passenger_silver_clean, "silver", "passengers"), (pipelines.run_port_profile, "gold", "port_profile"),
                             (pipelines.run_return_metrics, "gold", "return_metrics")):
        first = _rows(job(spark, folder))
        assert _rows(job(spark, folder)) == first == _rows(spark.read.parquet(pipelines.lake(spark).table(layer, name)))
    empty = os.path.join(tempfile.mkdtemp(prefix="run-"))
    _lines(spark, ("1", "A", 1, "1/1/2023 8:00", "2.5", 1, 1)).write.parquet(os.path.join(empty, "invoice_lines.parquet"))
    assert pipelines.run_return_metrics(spark, empty).count() == 0
    assert "returned_amount" in spark.read.parquet(pipelines.lake(spark).table("gold", "return_metrics")).columns


def test_new_reports_by_hand(spark):
    silver = sales.silver_sales(_lines(
        spark, ("1", "A", 5, "1/1/2023 8:00", "2", 1, 1), ("2", "A", 1, "1/1/2023 8:00", "3", 1, 1), ("3", "A", 2, "4/1/2023 8:00", "2", 1, 1),
        ("4", "B", 1200, "1/5/2023 8:00", "0", 2, 1), ("5", "B", 1, "4/5/2023 8:01", "1", 2, 1), ("6", "B", -1, "4/6/2023 8:01", "1", 2, 1)))
    rate = {r.year_month: (r.customers, r.repeat_customers) for r in sales_reports.repeat_purchase_rate(silver).collect()}
    assert rate == {"2023-01": (2, 1), "2023-04": (2, 0)}  # exactly 90 days counts, a minute more does not
    assert _rows(sales_reports.basket_size_distribution(silver)) == [(1, 0, 4), (1, 1000, 1)]
    day = dt.date
    prices = {(r.stock_code, float(r.unit_price)): (r.first_day, r.last_day) for r in sales_reports.price_history(silver).collect()}
    assert prices[("A", 2.0)] == (day(2023, 1, 1), day(2023, 4, 1)) and prices[("B", 0.0)] == (day(2023, 1, 5),) * 2 and len(prices) == 4
