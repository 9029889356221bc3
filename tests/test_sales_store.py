"""The versioned sales store: after every batch its nine tables equal a full refresh of the lines landed so far."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerline.plans import sales
from layerline.schemas import INVOICE_LINES
from layerline.sources.files import read_table
from layerline.streaming import sales_store
from layerline.streaming.sales_store import SalesStore, month_report, quarters, version_changes, years
from tests.test_plans import plan_text

RUN = dt.datetime(2024, 2, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.drop("processed_at").collect()), key=repr)


def _full(raw):
    silver = sales.silver_sales(raw, RUN).cache()
    return {"sales": silver, **sales.gold_sales(silver), "dim_customer": sales.dim_customer(silver), "dim_product": sales.dim_product(silver)}


def _lines(spark, *rows):
    """Made-up lines: (invoice, code, quantity, date text, price, customer, landing time)."""
    full = [(i, c, c and "MUG", q, d, p and Decimal(p), u, "Belgium", "f.csv", at) for i, c, q, d, p, u, at in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


def _at(year, month, day=1):
    return dt.datetime(year, month, day, 9)


FIRST = [("1", "A", 1, "1/1/2023 8:00", "2.5", 1, _at(2023, 1)), ("1", "A", 2, "3/1/2023 8:00", "2.5", 1, _at(2023, 1)),
         ("C1", "A", -1, "1/9/2023 8:00", "2.5", 1, _at(2023, 1)), ("2", None, 1, "N/A", "1", None, _at(2023, 2)),
         ("3", "B", 1, "2/1/2023 8:00", "-1", 2, _at(2023, 2))]
SECOND = [FIRST[0][:-1] + (_at(2023, 5),), ("1", "A", 5, "4/1/2023 8:00", "2.5", 4, _at(2023, 5)),
          ("4", "B", 1, "1/2/2023 8:00", "9", 2, _at(2023, 6)), ("C1", "A", -3, "4/9/2023 8:00", None, 1, _at(2023, 6))]


def test_batches_of_the_invoice_lines_equal_full_refreshes(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "invoice_lines")
    store, batches = SalesStore(spark, tempfile.mkdtemp(prefix="run-")), quarters(raw)
    store.bring_up_to_date(raw, batches[:2], RUN)
    store.bring_up_to_date(raw, [*batches[:2], batches[3]], RUN)
    store.bring_up_to_date(raw, [*batches[:2], batches[3]], RUN)
    versions = store.versions()
    assert [v.batch for v in versions] == [b.name for b in (batches[0], batches[1], batches[3])]
    landed = [batches[0].of(raw), raw.where(F.col("landed_at") < F.lit(str(batches[1].end)).cast("timestamp_ntz"))]
    landed.append(landed[1].unionByName(batches[3].of(raw)))
    for version, lines in zip(versions, landed):  # the first is amid a backlog
        for name, expected in _full(lines).items():
            assert _rows(store.table(name, version).select(*expected.columns)) == _rows(expected), (version.batch, name)


def test_invoices_over_several_months_and_unchanged_months(spark):
    store, raw = SalesStore(spark, tempfile.mkdtemp(prefix="run-")), _lines(spark, *FIRST, *SECOND)
    store.bring_up_to_date(raw, quarters(raw), RUN)
    first, last = store.versions()
    for name, expected in _full(raw).items():
        assert _rows(store.table(name, last).select(*expected.columns)) == _rows(expected), name
    parts = [{m.year_month: m.part for m in v.months} for v in (first, last)]
    assert {m for m in parts[0] if parts[0][m] == parts[1][m]} == {None, "2023-03"}
    assert _rows(month_report(store)) == sorted(
        [("2023-01", 3, 2, "2023-Q2"), ("2023-03", 1, 1, "2023-Q1"), ("2023-04", 1, 1, "2023-Q2"), (None, 1, 1, "2023-Q1")], key=repr)


def test_versions_and_what_they_change(spark):
    later = [("1", "A", 1, "1/1/2023 8:00", "2.5", 1, _at(2025, 1)), ("9", "A", 1, "1/1/2025 8:00", "2.5", 1, _at(2025, 1))]
    store, raw = SalesStore(spark, tempfile.mkdtemp(prefix="run-")), _lines(spark, *FIRST, *later)
    store.bring_up_to_date(raw, years(raw), RUN, all_marts=True)
    got = {(r.version, r.table_name): (r.rows, r.added, r.removed) for r in version_changes(store).collect()}
    assert len(got) == 27 and all(v[0] == v[1] and not v[2] for k, v in got.items() if k[0] == 1)
    assert got[1, "sales"] == (4, 4, 0) and got[2, "sales"] == (4, 0, 0) and got[3, "sales"] == (5, 1, 0)
    assert got[3, "country_metrics"] == (1, 1, 1) and got[3, "dim_customer"] == (2, 0, 0)


def test_a_stop_leaves_the_last_version_and_the_next_run_goes_on(spark, monkeypatch):
    store, raw = SalesStore(spark, tempfile.mkdtemp(prefix="run-")), _lines(spark, *FIRST, *SECOND)
    write = sales_store.write_checked

    def stopping(df, path, *more):
        if "dim_product" in path:
            raise KeyboardInterrupt(path)
        return write(df, path, *more)

    store.bring_up_to_date(raw, quarters(raw)[:1], RUN)
    before = {name: _rows(store.table(name, store.versions()[-1])) for name in sales_store.PUBLISHED_SALES_TABLES}
    with monkeypatch.context() as m:
        m.setattr(sales_store, "write_checked", stopping)
        with pytest.raises(KeyboardInterrupt):
            store.bring_up_to_date(raw, quarters(raw), RUN)
    assert {name: _rows(store.table(name, store.versions()[-1])) for name in before} == before
    store.bring_up_to_date(raw, quarters(raw), RUN)
    assert [v.batch for v in store.versions()] == ["2023-Q1", "2023-Q2"]
    assert _rows(store.table("product_metrics", store.versions()[-1])) == _rows(_full(raw)["product_metrics"])


def test_later_files_and_replaced_files(spark):
    folder, store = tempfile.mkdtemp(prefix="run-"), SalesStore(spark, tempfile.mkdtemp(prefix="run-"))

    def refresh(path):
        raw = spark.read.parquet(path)
        store.bring_up_to_date(raw, quarters(raw), RUN)
        return {name: _rows(store.table(name, store.versions()[-1])) == _rows(t) for name, t in _full(raw).items() if name != "sales"}

    _lines(spark, *FIRST).write.parquet(f"{folder}/a")
    assert all(refresh(f"{folder}/a").values())
    _lines(spark, ("7", "Z", 1, "3/3/2023 8:00", "4", 5, _at(2023, 1, 5))).write.mode("append").parquet(f"{folder}/a")
    assert all(refresh(f"{folder}/a").values())
    assert len(store.versions()) == 2
    _lines(spark, *SECOND).write.parquet(f"{folder}/b")
    assert all(refresh(f"{folder}/b").values())


def test_stored_keys_are_not_broadcast(spark):
    store = SalesStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.merge(_lines(spark, *FIRST), "first", RUN, write_marts=False)
    new = store._new_lines(_lines(spark, *SECOND), store.versions()[-1], RUN)
    assert "Broadcast" not in plan_text(new)
    assert new.count() == 2
