"""From export lines to published tables (all lines made up for the test)."""

import datetime as dt
import tempfile

import pytest

from layerline.operators.quality import EmptyInputError
from layerline.plans.lake import Lake
from layerline.plans.sales_pipeline import run_sales_pipeline_from_exports
from layerline.schemas import SALES_CSV_LINES

RUN = dt.datetime(2024, 2, 1)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
SOLD = "1,A,MUG,2,1/5/2021 7:05,1.5,10,Spain"


def test_refresh_from_export_lines(spark):
    lake = Lake(tempfile.mkdtemp(prefix="run-"))

    def refresh(*lines):
        rows = [("day.csv", i, f"{text}\r\n".encode("latin-1")) for i, text in enumerate([HEADER, *lines], 1)]
        counts = run_sales_pipeline_from_exports(
            spark, spark.createDataFrame(rows, SALES_CSV_LINES), lake, "test", RUN, "export_test")
        return {r.table_name: r.rows for r in counts.collect()}

    spark.sql("CREATE TABLE IF NOT EXISTS sales_elsewhere (n INT) USING parquet")
    others = {t.name for t in spark.catalog.listTables()}
    first = refresh(SOLD, "C2,A,MUG,-1,1/6/2021 9:00,,10,Spain", "3,B,JAR,many,1/6/2021 9:30,2,,France")
    assert len(first) == 10 and first["sales"] == 1 and first["quarantine"] == 1 and first["return_metrics"] == 0
    assert refresh(SOLD, "4,B,JAR,1,1/7/2021 9:30,2,,France")["sales"] == 2
    with pytest.raises(EmptyInputError):
        refresh("3,B,JAR,many,1/6/2021 9:30,2,,France")
    assert spark.table("export_test.sales").count() == 2
    assert refresh(SOLD)["dim_product"] == 1
    assert {t.name for t in spark.catalog.listTables()} == others
