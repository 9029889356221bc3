"""CSV readers and writers on small files written by the test (made-up rows)."""

import os
import tempfile

from layerline.jobs.pipelines import run_passenger_pipeline_from_csv, run_sales_pipeline_from_csv
from layerline.sources.files import csv_scan, csv_sink, read_passenger_csv, read_sales_csv

SALES_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"


def write(path, text, encoding):
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_latin1_quoted_field_with_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "a.csv")
    write(path, SALES_HEADER + '536365,85123A,"7"" FRAME, café",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\r\n'
          + '536366,22633,HAND WARMER ,-6,12/1/2010 8:28,1.85,,France\r\n', "latin-1")
    df = read_sales_csv(spark, path)
    rows = sorted(df.collect(), key=lambda r: r.invoice_no)
    assert rows[0].description == '7" FRAME, café'
    assert rows[0].customer_id == 17850 and str(rows[0].unit_price) == "2.550"
    assert rows[1].customer_id is None and rows[1].quantity == -6 and rows[1].description == "HAND WARMER "
    assert rows[0].source_file.endswith("a.csv") and rows[0].landed_at is not None


def test_csv_sink_keeps_padding(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    csv_sink(spark.createDataFrame([(" padded ", 1)], "t string, n int"), out)
    back = csv_scan(spark, out, schema=None).collect()
    assert back[0].t == " padded "


def test_full_refreshes_from_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    sales = os.path.join(folder, "sales.csv")
    write(sales, SALES_HEADER + "1,A,MUG,2,1/5/2021 7:05,1.5,10,Spain\r\n" + "C2,A,MUG,-1,1/6/2021 9:00,1.5,10,Spain\r\n"
          + "3,B,JAR,1,1/6/2021 9:30,2,,France\r\n", "latin-1")
    counts = {r.table_name: r.rows for r in run_sales_pipeline_from_csv(spark, sales, os.path.join(folder, "lake"))
              .collect()}
    assert counts["sales"] == 3 and counts["daily_metrics"] == 2 and counts["return_metrics"] == 1
    people = os.path.join(folder, "people.csv")
    write(people, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
          '1,0,3,"Braund, Mr. Owen",male,22,1,0,A/5 21171,7.25,,S\n'
          '2,1,1,"Cumings, Mrs. John",female,38,1,0,PC 17599,71.2833,C85,C\n'
          '3,1,3,"Heikkinen, Miss. Laina",female,,0,0,STON/O2. 3101282,7.925,,\n', "utf-8")
    assert read_passenger_csv(spark, people).count() == 3
    summary = run_passenger_pipeline_from_csv(spark, people, os.path.join(folder, "lake"))
    assert sum(r.total for r in summary.collect()) == 3
