"""One CSV file with line breaks inside fields, written and read by many tasks (made-up rows)."""

import csv
import os
import random
import tempfile

import pytest
from layerline.sources.single_csv import csv_records, exchange_single_csv, read_single_csv, write_single_csv

PIECES = ["", " ", "a", "é", '"', '""', ",", "\n", "\r", "\r\n", "N/A", "word ", "\t"]


@pytest.fixture
def small_blocks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def texts(n):
    rng = random.Random(5)
    return [None if rng.random() < 0.1 else "".join(rng.choices(PIECES, k=rng.randrange(6))) for _ in range(n)]


def test_round_trip_and_agreement_with_a_plain_reader(spark, small_blocks):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "all.csv")
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(texts(900), reversed(texts(900))))]
    df = spark.createDataFrame(rows, "id int, a string, b string").repartition(7)
    for _ in range(2):  # the second run replaces the file
        loaded = exchange_single_csv(df, path, ["id"], os.path.join(folder, "loaded")).orderBy("row_no").collect()
    assert [tuple(r) for r in loaded] == [(i + 1, *r) for i, r in enumerate(rows)]
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == ["all.csv", "loaded"]
    with open(path, newline="", encoding="utf-8") as f:
        plain = list(csv.reader(f))
    assert plain == [["id", "a", "b"]] + [[str(i), a or "", b or ""] for i, a, b in rows]
    assert csv_records(spark, path).select("record_no").distinct().count() == 901
    assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 5


def test_a_file_of_another_writer(spark, small_blocks):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "theirs.csv")
    rows = [[str(i), f"line {i}\r\nnext, \"{i}\"" if i % 3 else "plain"] for i in range(200)]
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([["n", "t"], *rows])
    schema = spark.createDataFrame([], "n int, t string").schema
    assert [[str(r.n), r.t] for r in read_single_csv(spark, path, schema).orderBy("row_no").collect()] == rows


def test_empty_table_and_unreadable_record(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    empty = spark.createDataFrame([], "n int, t string")
    assert exchange_single_csv(empty, os.path.join(folder, "none.csv"), ["n"], os.path.join(folder, "none")).count() == 0
    path = os.path.join(folder, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("n,t\n1,a\n2,b,c\n")
    with pytest.raises(Exception, match="cannot read record 2"):
        read_single_csv(spark, path, empty.schema).collect()


def test_stray_quotes_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for i, bad in enumerate(['a"b"', '"a"b', '"a" ']):
        path = os.path.join(folder, f"{i}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(f"n,t\n1,a\n2,{bad}\n")
        with pytest.raises(Exception, match="cannot read record 2"):
            read_single_csv(spark, path, spark.createDataFrame([], "n int, t string").schema).collect()


def test_few_records_are_shuffled_when_a_file_is_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "notes.csv")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: set(disk.getAllFiles().mkString(" ").split())
    write_single_csv(spark.range(40000).selectExpr("id", "id || chr(10) || repeat('x', 50) AS t"), path, ["id"])
    before = names()
    assert csv_records(spark, path).count() == 40001
    moved = sum(os.path.getsize(f) for f in names() - before if f.endswith(".data") and os.path.exists(f))
    assert moved < os.path.getsize(path) / 100
