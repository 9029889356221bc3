import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from layerline.operators.quality import EmptyInputError
from layerline.plans import passenger_pipeline as pp
from layerline.plans import sales_pipeline as sp
from layerline.plans.lake import Lake
from layerline.schemas import INVOICE_LINES
from layerline.sources.files import read_table
from layerline.sources.tables import jdbc_scan, jdbc_sink, validate_load, LoadValidationError

RUN = dt.datetime(2024, 2, 1)


def fresh_lake():
    return Lake(tempfile.mkdtemp(prefix="run-"))


def snapshot(spark, names):
    return {n: sorted((tuple(r) for r in spark.table(n).collect()), key=repr) for n in names}


def test_sales_pipeline_rerun_and_restart_give_the_same_tables(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "invoice_lines")
    lake = fresh_lake()
    first = {r.table_name: r.rows for r in sp.run_sales_pipeline(spark, raw, lake, "t", RUN).collect()}
    assert set(first) == set(sp.PUBLISHED_SALES_TABLES)
    before = snapshot(spark, sp.PUBLISHED_SALES_TABLES)
    again = {r.table_name: r.rows for r in sp.run_sales_pipeline(spark, raw, lake, "t", RUN, resume=False).collect()}
    assert again == first
    assert snapshot(spark, sp.PUBLISHED_SALES_TABLES) == before
    # A stop after silver: the restart redoes gold and publish only.
    sp.load_sales_bronze(spark, raw, lake, "t", RUN)
    sp.clean_sales_silver(spark, lake, RUN, "t")
    resumed = {r.table_name: r.rows for r in sp.run_sales_pipeline(spark, raw, lake, "t", RUN).collect()}
    assert resumed == first
    assert snapshot(spark, sp.PUBLISHED_SALES_TABLES) == before


def test_sales_stage_fails_on_empty_input_before_writing(spark):
    lake = fresh_lake()
    empty = spark.createDataFrame([], INVOICE_LINES)
    with pytest.raises(EmptyInputError):
        sp.load_sales_bronze(spark, empty, lake, "t", RUN)
    assert not os.path.exists(lake.table("bronze", "sales"))


def test_missing_input_fails(spark, data_root):
    with pytest.raises(Exception):
        read_table(spark, os.path.join(data_root, "no-such-folder"), "invoice_lines").count()


def test_passenger_pipeline_publishes_and_validates(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "passenger_manifest")
    lake = fresh_lake()
    summary = pp.run_passenger_pipeline(spark, raw, lake, "t", RUN).collect()
    assert sum(r.total for r in summary) == spark.table("passengers").count()
    counts = {r.table_name: r.rows for r in pp.publish_passengers(spark, lake).collect()}
    assert counts["outcome_summary"] == 3
    assert os.path.exists(lake.table("gold", "port_profile"))
    assert not spark.catalog.tableExists("port_profile")
    checked = pp.validate_passengers(spark, lake).collect()
    assert all(r.matches for r in checked)


def test_validate_load_fails_on_a_missing_table(spark):
    with pytest.raises(LoadValidationError):
        validate_load(spark, {"no_such_table_here": 3})


def test_jdbc_sink_round_trip_on_embedded_derby(spark):
    url = "jdbc:derby:memory:layerline_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    jdbc_sink(df, url, "people", props)
    jdbc_sink(df.where(F.col("id") == 1), url, "people", props)
    back = jdbc_scan(spark, url, "people", props)
    assert [tuple(r) for r in back.collect()] == [(1, "a")]
