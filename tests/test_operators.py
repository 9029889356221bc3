"""General operators on small made-up rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from layerline.operators import aggregates, cleaning, ordering, outcomes
from layerline.operators.windows import period_growth, running_total
from layerline.sources import tables


@pytest.fixture()
def people(spark):
    rows = [(1, "a", 1.0, "S", 1), (2, "b", 2.0, "C", 0), (3, "c", 3.0, "S", 1), (4, "d", 10.0, None, 0),
            (5, "e", None, None, 1)]
    return spark.createDataFrame(rows, "id long, name string, age double, port string, survived int")


def test_select_rename_drop_and_cast(people):
    renamed = cleaning.select_rename(people, {"id": "passenger_id", "age": "years"})
    assert renamed.columns == ["passenger_id", "years"]
    dropped = cleaning.drop_columns(people, ["name", "not_there"])
    assert "name" not in dropped.columns and len(dropped.columns) == 4
    cast = cleaning.cast_columns(people.withColumn("txt", F.lit("x1")), {"txt": "int", "survived": "boolean"})
    assert dict(cast.dtypes)["survived"] == "boolean" and cast.first().txt is None


def test_imputation_median_and_mode(people):
    out = cleaning.impute_mode(cleaning.impute_median(people, ["age", "absent"]), ["port"])
    got = {r.id: (r.age, r.port) for r in out.collect()}
    assert got[5] == (2.5, "S") and got[4] == (10.0, "S")


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([("S",), ("C",), ("S",), ("C",), (None,)], "port string")
    assert cleaning.mode_value(df, "port").first()[0] == "C"


def test_fill_and_drop_nulls(people):
    filled = cleaning.fill_constants(people, {"port": "U"})
    assert filled.where(F.col("port") == "U").count() == 2
    assert cleaning.drop_null_rows(people).count() == 3
    assert cleaning.drop_null_rows(people, ["age"]).count() == 4


def test_family_features(spark):
    df = spark.createDataFrame([(0, 0), (1, 2)], "sibsp int, parch int")
    got = [(r.family_size, r.is_alone) for r in cleaning.family_features(df).collect()]
    assert got == [(1, 1), (4, 0)]


def test_aggregates(people):
    g = aggregates.global_aggregate(people, {"n": F.count(F.lit(1)), "top": F.max("age")}).first()
    assert (g.n, g.top) == (5, 10.0)
    grouped = {r.port: r.n for r in aggregates.group_aggregate(people, ["port"], {"n": F.count(F.lit(1))}).collect()}
    assert grouped == {"S": 2, "C": 1}
    kept = aggregates.group_aggregate(people, ["port"], {"n": F.count(F.lit(1))}, drop_null_keys=False).count()
    assert kept == 3
    d = aggregates.distinct_counts(people.withColumn("k", F.lit(1)), ["k"], ["port"]).first()
    assert d.port_distinct == 2
    sums = aggregates.conditional_sums(people, "age", {"adults": F.col("age") >= 2, "all": F.lit(True)}).first()
    assert (sums.adults, sums.all) == (15.0, 16.0)
    stats = aggregates.with_global_stats(people, oldest=F.max("age")).select("id", "oldest").collect()
    assert {r.oldest for r in stats} == {10.0}


def test_ordering(people):
    assert [r.id for r in ordering.sort_rows(people, [F.col("age").desc_nulls_last()]).collect()] == [4, 3, 2, 1, 5]
    assert [r.id for r in ordering.top_k(people, F.col("survived"), 2, ["id"]).collect()] == [1, 3]
    assert [r.id for r in ordering.head_tail(people, ["id"], n=2, last=True).collect()] == [5, 4]


def test_outcomes(people):
    summary = {r.metric: r.value for r in outcomes.outcome_summary(people, "survived").collect()}
    assert summary == {"rate_pct": 60.0, "positives": 3.0, "negatives": 2.0}
    by_port = {r.port: (r.rate_pct, r.total) for r in outcomes.outcome_rate_by(people, "survived", ["port"]).collect()}
    assert by_port == {"S": (100.0, 2), "C": (0.0, 1)}


def test_catalog_create_replace_and_query(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    tables.create_table(spark, "operators_t", "id BIGINT, name STRING", location)
    tables.create_table(spark, "operators_t", "id BIGINT, name STRING", location)
    assert spark.table("operators_t").count() == 0
    tables.overwrite_table(spark.createDataFrame([("x", 1)], "name string, id long"), "operators_t")
    tables.overwrite_table(spark.createDataFrame([("y", 2), ("z", 3)], "name string, id long"), "operators_t")
    assert tables.sql_query(spark, "SELECT sum(id) AS s FROM operators_t").first().s == 5
    tables.replace_table(spark.createDataFrame([(7,)], "v int"), "operators_r", location + "_r")
    tables.replace_table(spark.createDataFrame([(8,), (9,)], "v int"), "operators_r", location + "_r")
    counts = {r.table_name: r.rows for r in tables.table_row_counts(spark, ["operators_t", "operators_r",
                                                                          "operators_missing"]).collect()}
    assert counts == {"operators_t": 2, "operators_r": 2, "operators_missing": None}


def test_growth_over_a_long_series_is_the_same_in_ranges(spark):
    series = spark.range(5000).selectExpr("id * 7 % 5003 AS at", "IF(id % 11 = 0, NULL, IF(id % 13 = 0, 0, id % 97)) AS value").repartition(6)
    whole = {r["at"]: r.growth_pct for r in period_growth(series, "value", ["at"]).collect()}
    ranged = period_growth(series, "value", ["at"], long_series=True)
    assert ranged.columns == ["at", "value", "growth_pct"]
    assert {r["at"]: r.growth_pct for r in ranged.collect()} == whole
    assert period_growth(series.limit(0), "value", ["at"], long_series=True).count() == 0


def test_running_total_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(3000).selectExpr("id", "CAST(id * 37 % 101 AS DECIMAL(18,3)) AS v").repartition(5)
        rows = running_total(df, "v", [F.desc("v"), F.asc("id")], "total", "position").orderBy("position").collect()
        assert running_total(df.limit(0), "v", [F.asc("id")], "total", "position").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    for n, (v, i) in enumerate(sorted((-(i * 37 % 101), i) for i in range(3000)), 1):
        total -= v
        assert (rows[n - 1].position, rows[n - 1].id, rows[n - 1].total) == (n, i, total)
