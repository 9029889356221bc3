import pytest

from layerline.operators import quality


def test_quality_score_worked_example(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k int, v string")
    r = quality.quality_score(df).first()
    assert r.completeness_pct == pytest.approx(87.5)
    assert r.uniqueness_pct == pytest.approx(75.0)
    assert r.duplicates == 1
    assert r.score == pytest.approx(81.25)
    assert r.grade == "good"


def test_quality_on_empty_table_is_null(spark):
    df = spark.createDataFrame([], "k int, v string")
    r = quality.quality_score(df).first()
    assert (r.rows, r.completeness_pct, r.uniqueness_pct, r.score, r.grade) == (0, None, None, None, None)
    assert quality.overall_completeness(df).first().completeness_pct is None
    with pytest.raises(quality.EmptyInputError):
        quality.require_rows(df, "empty")


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = quality.describe_numeric(df).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r.std == pytest.approx(4.082482904638630)


def test_null_counts_and_missing_values(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, "x")], "a int, b string, c string")
    counts = {r.column_name: r.nulls for r in quality.null_counts(df).collect()}
    assert counts == {"a": 1, "b": 2, "c": 0}
    missing = {r.column_name: (r.missing, r.missing_pct) for r in quality.missing_values(df).collect()}
    assert missing == {"a": (1, 50.0), "b": (2, 100.0)}


def test_column_completeness_target(spark):
    df = spark.createDataFrame([(1, None)] + [(i, "x") for i in range(19)], "a int, b string")
    got = {r.column_name: (r.filled_pct, r.meets_target) for r in quality.column_completeness(df).collect()}
    assert got == {"a": (100.0, True), "b": (95.0, True)}


def test_table_profile(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a bigint, b string, c double")
    got = [(r.column_name, r.position, r.data_type, r.rows, r.columns) for r in
           quality.table_profile(df).orderBy("position").collect()]
    assert got == [("a", 1, "bigint", 1, 3), ("b", 2, "string", 1, 3), ("c", 3, "double", 1, 3)]
