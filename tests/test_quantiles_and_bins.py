import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from layerline.operators.binning import adaptive_score, equal_width_bins, fixed_bins, quantile_bins
from layerline.operators.quantiles import exact_quantiles
from layerline.plans.passengers import AGE_EDGES, AGE_LABELS, FARE_EDGES, FARE_LABELS

FRACTIONS = [0.0, 0.1, 0.25, 1 / 3, 0.5, 0.75, 0.9, 1.0]


def _frame(spark, values):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "id long, x double")


@pytest.mark.parametrize("values", [[1, 2, 3, 10], [5], [7, 7, 7], [3, None, 1, 2], list(range(1000))])
def test_exact_quantiles_match_linear_interpolation(spark, values):
    got = exact_quantiles(_frame(spark, values), "x", FRACTIONS).first().quantiles
    present = [v for v in values if v is not None]
    assert got == pytest.approx([float(np.quantile(present, f)) for f in FRACTIONS])


def test_exact_quantiles_on_empty_input_are_null(spark):
    got = exact_quantiles(_frame(spark, [None]), "x", [0.5]).first()
    assert got.n == 0 and got.quantiles == [None]


def test_exact_quantiles_sketch_path_is_exact(spark):
    # Low accuracy forces the bracketing path on a few thousand values, ties included.
    rng = np.random.default_rng(3)
    values = list(np.round(rng.gamma(2.0, 10.0, 5000), 1))
    got = exact_quantiles(_frame(spark, values), "x", FRACTIONS, accuracy=50).first().quantiles
    assert got == pytest.approx([float(np.quantile(values, f)) for f in FRACTIONS])


def test_exact_quantiles_agree_whatever_the_sketch_draws(spark):
    df = spark.range(0, 100_000, 1, 8).select((F.xxhash64("id") / 1e12).alias("x"))
    expected = [float(q) for q in np.quantile([r.x for r in df.collect()], FRACTIONS)]
    for _ in range(3):
        assert exact_quantiles(df, "x", FRACTIONS, accuracy=1000).first().quantiles == pytest.approx(expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_exact_quantiles_property(spark, values):
    got = exact_quantiles(_frame(spark, values), "x", FRACTIONS, accuracy=10).first().quantiles
    assert got == pytest.approx([float(np.quantile(values, f)) for f in FRACTIONS])


@pytest.mark.parametrize("values,scores", [
    ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
    ([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], [1, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
    ([1, 1, 1, 1, 1, 1, 1, 1, 1, 5], [1] * 10),
    ([1, 1, 1, 1, 1, 1, 2, 3, 4, 11], [1, 1, 1, 1, 1, 1, 1, 1, 2, 5]),
    ([7, 7, 7], [None, None, None]),
])
def test_adaptive_score_branches(spark, values, scores):
    out = adaptive_score(_frame(spark, values), "x").orderBy("id").collect()
    assert [r.score for r in out] == scores
    rec = adaptive_score(_frame(spark, values), "x", labels=(5, 4, 3, 2, 1)).orderBy("id").collect()
    assert [r.score for r in rec] == [None if s is None else 6 - s for s in scores]


def test_adaptive_score_null_input_gets_null(spark):
    out = adaptive_score(_frame(spark, [1, 2, None, 3, 4, 5, 6]), "x").orderBy("id").collect()
    assert out[2].score is None


def test_fixed_bins_right_closed(spark):
    ages = spark.createDataFrame([(0.0,), (18.0,), (18.5,), (100.0,), (101.0,), (None,)], "x double")
    got = [r.b for r in ages.select(fixed_bins("x", AGE_EDGES, AGE_LABELS).alias("b")).collect()]
    assert got == [None, "child", "young", "senior", None, None]
    fares = spark.createDataFrame([(0.0,), (10.0,), (30.0,), (1000.0,), (1001.0,)], "x double")
    got = [r.b for r in fares.select(fixed_bins("x", FARE_EDGES, FARE_LABELS).alias("b")).collect()]
    assert got == [None, "low", "medium", "premium", None]


def test_quantile_bins_share_bins_for_equal_values(spark):
    values = [0, 0, 0, 0, 1, 2, 3, 4, 5, 5, None]
    out = quantile_bins(_frame(spark, values), "x", [0, 0.25, 0.5, 0.75, 1]).orderBy("id").collect()
    present = [v for v in values if v is not None]
    edges = sorted(set(np.quantile(present, [0, 0.25, 0.5, 0.75, 1])))
    interior = edges[1:-1]
    want = [None if v is None else 1 + sum(e < v for e in interior) for v in values]
    assert [r.bin for r in out] == want


def test_equal_width_bins(spark):
    out = equal_width_bins(_frame(spark, [0, 1, 2, 5, 10, None]), "x", 5).orderBy("id").collect()
    assert [r.bin for r in out] == [1, 1, 1, 3, 5, None]
    same = equal_width_bins(_frame(spark, [4, 4]), "x", 5).collect()
    assert [r.bin for r in same] == [1, 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=2, max_size=80))
def test_quantile_bins_agree_with_pandas_qcut(spark, values):
    import pandas as pd

    out = quantile_bins(_frame(spark, values), "x", [0, 0.25, 0.5, 0.75, 1]).orderBy("id").collect()
    codes = pd.qcut(pd.Series(values, dtype="float64"), 4, labels=False, duplicates="drop")
    want = [None if pd.isna(c) else int(c) + 1 for c in codes]
    if len(set(values)) == 1:
        want = [1] * len(values)
    assert [r.bin for r in out] == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50).map(lambda v: v * 5), min_size=2, max_size=80))
def test_equal_width_bins_agree_with_pandas_cut(spark, values):
    import pandas as pd

    out = equal_width_bins(_frame(spark, values), "x", 5).orderBy("id").collect()
    if len(set(values)) == 1:
        assert [r.bin for r in out] == [1] * len(values)
        return
    codes = pd.cut(pd.Series(values, dtype="float64"), 5, labels=False)
    assert [r.bin for r in out] == [int(c) + 1 for c in codes]
