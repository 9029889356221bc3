"""Approximate aggregates for cheap dashboards: sketches with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[Column | str], col: str, rsd: float = 0.01,
                       out_col: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard deviation ``rsd``).

    The sketch is a fixed-size partial aggregate, so a group's cost does not grow
    with its number of distinct values.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias(out_col))


def approx_quantiles(df: DataFrame, col: str, fractions: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """(fraction, value) rows from one Greenwald-Khanna sketch (rank error ``1/accuracy``).

    Fractions 0 and 1 return the exact minimum and maximum.
    """
    x = F.col(col).cast("double")
    fr = [float(f) for f in fractions]
    one = df.agg(
        F.percentile_approx(x, F.array(*[F.lit(f) for f in fr]), accuracy).alias("__q"),
        F.min(x).alias("__min"),
        F.max(x).alias("__max"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in fr]).alias("fraction"), F.col("__q").alias("value"))
    out = one.select("__min", "__max", F.inline(pairs))
    value = (F.when(F.col("fraction") == 0.0, F.col("__min"))
             .when(F.col("fraction") == 1.0, F.col("__max"))
             .otherwise(F.col("value")))
    return out.select(F.col("fraction").cast("double"), value.cast("double").alias("value"))


def top_by_sum(df: DataFrame, key: str, value: str, k: int = 10, out_col: str = "total") -> DataFrame:
    """The ``k`` keys with the largest sum of ``value``.

    The per-key sum is a partial aggregate (map-side combine), so only one row per
    key and task is shuffled, and the top ``k`` is a bounded take-ordered; this is as
    cheap as a frequency sketch and its answer has no error.
    """
    sums = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.col(value)).cast("double").alias(out_col))
    return sums.orderBy(F.col(out_col).desc(), F.col(key).asc()).limit(k)
