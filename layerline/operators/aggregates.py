"""Aggregations: whole-table, grouped, distinct and conditional."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_aggregate(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of named whole-table measures."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def group_aggregate(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Measures per group, planned as a partial then a final hash aggregate.

    With ``drop_null_keys`` rows whose key is null are left out before the shuffle.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df
    if drop_null_keys:
        cond = None
        for k in key_cols:
            cond = k.isNotNull() if cond is None else cond & k.isNotNull()
        if cond is not None:
            out = out.where(cond)
    return out.groupBy(*key_cols).agg(*[expr.alias(name) for name, expr in measures.items()])


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct count of each column per group, nulls ignored."""
    return df.groupBy(*keys).agg(*[F.count_distinct(F.col(c)).alias(f"{c}_distinct") for c in cols])


def conditional_sums(df: DataFrame, value: Column | str, conditions: Mapping[str, Column]) -> DataFrame:
    """One sum per predicate; rows failing it count as 0."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(*[F.sum(F.when(cond, v).otherwise(F.lit(0))).alias(name) for name, cond in conditions.items()])


def with_global_stats(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach whole-table statistics to every row.

    The statistics are one aggregate row, so broadcasting them has a fixed size.
    """
    stats = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.crossJoin(F.broadcast(stats))


def exact_sum_as_double(c: Column | str) -> Column:
    """Sum exactly (decimal), then as a double; 0 when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))
