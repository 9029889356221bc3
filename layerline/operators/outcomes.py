"""Rates of a 0/1 outcome, overall and per group. Column names are parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcome_summary(df: DataFrame, outcome: str, names: Sequence[str] = ("rate_pct", "positives", "negatives")) -> DataFrame:
    """Three (metric, value) rows: rate in percent, positives, rows minus positives."""
    y = F.col(outcome).cast("double")
    one = df.agg(
        (F.avg(y) * F.lit(100.0)).alias(names[0]),
        F.coalesce(F.sum(y), F.lit(0.0)).alias(names[1]),
        (F.count(F.lit(1)).cast("double") - F.coalesce(F.sum(y), F.lit(0.0))).alias(names[2]),
    )
    return one.unpivot([], list(names), "metric", "value")


def outcome_rate_by(df: DataFrame, outcome: str, keys: Sequence[str], percent: bool = True,
                    rate_col: str | None = None, total_col: str = "total", drop_null_keys: bool = True) -> DataFrame:
    """Rate of the outcome and row count per group (percent or fraction)."""
    y = F.col(outcome).cast("double")
    rate = F.avg(y) * F.lit(100.0) if percent else F.avg(y)
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(
        rate.alias(rate_col or ("rate_pct" if percent else "rate")),
        F.count(F.lit(1)).alias(total_col),
    )
