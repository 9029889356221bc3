"""Sorting, top-k and head/tail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total sort (range-partitioned)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: Column, k: int, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The ``k`` rows largest in ``by``; ties go to the smaller ``tie_break`` keys.

    Planned as ``TakeOrderedAndProject``: each task keeps its own ``k`` best, so only
    ``k`` rows per task move.
    """
    return df.orderBy(by.desc(), *[F.col(t).asc() if isinstance(t, str) else t for t in tie_break]).limit(k)


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order``."""
    cols = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    return df.orderBy(*cols).limit(n)
