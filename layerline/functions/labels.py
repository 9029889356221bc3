"""Labels from thresholds and calendar names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first (index 0 is Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(c: Column | str, ladder: Sequence[tuple[float, str]], default: str) -> Column:
    """The first label whose inclusive lower bound the value meets.

    ``ladder`` is (bound, label) from the highest bound down; null and values below
    every bound take ``default``.
    """
    x = _col(c)
    expr = None
    for bound, label in ladder:
        expr = F.when(x >= F.lit(bound), F.lit(label)) if expr is None else expr.when(x >= F.lit(bound), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def weekday_number(c: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(c)) - F.lit(1)).cast("int")


def weekday_name(c: Column | str, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """The weekday's name, Sunday first."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(_col(c)))


def weekday_of(number: Column | str, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """The name of a weekday number of ``weekday_number``."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(number) + F.lit(1))
