"""Rounding and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even on the scaled value: 0.125 gives 0.12.

    Scaling first, as ``rint(x * 10^p) / 10^p``, matches the rounding the marts use.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero by the digits a double prints: 1.005 gives 1.01, -1.005 gives -1.01.

    Spark rounds doubles through their decimal form, so money that is exact to its last digit
    is not pulled down by the binary fraction behind it.
    """
    return F.round(_col(c).cast("double"), places)


def ratio(a: Column | str, b: Column | str, percent: bool = False, absolute: bool = False) -> Column:
    """``a / b`` as a double, null when ``b`` is zero or null; optionally x100 and abs."""
    num = _col(a).cast("double")
    if absolute:
        num = F.abs(num)
    out = F.try_divide(num, _col(b).cast("double"))
    out = F.when(_col(b).cast("double") == 0, F.lit(None).cast("double")).otherwise(out)
    return out * F.lit(100.0) if percent else out
