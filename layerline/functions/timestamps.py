"""Timestamp parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are month first; zero padding is optional ("1/5/2021 7:05" and
# "01/05/2021 07:05" are the same minute).
INVOICE_TS_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = INVOICE_TS_FORMAT, strict: bool = False) -> Column:
    """Parse text into a zone-less timestamp.

    Text that does not follow ``fmt`` or names an impossible time (``2/30/2022``)
    gives null, keeping the row; with ``strict`` it raises instead.
    """
    if strict:
        return F.to_timestamp_ntz(_col(c), F.lit(fmt))
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def calendar_day(c: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_col(c))


def year_month(c: Column | str) -> Column:
    """A timestamp's month as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def days_between(start: Column | str, end: Column | str, calendar: bool = False) -> Column:
    """Days from ``start`` to ``end``.

    By default whole elapsed 24-hour periods, rounded down (23:00 to 01:00 the next
    day is 0); with ``calendar`` the difference of calendar dates (that case is 1).
    """
    if calendar:
        return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(86400)).cast("bigint")
