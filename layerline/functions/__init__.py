"""Column-level functions, all built from Spark SQL expressions (no Python UDFs)."""

from layerline.functions.labels import threshold_label, weekday_name
from layerline.functions.numeric import ratio, round_half_away, round_half_even
from layerline.functions.text import normalize_text, strip_space
from layerline.functions.timestamps import (
    calendar_day,
    days_between,
    parse_timestamp,
    year_month,
)

__all__ = [
    "calendar_day",
    "days_between",
    "normalize_text",
    "parse_timestamp",
    "ratio",
    "round_half_away",
    "round_half_even",
    "strip_space",
    "threshold_label",
    "weekday_name",
    "year_month",
]
