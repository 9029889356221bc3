import datetime as dt

from layerline.functions import (
    days_between,
    normalize_text,
    parse_timestamp,
    ratio,
    round_half_away,
    round_half_even,
    strip_space,
    threshold_label,
    weekday_name,
)
from layerline.functions.labels import weekday_number


def test_parse_timestamp_takes_padded_and_unpadded_and_rejects_impossible(spark):
    rows = [("12/1/2010 8:26",), ("12/01/2010 08:26",), ("2/30/2011 8:26",), ("2022-03-04 10:15:00",),
            ("N/A",), ("",), (None,), ("13/01/2022 10:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.ts for r in df.select(parse_timestamp("t").alias("ts")).collect()]
    want = dt.datetime(2010, 12, 1, 8, 26)
    assert got == [want, want, None, None, None, None, None, None]
    assert dict(df.select(parse_timestamp("t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_normalize_text_strips_tabs_no_break_spaces_and_carriage_returns(spark):
    df = spark.createDataFrame([("\t café mug \r",), ("  Spain ",), (None,)], "t string")
    got = df.select(normalize_text("t").alias("u"), strip_space("t").alias("s")).collect()
    assert [r.u for r in got] == ["CAFÉ MUG", "SPAIN", None]
    assert [r.s for r in got] == ["café mug", "Spain", None]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = df.select(round_half_even("x").alias("e"), round_half_away("x").alias("a")).collect()
    assert [r.e for r in got] == [0.12, -0.12, 2.5, None]
    assert [r.a for r in got] == [0.13, -0.13, 2.5, None]


def test_days_between_elapsed_and_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23, 0), dt.datetime(2021, 1, 2, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(days_between("a", "b").alias("e"), days_between("a", "b", calendar=True).alias("c")).first()
    assert (r.e, r.c) == (0, 1)


def test_ratio_is_null_on_zero_base(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 10.0), (1.0, None)], "a double, b double")
    got = [r.r for r in df.select(ratio("a", "b", percent=True, absolute=True).alias("r")).collect()]
    assert got == [None, 50.0, None]


def test_threshold_label_inclusive_lower_bounds(spark):
    ladder = ((10, "VIP"), (7, "high value"), (5, "medium"))
    df = spark.createDataFrame([(4.0,), (5.0,), (7.0,), (10.0,), (None,)], "s double")
    got = [r.l for r in df.select(threshold_label("s", ladder, "low value").alias("l")).collect()]
    assert got == ["low value", "medium", "high value", "VIP", "low value"]


def test_weekday_sunday_first(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10, 0),), (dt.datetime(2024, 1, 13, 10, 0),)],
                               "t timestamp_ntz")
    got = df.select(weekday_number("t").alias("n"), weekday_name("t").alias("w")).collect()
    assert [(r.n, r.w) for r in got] == [(0, "Sunday"), (6, "Saturday")]
