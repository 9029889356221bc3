"""Declared schemas of the raw inputs and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.DecimalType(18, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

PASSENGER_MANIFEST = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

SALES_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

# The eight business columns of an invoice line, as exported.
BUSINESS_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country",
)

# Silver columns in table order.
SALES_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country",
    "is_return", "amount", "processed_at",
)

PASSENGER_COLUMNS = (
    "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked",
)

PASSENGER_GOLD_COLUMNS = PASSENGER_COLUMNS + ("age_band", "fare_band", "family_size", "is_alone")

PASSENGERS_TABLE_DDL = (
    "survived INT, pclass INT, sex STRING, age DOUBLE, sibsp INT, parch INT, fare DOUBLE, embarked STRING, "
    "age_band STRING, fare_band STRING, family_size INT, is_alone INT"
)
OUTCOME_SUMMARY_DDL = "metric STRING, value DOUBLE"
CLASS_SEX_PROFILE_DDL = (
    "pclass INT, sex STRING, rate DOUBLE, total BIGINT, avg_age DOUBLE, avg_fare DOUBLE"
)
