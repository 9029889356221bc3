"""File sources and sinks: CSV and Parquet layers, and the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet layer; filters and projections reach the scan."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def csv_scan(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV with a header.

    A declared ``schema`` avoids the extra inference pass; quotes inside quoted
    fields are doubled (``escape='"'``). ``multiline`` allows line breaks inside
    quoted fields but makes each file one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(uri)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 CSV folder with a header; values are written as they are."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet layer, optionally partitioned for pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Column names of the retail export CSV and of the passenger CSV, with ours.
SALES_CSV_COLUMNS = (
    ("InvoiceNo", "invoice_no", "string"), ("StockCode", "stock_code", "string"),
    ("Description", "description", "string"), ("Quantity", "quantity", "bigint"),
    ("InvoiceDate", "invoice_date", "string"), ("UnitPrice", "unit_price", "decimal(18,3)"),
    ("CustomerID", "customer_id", "bigint"), ("Country", "country", "string"),
)
PASSENGER_CSV_COLUMNS = (
    ("PassengerId", "passenger_id", "bigint"), ("Survived", "survived", "int"), ("Pclass", "pclass", "int"),
    ("Name", "name", "string"), ("Sex", "sex", "string"), ("Age", "age", "double"), ("SibSp", "sibsp", "int"),
    ("Parch", "parch", "int"), ("Ticket", "ticket", "string"), ("Fare", "fare", "double"),
    ("Cabin", "cabin", "string"), ("Embarked", "embarked", "string"),
)


def _typed_csv(spark: SparkSession, uri: str, columns, encoding: str) -> DataFrame:
    from pyspark.sql import functions as F

    text_schema = T.StructType([T.StructField(src, T.StringType()) for src, _, _ in columns])
    raw = csv_scan(spark, uri, schema=text_schema, encoding=encoding)
    out = []
    for src, dst, typ in columns:
        c = F.col(src)
        if typ in ("bigint", "int"):
            # Integer columns may be written as floats (10000.0); a fraction gives null.
            d = c.try_cast("decimal(38,6)")
            c = F.when(d == F.floor(d), F.floor(d)).cast(typ)
        elif typ != "string":
            c = c.try_cast(typ)
        out.append(c.alias(dst))
    return raw.select(*out, F.col("_metadata.file_path").alias("__file"),
                      F.col("_metadata.file_modification_time").alias("__mtime"))


def read_sales_csv(spark: SparkSession, uri: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read retail export CSV files (header ``InvoiceNo,...,Country``) as invoice lines.

    Lineage comes from the file metadata: ``source_file`` is the file's path and
    ``landed_at`` its modification time. Numbers that do not read become null.
    """
    from pyspark.sql import functions as F

    df = _typed_csv(spark, uri, SALES_CSV_COLUMNS, encoding)
    return df.select(*[dst for _, dst, _ in SALES_CSV_COLUMNS],
                     F.col("__file").alias("source_file"),
                     F.col("__mtime").cast("timestamp_ntz").alias("landed_at"))


def read_passenger_csv(spark: SparkSession, uri: str, encoding: str = "UTF-8") -> DataFrame:
    """Read passenger-list CSV files (header ``PassengerId,Survived,...``) as the manifest."""
    df = _typed_csv(spark, uri, PASSENGER_CSV_COLUMNS, encoding)
    return df.select(*[dst for _, dst, _ in PASSENGER_CSV_COLUMNS])
