"""Catalog tables and JDBC: publish, create, replace, list and validate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.sources.checked import LoadValidationError, write_checked


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _location(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
    return described.where("col_name = 'Location'").first().data_type


def replace_table(df: DataFrame, name: str, location: str | None = None) -> int | None:
    """Replace a named table (Parquet) and its schema.

    With a ``location``, the data lies there, in the shared folder the jobs use, so the table
    survives the session that wrote it. Rows are then written to one of two folders in turn and
    the table is switched to it at the end: readers see the earlier rows until the new ones are
    complete, and a stopped write changes nothing. The switch only happens if the rows read back
    equal those to be written; their number is returned.
    """
    spark = df.sparkSession
    if location is None:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        df.write.format("parquet").saveAsTable(name)
        return None
    exists = spark.catalog.tableExists(name)
    folder = f"{location.rstrip('/')}/{'b' if exists and _location(spark, name).rstrip('/').endswith('/a') else 'a'}"
    rows = write_checked(df, folder)
    columns = [(f.name, f.dataType) for f in df.schema.fields]
    if exists and columns == [(f.name, f.dataType) for f in spark.table(name).schema.fields]:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return rows


def forget_earlier_rows(spark: SparkSession, name: str, location: str) -> None:
    """Empty the folder in which ``replace_table`` left the rows that the table had before its latest ones."""
    other = "b" if _location(spark, name).rstrip("/").endswith("/a") else "a"
    spark.table(name).limit(0).write.mode("overwrite").parquet(f"{location.rstrip('/')}/{other}")


def create_table(spark: SparkSession, name: str, schema: str | T.StructType, location: str | None = None) -> None:
    """Create an empty typed Parquet table unless one of that name exists."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location is not None else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet{where}")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the contents of an existing table, matching columns by name."""
    spark = df.sparkSession
    cols = spark.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=True)


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              num_partitions: int | None = None) -> None:
    """Replace a table in an external database over JDBC.

    Each Spark partition writes through its own connection; ``num_partitions`` caps the
    number of concurrent connections the database sees.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=dict(properties or {}))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run Spark SQL over the published tables."""
    return spark.sql(text)


def table_row_counts(spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
    """(table_name, rows) for the listed tables, or every table of the current database.

    A listed table that does not exist gets a null count.
    """
    if names is None:
        names = [t.name for t in spark.catalog.listTables() if not t.isTemporary]
    parts = []
    for name in names:
        if spark.catalog.tableExists(name):
            counted = spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
        else:
            counted = spark.range(1).select(F.lit(None).cast("bigint").alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_load(spark: SparkSession, expected: Mapping[str, int | DataFrame], fail: bool = True) -> DataFrame:
    """Compare each table's read-back row count with the expected count.

    ``expected`` maps table names to a count, or to the DataFrame whose row count is
    expected. Returns (table_name, expected, actual, matches); raises when any table
    is missing or differs and ``fail`` is set.
    """
    rows = []
    for name, exp in expected.items():
        exp_count = exp.count() if isinstance(exp, DataFrame) else int(exp)
        actual = spark.table(name).count() if spark.catalog.tableExists(name) else None
        rows.append((name, exp_count, actual, actual is not None and actual == exp_count))
    result = spark.createDataFrame(rows, "table_name string, expected bigint, actual bigint, matches boolean")
    bad = [r[0] for r in rows if not r[3]]
    if fail and bad:
        raise LoadValidationError(f"published tables missing or with other row counts: {', '.join(bad)}")
    return result
