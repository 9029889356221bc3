"""Data-quality profiles, each a single aggregate pass returned as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.labels import threshold_label
from layerline.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles

# Quality grades by score (percent), highest bar first.
GRADE_LADDER = ((95, "excellent"), (90, "very good"), (80, "good"), (70, "fair"))
GRADE_DEFAULT = "needs improvement"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class EmptyInputError(RuntimeError):
    """A stage found no rows (or no table) to work on."""


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail when ``df`` has no rows; returns ``df`` for chaining."""
    if df.isEmpty():
        raise EmptyInputError(f"{name}: input has no rows")
    return df


def _unpivot_counts(df: DataFrame, exprs: dict[str, object], value_name: str) -> DataFrame:
    one = df.agg(*[e.alias(c) for c, e in exprs.items()])
    return one.unpivot([], list(exprs.keys()), "column_name", value_name)


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column (one aggregate pass)."""
    exprs = {c: F.count_if(F.col(f"`{c}`").isNull()).cast("bigint") for c in df.columns}
    return _unpivot_counts(df, exprs, "nulls")


def missing_values(df: DataFrame) -> DataFrame:
    """Only the columns holding nulls: count and percent of rows."""
    exprs = {c: F.count_if(F.col(f"`{c}`").isNull()).cast("bigint") for c in df.columns}
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[e.alias(c) for c, e in exprs.items()])
    long = counts.unpivot(["__rows"], list(exprs.keys()), "column_name", "missing")
    return long.where(F.col("missing") > 0).select(
        "column_name",
        "missing",
        (F.lit(100.0) * F.col("missing") / F.col("__rows")).alias("missing_pct"),
    )


def column_completeness(df: DataFrame, target: float = 95.0) -> DataFrame:
    """Percent of filled values per column and whether it meets ``target``."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    long = counts.unpivot(["__rows"], list(df.columns), "column_name", "filled")
    pct = F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("filled") / F.col("__rows"))
    return long.select(
        "column_name", pct.alias("filled_pct"), (pct >= F.lit(float(target))).alias("meets_target")
    )


def _filled_cells(df: DataFrame):
    total = None
    for c in df.columns:
        term = F.count(F.col(f"`{c}`"))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def overall_completeness(df: DataFrame) -> DataFrame:
    """Filled cells over rows x columns, in percent."""
    ncols = len(df.columns)
    one = df.agg(F.count(F.lit(1)).alias("rows"), _filled_cells(df).cast("bigint").alias("filled_cells"))
    cells = (F.col("rows") * F.lit(ncols)).cast("bigint")
    return one.select(
        cells.alias("cells"),
        "filled_cells",
        F.when(cells > 0, F.lit(100.0) * F.col("filled_cells") / cells).alias("completeness_pct"),
    )


def uniqueness(df: DataFrame) -> DataFrame:
    """Rows, duplicates (occurrences after the first, nulls equal) and percent unique.

    Distinct rows are counted as a distributed distinct of the whole row; many copies
    of one row are merged on each task before the shuffle.
    """
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    one = rows.crossJoin(distinct)
    return one.select(
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("distinct_rows") / F.col("rows")).alias("unique_pct"),
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, max and mean (as doubles) of the listed columns that exist."""
    present = [c for c in cols if c in df.columns]
    aggs = []
    for c in present:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.min(x).alias("min"), F.max(x).alias("max"),
                             F.avg(x).alias("mean")))
    one = df.agg(F.array(*aggs).alias("__stats"))
    return one.select(F.inline("__stats"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    names = list(cols) if cols is not None else numeric_columns(df)
    moments = []
    for c in names:
        x = F.col(c).cast("double")
        moments.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                                F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")))
    stats = df.agg(F.array(*moments).alias("__m")).select(F.inline("__m"))
    # Every column's quartiles in one plan, over the columns unpivoted to (name, value).
    long = df.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot(
        [], names, "column_name", "value")
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], accuracy, by="column_name").select(
        "column_name",
        F.col("quantiles")[0].alias("q25"),
        F.col("quantiles")[1].alias("q50"),
        F.col("quantiles")[2].alias("q75"),
    )
    joined = stats.join(F.broadcast(q), "column_name", "left")
    return joined.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, and the table's row and column counts."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(fields, "column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return cols.crossJoin(F.broadcast(rows)).select(
        "column_name", "position", "data_type", "rows", F.lit(len(fields)).cast("int").alias("columns")
    )


def quality_score(df: DataFrame) -> DataFrame:
    """Completeness, duplicates, uniqueness, their mean score and a grade."""
    ncols = len(df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("rows"), _filled_cells(df).cast("bigint").alias("__filled"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    one = counts.crossJoin(distinct)
    has_rows = F.col("rows") > 0
    completeness = F.when(has_rows, F.lit(100.0) * F.col("__filled") / (F.col("rows") * F.lit(ncols)))
    unique = F.when(has_rows, F.lit(100.0) * F.col("__distinct") / F.col("rows"))
    out = one.select(
        "rows",
        F.lit(ncols).cast("int").alias("columns"),
        completeness.alias("completeness_pct"),
        (F.col("rows") - F.col("__distinct")).alias("duplicates"),
        unique.alias("uniqueness_pct"),
    )
    score = (F.col("completeness_pct") + F.col("uniqueness_pct")) / F.lit(2.0)
    out = out.withColumn("score", score)
    return out.withColumn(
        "grade", F.when(F.col("score").isNull(), F.lit(None)).otherwise(
            threshold_label("score", GRADE_LADDER, GRADE_DEFAULT))
    )
