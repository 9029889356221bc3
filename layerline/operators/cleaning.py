"""Row-level cleaning operators: lineage, renames, casts, fills, imputation, filters."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_lineage(
    df: DataFrame,
    ts_col: str,
    run_ts: _dt.datetime | None = None,
    source: str | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Stamp one run time on every row, and optionally a source tag.

    ``run_ts`` fixes the stamp (reruns then give equal rows); without it the query's
    start time is used, the same value on every row of the run.
    """
    stamp = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    cols = {ts_col: stamp}
    if source is not None:
        cols[source_col] = F.lit(source).cast("string")
    return df.withColumns(cols)


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the listed columns, renamed from key to value, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = True) -> DataFrame:
    """Cast columns to the given types; with ``lenient`` bad values become null."""
    out = {}
    for name, typ in types.items():
        c = F.col(name)
        out[name] = c.try_cast(typ) if lenient else c.cast(typ)
    return df.withColumns(out)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with constants."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(v)) for name, v in values.items()})


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median (mean of the two middle values).

    The median is computed distributed (see ``exact_quantiles``) and attached to
    every row through a one-row broadcast, so no value passes through the driver.
    """
    from layerline.operators.quantiles import exact_quantiles

    out = df
    for name in [c for c in cols if c in df.columns]:
        med = exact_quantiles(df, name, [0.5]).select(F.col("quantiles")[0].alias(f"__median_{name}"))
        out = out.crossJoin(F.broadcast(med))
        out = out.withColumn(
            name, F.coalesce(F.col(name), F.col(f"__median_{name}").cast(df.schema[name].dataType))
        ).drop(f"__median_{name}")
    return out


def mode_value(df: DataFrame, name: str) -> DataFrame:
    """One row holding the commonest non-null value of ``name`` (ties: smallest)."""
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(name).alias("v"))).alias("best"))
    return best.select(F.col("best.v").alias(f"__mode_{name}"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the commonest value; ties go to the smallest value.

    Value counts are a partial aggregate, so a value held by most rows costs no more
    than any other.
    """
    out = df
    for name in [c for c in cols if c in df.columns]:
        out = out.crossJoin(F.broadcast(mode_value(df, name)))
        out = out.withColumn(name, F.coalesce(F.col(name), F.col(f"__mode_{name}"))).drop(f"__mode_{name}")
    return out


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def filter_valid_price(df: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """Keep prices of zero or more; negative and null prices go."""
    return df.where(F.col(price_col) >= 0)


def return_flag(quantity: Column | str = "quantity") -> Column:
    """A return is a negative quantity; a null quantity is not a return."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.coalesce(q < 0, F.lit(False))


def flag_returns(df: DataFrame, quantity_col: str = "quantity", flag_col: str = "is_return") -> DataFrame:
    """Add the return flag."""
    return df.withColumn(flag_col, return_flag(quantity_col))


def filter_returns(df: DataFrame, returned: bool, flag_col: str = "is_return") -> DataFrame:
    """Keep only returns, or only sales."""
    return df.where(F.col(flag_col) == F.lit(returned))


def line_amount(
    df: DataFrame, quantity_col: str = "quantity", price_col: str = "unit_price", out_col: str = "amount"
) -> DataFrame:
    """Quantity times price as an exact decimal, negative for returns."""
    amount = F.col(quantity_col).cast("decimal(20,0)") * F.col(price_col)
    return df.withColumn(out_col, amount.cast("decimal(38,3)"))


def family_features(
    df: DataFrame, sibsp: str = "sibsp", parch: str = "parch", size_col: str = "family_size", alone_col: str = "is_alone"
) -> DataFrame:
    """Family size (siblings/spouses + parents/children + 1) and a travelling-alone flag."""
    size = (F.col(sibsp) + F.col(parch) + F.lit(1)).cast("int")
    return df.withColumn(size_col, size).withColumn(
        alone_col, F.when(F.col(size_col) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats (nulls compare equal), optionally judging by a subset."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()
