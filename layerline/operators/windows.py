"""Window-style operators: period-over-period growth and first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.session import materialize


def period_growth(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
    out_col: str = "growth_pct",
    long_series: bool = False,
) -> DataFrame:
    """``100 (v - previous) / previous`` where previous is the prior row's value.

    The prior row is the preceding row in ``order`` (within ``partition``), even across
    a gap, and keeps its sign; growth is null for the first row and a zero base.
    Meant for aggregated series: without ``partition`` the window is one task. A series too long
    for that goes through ``with_previous``, by ``long_series``.
    """
    columns = df.columns
    if long_series and not partition:
        df, prev = with_previous(df, value, order, "__previous"), F.col("__previous")
    else:
        w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
        prev = F.lag(F.col(value)).over(w)
    growth = F.when(prev == 0, F.lit(None)).otherwise(
        F.try_divide((F.col(value) - prev) * F.lit(100.0), prev)
    )
    return df.withColumn(out_col, growth.cast("double")).select(*[c for c in columns if c != out_col], out_col)


def with_previous(df: DataFrame, value: str, order: Sequence[str], out_col: str) -> DataFrame:
    """Add the value of the row before, in ``order`` over all rows, without bringing them into one task.

    Rows are dealt to ranges of the order, and each range is a window of its own. The last row of
    a range is carried over its border: these are as many rows as there are ranges. The ranges are
    kept, as Spark may draw them differently when they are computed again.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    inside = Window.partitionBy("__range").orderBy(*order)
    lasts = ranged.groupBy("__range").agg(F.max(F.struct(*order, F.col(value).alias("__value"))).alias("__last"))
    carried = lasts.select(F.col("__range").alias("__of"), F.lag("__last.__value").over(Window.orderBy("__range")).alias("__carried"))
    return (ranged.withColumns({"__row": F.row_number().over(inside), out_col: F.lag(value).over(inside)})
            .join(F.broadcast(carried), F.col("__range") == F.col("__of"))
            .withColumn(out_col, F.when(F.col("__row") == 1, F.col("__carried")).otherwise(F.col(out_col)))
            .drop("__range", "__row", "__of", "__carried"))


def running_total(df: DataFrame, value: str, order: Sequence[Column], total_col: str, position_col: str) -> DataFrame:
    """Number the rows from 1 in ``order`` and add the sum of ``value`` up to and including each.

    As in ``with_previous``, each range of the order is a window of its own; only the count and
    the sum of each range are carried on to the next ones. ``order`` must leave no ties.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(F.col("__range").alias("__of")).agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
    carried = sums.select("__of", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows"),
                          F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum"))
    return (ranged.withColumns({position_col: F.count(F.lit(1)).over(inside), total_col: F.sum(value).over(inside)})
            .join(F.broadcast(carried), F.col("__range") == F.col("__of"))
            .withColumns({position_col: F.col(position_col) + F.col("__rows"), total_col: F.col(total_col) + F.col("__sum")})
            .drop("__range", "__of", "__rows", "__sum"))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """The first whole row per key under ``order`` (ascending), keeping ``values``.

    Planned as ``min(struct(order..., values...))`` per key: a partial aggregate, so a
    key holding a large share of rows is reduced on each task before the shuffle,
    rather than sorted in one task as a ``row_number`` window would be.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(v).alias(v) for v in values]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__first"))
    return best.select(*keys, *[F.col(f"__first.{v}").alias(v) for v in values])


def nulls_last(c: Column | str) -> list[Column]:
    """Sort fields placing nulls after every value, for ``first_per_key``."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]
