"""Exact quantiles with linear interpolation, computed without a single-task merge.

Spark's exact ``percentile`` merges a map of every distinct value into one task,
which grows with the data. Here KLL sketches bracket each wanted order statistic: every
task sketches its values, groups of tasks merge theirs side by side, and only one sketch a
group is left for the last merge. One counting pass then finds how many values lie below
each bracket, and only the values inside a bracket are sorted to read off the exact order
statistics. A sketch of few values holds them all, so its brackets are single values.

Interpolation follows the usual definition: for fraction ``f`` over ``n`` values,
position ``r = f (n - 1)``; the result is ``v[floor r] + (r - floor r) (v[ceil r] - v[floor r])``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.session import materialize

DEFAULT_ACCURACY = 32_768
MERGE_GROUPS = 256
GRID = 4096  # brackets end at multiples of 1 / GRID of all values


def _margin(accuracy: int) -> float:
    """Half the width of a bracket as a share of all values.

    Four times the published 99 % rank error of a KLL sketch, ten standard deviations.
    """
    return 4 * 2.296 / accuracy ** 0.9723


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    by: str | None = None,
) -> DataFrame:
    """Quantiles of ``value_col``: ``n`` (non-null values) and ``quantiles`` (aligned with ``fractions``).

    Without ``by`` the result is one row. With ``by`` it is one row per group, for a
    few groups such as the columns of an unpivoted table: the per-group brackets are
    broadcast. Nulls and NaN are ignored; a group with no values gets null quantiles.
    ``accuracy`` is the size parameter of the sketches (8 to 65,535): larger ones leave fewer
    values to sort.
    """
    fr = [float(f) for f in fractions]
    m = len(fr)
    margin = _margin(accuracy)
    position = [F.lit(f) * (F.col("n") - 1) for f in fr]
    lows = [F.greatest(F.lit(0), F.floor((F.floor(r) / F.col("n") - margin) * GRID)) for r in position]
    highs = [F.least(F.lit(GRID), F.ceil(((F.ceil(r) + 1) / F.col("n") + margin) * GRID)) for r in position]
    ranks = F.split(F.lit(",".join(str(i / GRID) for i in range(GRID + 1))), ",").cast("array<double>")

    group = F.col(by) if by is not None else F.lit(0)
    base = df.select(group.alias("g"), F.col(value_col).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x"))
    size = F.lit(accuracy)
    # Sketches draw at random, so all later steps must see the brackets of one and the same run.
    sketch = materialize(
        base.withColumn("part", F.spark_partition_id() % MERGE_GROUPS).groupBy("g", "part")
        .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("x", size).alias("sketch"))
        .groupBy("g").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
        .select("g", "n", F.kll_sketch_get_quantile_double("sketch", ranks).alias("grid"))
        .select("g", "n", *[F.array(*[F.get("grid", i.cast("int")) for i in ends]).alias(name)
                            for name, ends in (("lo", lows), ("hi", highs))])
    )
    tagged = base.join(F.broadcast(sketch), "g")

    # Values strictly below each bracket, all fractions in one pass.
    below = tagged.groupBy("g").agg(
        F.array(*[F.count_if(F.col("x") < F.col("lo")[j]) for j in range(m)]).alias("below")
    )

    # Values inside each bracket, with their multiplicities.
    idx = F.sequence(F.lit(0), F.lit(m - 1))
    inside = (
        tagged.select(
            "g",
            "x",
            F.explode(F.filter(idx, lambda j: (F.col("x") >= F.col("lo")[j]) & (F.col("x") <= F.col("hi")[j]))).alias(
                "j"
            ),
        )
        .groupBy("g", "j", "x")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    fr_col = F.array(*[F.lit(f) for f in fr])
    running = Window.partitionBy("g", "j").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(F.broadcast(sketch.select("g", "n")), "g").join(F.broadcast(below), "g")
        .withColumn("pos", F.element_at(fr_col, F.col("j") + 1) * (F.col("n") - 1).cast("double"))
        .withColumn("k_lo", F.floor("pos"))
        .withColumn("k_hi", F.ceil("pos"))
        .withColumn("upto", F.element_at(F.col("below"), F.col("j") + 1) + F.sum("cnt").over(running))
        .withColumn("from", F.col("upto") - F.col("cnt"))
    )

    def holds(k: str):
        return (F.col("from") <= F.col(k)) & (F.col(k) < F.col("upto"))

    per_fraction = ranked.groupBy("g", "j").agg(
        F.first("pos").alias("pos"),
        F.first("k_lo").alias("k_lo"),
        F.min(F.when(holds("k_lo"), F.col("x"))).alias("v_lo"),
        F.min(F.when(holds("k_hi"), F.col("x"))).alias("v_hi"),
    ).select(
        "g",
        "j",
        (F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )
    by_group = per_fraction.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("j", "q"))).alias("qmap"))
    out = sketch.select("g", "n").join(by_group, "g", "left")
    values = F.transform(idx, lambda j: F.col("qmap")[j])
    # A bracket that misses its order statistic would be an error of the sketch;
    # fail loudly rather than return a wrong quantile.
    checked = F.transform(
        values,
        lambda v: F.when((F.col("n") > 0) & v.isNull(), F.raise_error(F.lit("quantile bracket missed"))).otherwise(v),
    )
    result = out.select("g", F.col("n"), checked.alias("quantiles"))
    if by is not None:
        return result.withColumnRenamed("g", by)
    # Exactly one row, also for an empty input: n = 0 and null quantiles.
    found = result.select(F.col("n").alias("r_n"), F.col("quantiles").alias("r_q"))
    empty = df.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("n"), F.array_repeat(F.lit(None).cast("double"), m).alias("quantiles"))
    return empty.join(F.broadcast(found), on=F.lit(True), how="left").select(
        F.coalesce(F.col("r_n"), F.col("n")).alias("n"),
        F.coalesce(F.col("r_q"), F.col("quantiles")).alias("quantiles"),
    )
