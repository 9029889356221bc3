"""Binning: fixed right-closed bins, quantile bins, equal-width bins, adaptive scores.

Every bin here is right-closed, ``(a, b]``, with the lowest bin also holding the
minimum. Data-driven edges come from one aggregate row attached by broadcast, so the
bin of a row is a plain expression and equal values always share a bin (unlike
``ntile``, which splits ties).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles

EDGE_DECIMALS = 6


def fixed_bins(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin ``(edges[i-1], edges[i]]`` holding the value.

    The lowest edge itself, values outside the edges, and null give null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_index(x: Column, edges: Column) -> Column:
    """1 + the number of distinct interior edges strictly below ``x``.

    ``edges`` is an ascending array whose first and last entries are the minimum
    and maximum; null ``x`` gives null.
    """
    distinct_edges = F.array_distinct(edges)
    interior = F.slice(distinct_edges, 2, F.greatest(F.size(distinct_edges) - 2, F.lit(0)))
    below = F.size(F.filter(interior, lambda e: e < x))
    return F.when(x.isNull(), F.lit(None)).otherwise((below + F.lit(1)).cast("int"))


def quantile_bins(
    df: DataFrame, col: str, fractions: Sequence[float], out_col: str = "bin", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Bin ``col`` at its exact quantiles (repeated edges dropped)."""
    q = exact_quantiles(df, col, fractions, accuracy).select(F.col("quantiles").alias("__edges"))
    out = df.crossJoin(F.broadcast(q))
    return out.withColumn(out_col, bin_index(F.col(col).cast("double"), F.col("__edges"))).drop("__edges")


def equal_width_edges(lo: Column, hi: Column, n: int) -> Column:
    """``n + 1`` edges ``lo + i (hi - lo) / n``."""
    return F.array(*[lo + F.lit(float(i)) * (hi - lo) / F.lit(float(n)) for i in range(n + 1)])


def equal_width_bins(df: DataFrame, col: str, n: int = 5, out_col: str = "bin") -> DataFrame:
    """``n`` equal right-closed bins from the minimum (included) to the maximum.

    When the minimum equals the maximum every non-null value is in bin 1.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    stats = stats.select(equal_width_edges(F.col("__lo"), F.col("__hi"), n).alias("__edges"))
    out = df.crossJoin(F.broadcast(stats))
    return out.withColumn(out_col, bin_index(x, F.col("__edges"))).drop("__edges")


# The fractions every branch of the adaptive score can need: halves, thirds,
# quarters and fifths, plus 0 and 1.
_ADAPTIVE_FRACTIONS = sorted({0.0, 1.0} | {i / k for k in (2, 3, 4, 5) for i in range(1, k)})


def _edge(quantiles: Column, f: float) -> Column:
    pos = min(range(len(_ADAPTIVE_FRACTIONS)), key=lambda i: abs(_ADAPTIVE_FRACTIONS[i] - f))
    return F.round(quantiles[pos], EDGE_DECIMALS)


def adaptive_edges(quantiles: Column) -> tuple[Column, Column]:
    """Pick the edges and number of labels of the adaptive score.

    Let ``k`` be the number of distinct quintile edges minus one.

    * ``k = 5``: the quintile edges, five labels.
    * ``1 <= k <= 4``: recompute ``k + 1`` edges at ``0, 1/k, ..., 1``; if distinct use them
      with the first ``k`` labels, else five equal-width edges and five labels.
    * ``k = 0``: no edges (every score null).
    """
    quint = F.array(*[_edge(quantiles, i / 5) for i in range(6)])
    k = F.size(F.array_distinct(quint)) - F.lit(1)
    lo, hi = _edge(quantiles, 0.0), _edge(quantiles, 1.0)
    recomputed = {kk: F.array(*[_edge(quantiles, i / kk) for i in range(kk + 1)]) for kk in (1, 2, 3, 4)}
    equal = equal_width_edges(lo, hi, 5)
    edges = F.when(k == 5, quint)
    n_labels = F.when(k == 5, F.lit(5))
    for kk, cand in recomputed.items():
        ok = F.size(F.array_distinct(cand)) == F.lit(kk + 1)
        edges = edges.when((k == kk) & ok, cand).when(k == kk, equal)
        n_labels = n_labels.when((k == kk) & ok, F.lit(kk)).when(k == kk, F.lit(5))
    return edges, n_labels


def adaptive_plan(df: DataFrame, col: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: the adaptive score's edges and number of labels for ``col``."""
    q = exact_quantiles(df, col, _ADAPTIVE_FRACTIONS, accuracy)
    edges, n_labels = adaptive_edges(F.col("quantiles"))
    return q.select(edges.alias("edges"), n_labels.alias("n_labels"))


def adaptive_scores(
    df: DataFrame,
    specs: Sequence[tuple[str, Sequence[int], str]],
    accuracy: int = DEFAULT_ACCURACY,
    by: str | None = None,
) -> DataFrame:
    """Adaptive quintile scores of several columns, as (column, labels, output) specs.

    Edges are exact interpolated quantiles rounded to 6 decimals (see
    ``adaptive_edges`` for the branch rule). A value gets label ``i`` when
    ``edge[i-1] < x <= edge[i]``; the minimum gets the first label; null gets null.
    The quantiles of all columns come from one plan over the columns unpivoted to
    (name, value); their edges are pivoted into one row attached by broadcast. With ``by``,
    each of its values, of which there may be few (months, say), has edges of its own.
    """
    cols = [c for c, _, _ in specs]
    keys = [by] if by else []
    long = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(keys, cols, "__column", "__value")
    q = exact_quantiles(long.select(F.struct("__column", *keys).alias("__group"), "__value"), "__value",
                        _ADAPTIVE_FRACTIONS, accuracy, by="__group")
    edges, n_labels = adaptive_edges(F.col("quantiles"))
    per_column = q.select("__group.*", F.struct(edges.alias("edges"), n_labels.alias("n_labels")).alias("plan"))
    plans = per_column.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("__column", "plan"))).alias("__plans"))
    out = df.join(F.broadcast(plans), by) if by else df.crossJoin(F.broadcast(plans))
    scored = {}
    for col, labels, out_col in specs:
        plan = F.col("__plans")[F.lit(col)]
        col_edges, col_n = plan.getField("edges"), plan.getField("n_labels")
        label_arr = F.array(*[F.lit(int(v)) for v in labels])
        idx = bin_index(F.col(col).cast("double"), col_edges)
        missing = col_edges.isNull() | idx.isNull()
        scored[out_col] = F.when(missing, F.lit(None)).otherwise(
            F.element_at(label_arr, F.least(idx, col_n))
        ).cast("int")
    return out.withColumns(scored).drop("__plans")


def adaptive_score(
    df: DataFrame,
    col: str,
    labels: Sequence[int] = (1, 2, 3, 4, 5),
    out_col: str = "score",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Quintile score of ``col`` with fallbacks when quantile edges repeat."""
    return adaptive_scores(df, [(col, labels, out_col)], accuracy)
