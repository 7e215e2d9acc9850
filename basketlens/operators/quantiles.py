"""Exact percentiles and rank-based score cuts without a single-task sort.

``percentile`` merges every distinct value in one task, and
``percentile_approx`` does not interpolate.  These helpers work on the table
of distinct values with their counts and running counts
(``ordering.value_counts_running``), so every step is a distributed
aggregation, and return small per-group tables of cut values that the
callers attach as scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ordering import value_counts_running


def attach(df: DataFrame, small: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach a per-group table of scalars to ``df``.

    With no group keys ``small`` has one row and is broadcast; with keys it
    has one row per group and adaptive execution broadcasts it when its
    measured size is small.
    """
    if by:
        return df.join(small, list(by), "left")
    return df.crossJoin(F.broadcast(small))


def exact_percentiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group, one row per group.

    For N values sorted ascending and probability p, h = (N - 1) p and the
    result is v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]), the
    definition NumPy, pandas and DuckDB's ``quantile_cont`` use.  NULL values
    are ignored.
    """
    vc = value_counts_running(df.where(F.col(value).isNotNull()), value, by).withColumnRenamed("group_rows", "_N")
    aggs = [F.max("_N").alias("_N")]
    cum = F.col("below") + F.col("n")
    for i, p in enumerate(probs):
        h = (F.col("_N") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_N") - 1)
        aggs.append(F.min(F.when(cum > lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(cum > hi, F.col(value))).alias(f"_hi{i}"))
    picked = vc.groupBy(*by).agg(*aggs)
    out = [F.col(c) for c in by]
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("_N") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def quartile_cuts(df: DataFrame, value: str, prefix: str, by: Sequence[str] = ()) -> DataFrame:
    """Cut values for quartile scores of ``value`` per group.

    A row with ``lo`` rows of its group strictly below it and ``n`` rows
    equal to it (itself included), in a group of N rows, scores
    ceil((4 lo + 2 n + 2) / N): its average rank over N, cut into
    right-closed quarters.  The score rises with the value, so it is fixed by
    three cut values c_k = the largest value whose score is at most k.
    Returns one row per group with ``{prefix}1`` to ``{prefix}3``.
    """
    vc = value_counts_running(df, value, by).withColumnRenamed("group_rows", "_N")
    key = 4 * F.col("below") + 2 * F.col("n") + 2
    return vc.groupBy(*by).agg(
        *[F.max(F.when(key <= k * F.col("_N"), F.col(value))).alias(f"{prefix}{k}") for k in (1, 2, 3)]
    )


def quartile_score(value: Column | str, prefix: str) -> Column:
    """Score 1 to 4 of ``value`` given the cut columns made by ``quartile_cuts``."""
    v = F.col(value) if isinstance(value, str) else value
    above = [
        F.when(F.col(f"{prefix}{k}").isNull() | (v > F.col(f"{prefix}{k}")), 1).otherwise(0)
        for k in (1, 2, 3)
    ]
    return (F.lit(1) + above[0] + above[1] + above[2]).cast("int")
