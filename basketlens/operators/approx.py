"""Approximate RFM scores from a quantile sketch.

The exact scores need every customer's rank among all customers.  Here each
metric is summarised by ``percentile_approx`` at a fine grid of
probabilities: every task keeps a bounded sketch, the merged sketch gives
the grid (a few thousand numbers) to the driver, and from it three cut
values per metric turn the approximate average percent rank into a score.
No shuffle orders the customers.

With grid step ``h`` and sketch rank error ``e``, the estimated average
percent rank of any value is within ``h + e`` of the exact one.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.rules import segment_of


def _rank_estimate(grid: list[float], distinct: list[float], probs: list[float], n: int, region) -> float:
    """Average percent rank estimated for a value in ``region``.

    ``distinct`` holds the distinct values of ``grid`` in order.  ``region`` is ("eq", j) for the j-th distinct grid value, ("lt", j) for
    values strictly between distinct values j - 1 and j (j = 0: below all,
    j = len: above all).
    """
    kind, j = region
    if kind == "eq":
        below_max = distinct[j - 1] if j > 0 else None
        above_min = distinct[j + 1] if j + 1 < len(distinct) else None
        lo_v, hi_v = distinct[j], distinct[j]
    else:
        lo_v = distinct[j - 1] if j > 0 else None
        hi_v = distinct[j] if j < len(distinct) else None
        below_max, above_min = lo_v, hi_v
    # A: largest probability whose grid value is strictly below the region.
    a = 0.0
    if (kind == "eq" and below_max is not None) or (kind == "lt" and lo_v is not None):
        bound = below_max if kind == "eq" else lo_v
        idx = bisect.bisect_right(grid, bound) - 1
        a = probs[idx]
    # B: smallest probability whose grid value is strictly above the region.
    b = 1.0
    if (kind == "eq" and above_min is not None) or (kind == "lt" and hi_v is not None):
        bound = above_min if kind == "eq" else hi_v
        idx = bisect.bisect_left(grid, bound)
        b = probs[idx]
    return (a + b) / 2.0 + 1.0 / (2.0 * n)


def sketch_cuts(grid: list[float], probs: list[float], n: int) -> list[tuple[float | None, bool]]:
    """For k = 1, 2, 3: the largest region whose estimated rank is at most
    k / 4, as (value, inclusive): a value v scores at most k when
    v <= value (inclusive) or v < value (exclusive); (None, True) means all."""
    distinct = sorted(set(grid))
    regions = []
    for j, d in enumerate(distinct):
        regions.append((("lt", j), (d, False)))
        regions.append((("eq", j), (d, True)))
    regions.append((("lt", len(distinct)), (None, True)))
    ranks = [(_rank_estimate(grid, distinct, probs, n, region), cut) for region, cut in regions]
    cuts = []
    for k in (1, 2, 3):
        best = (float("-inf"), False)
        for rank, cut in ranks:
            if rank <= k / 4.0 + 1e-12:
                best = cut
        cuts.append(best)
    return cuts


def _score(col: Column, cuts) -> Column:
    above = []
    for value, inclusive in cuts:
        if value is None:
            above.append(F.lit(0))
        elif value == float("-inf"):
            above.append(F.lit(1))
        else:
            within = col <= F.lit(value) if inclusive else col < F.lit(value)
            above.append(F.when(within, 0).otherwise(1))
    return (F.lit(1) + above[0] + above[1] + above[2]).cast("int")


def approx_rfm_scores(metrics: DataFrame, step: float = 1 / 4000, accuracy: int = 100000) -> DataFrame:
    """RFM scores and segments from sketched percent ranks of the metrics."""
    k = round(1 / step)
    probs = [i / k for i in range(k + 1)]
    cols = {"recency": "double", "frequency": "double", "monetary": "double"}
    row = metrics.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(F.col(c).cast(t), probs, accuracy).alias(c) for c, t in cols.items()],
    ).first()
    n = int(row["n"])
    if n == 0:
        scored = metrics.withColumns({"recency_score": F.lit(None).cast("int"), "frequency_score": F.lit(None).cast("int"),
                                      "monetary_score": F.lit(None).cast("int")})
    else:
        score = {c: _score(F.col(c).cast("double"), sketch_cuts([float(v) for v in row[c]], probs, n)) for c in cols}
        scored = metrics.select(
            *metrics.columns,
            (5 - score["recency"]).alias("recency_score"),
            score["frequency"].alias("frequency_score"),
            score["monetary"].alias("monetary_score"),
        )
    return scored.withColumn(
        "rfm_score",
        F.concat(*[F.col(c).cast("string") for c in ("recency_score", "frequency_score", "monetary_score")]),
    ).withColumn("segment", segment_of("recency_score", "frequency_score", "monetary_score"))
