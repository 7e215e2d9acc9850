"""All sales in one table, and what a new state of it changes for customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import clean_transactions


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """The clean lines of all ``sources`` with the ``source`` that each came from.

    Every line is kept as often as it occurs; sources that deliver a line
    again must be reduced to its current version before.
    """
    cleaned = [clean_transactions(lines).withColumn("source", F.lit(name)) for name, lines in sources.items()]
    out = cleaned[0]
    for more in cleaned[1:]:
        out = out.unionByName(more)
    return out


def changed_segments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of ``after`` who are new or have another segment than ``before``.

    Both are segment tables with one row per customer.  Moved scores alone
    change nothing.  ``old_segment`` is NULL for new customers.
    """
    old = before.select("customer_id", F.col("segment").alias("old_segment"))
    both = after.join(old, "customer_id", "left").where(~F.col("segment").eqNullSafe(F.col("old_segment")))
    return both.select("customer_id", "old_segment", F.col("segment").alias("new_segment"), "rfm_score", "recency", "frequency", "monetary")
