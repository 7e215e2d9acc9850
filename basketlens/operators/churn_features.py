"""Churn features and labels at a cutoff.

The cutoff is the latest sale minus the churn window.  History is the lines
at or before it, the outcome the lines after it.  Active customers bought in
the ``lookback_days`` before the cutoff; for each of them we compute 13
behaviour features from history and label them churned when they have no
outcome line.

Every feature is an aggregate keyed by customer.  Lines are read twice: once
reduced to one row per (customer, invoice, timestamp), from which all but the
products follow, and once to one per (customer, product).  Customers with a
large share of all lines are split across tasks by those further keys.  The
ordered features (gaps between purchases, the trend over invoices) use the
range-partitioned helpers in ``ordering`` instead of windows over a whole
customer.  Features are computed for every customer and filtered to the
active ones afterwards, which needs no join of lines against customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.numbers import round_half_even
from basketlens.operators.ordering import materialize, with_previous, with_running

FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "avg_quantity",
    "total_items",
    "days_since_first",
    "avg_days_between",
    "purchases_last_30d",
    "purchases_last_60d",
    "is_single_purchase",
    "value_trend",
]
FEATURE_COLUMNS = ["customer_id", *FEATURES, "churned"]


def churn_cutoff(tx: DataFrame, window_days: int = 90) -> dt.datetime:
    """Latest timestamp minus ``window_days`` days, time of day kept.

    Fails when no line is at or before the cutoff.  One small aggregate whose
    result becomes a literal, so filters of lines on it reach the Parquet scan.
    """
    row = tx.agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi")).first()
    if row is None or row["hi"] is None:
        raise ValueError("no lines to split at a churn cutoff")
    cutoff = row["hi"] - dt.timedelta(days=window_days)
    if row["lo"] > cutoff:
        raise ValueError(f"no history at or before the cutoff {cutoff}; the churn window is too long")
    return cutoff


def _ts(value: dt.datetime):
    return dates.ntz_literal(value)


def visit_table(tx: DataFrame) -> DataFrame:
    """One row per (customer, invoice, timestamp): revenue, lines, quantity.

    Sums, dates and distinct invoices are those of the lines, so segments and
    modelled lifetime values can be taken from it too.
    """
    return tx.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
    )


def invoice_table(visits: DataFrame) -> DataFrame:
    """One row per (customer, invoice) of ``visit_table`` rows: revenue, lines, units, time span."""
    return visits.groupBy("customer_id", "invoice").agg(
        F.sum("revenue").alias("total"),
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("units"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def purchase_gaps(history: DataFrame) -> DataFrame:
    """Per customer, the sum of whole-day gaps between consecutive lines in
    time order.  Lines sharing a timestamp are 0 days apart, so only
    consecutive distinct timestamps contribute."""
    stamps = history.select("customer_id", "invoice_ts").distinct()
    prev = with_previous(stamps, "invoice_ts", ["customer_id"], name="_prev")
    return prev.groupBy("customer_id").agg(
        F.sum(F.coalesce(dates.whole_days("_prev", "invoice_ts"), F.lit(0))).alias("_gap_days")
    )


def value_trend(invoices: DataFrame, order_by: str = "invoice") -> DataFrame:
    """Least-squares slope of invoice totals over positions 0, 1, 2, ... in
    ``order_by`` order (invoice text by default); 0 with one invoice."""
    order = [F.col(order_by).asc(), F.col("invoice").asc()] if order_by != "invoice" else [F.col("invoice").asc()]
    ranked = with_running(invoices.select("customer_id", "invoice", "total", "first_ts"), order,
                          by=["customer_id"], position="_pos")
    return ranked.groupBy("customer_id").agg(
        F.coalesce(F.regr_slope(F.col("total").cast("double"), (F.col("_pos") - 1).cast("double")), F.lit(0.0))
        .alias("value_trend")
    )


def churn_features(
    tx: DataFrame, window_days: int = 90, lookback_days: int = 180, cutoff: dt.datetime | None = None,
    horizon_end: dt.datetime | None = None, trend_order: str = "invoice", grain: str = "line",
    visits: DataFrame | None = None,
) -> DataFrame:
    """Per active customer, the 13 features from history and ``churned``.

    ``cutoff`` defaults to the latest timestamp minus ``window_days``;
    ``horizon_end`` (default: no end) bounds the outcome period.
    ``trend_order`` orders invoices for the value trend: by invoice text
    (default) or ``"time"`` (first timestamp, then invoice text).
    ``grain`` is the unit of ``avg_order_value`` and ``avg_days_between``:
    ``"line"`` (default: mean line revenue, gaps between consecutive lines)
    or ``"invoice"`` (mean invoice revenue, gaps between consecutive invoices).
    ``visits`` is the ``visit_table`` of ``tx``, if it is at hand.
    """
    # The cutoff, invoices, gaps and later purchases all follow from the visits, far fewer rows than lines.
    if visits is None:
        visits = materialize(visit_table(tx))
    if cutoff is None:
        cutoff = churn_cutoff(visits, window_days)
    as_of = cutoff + dt.timedelta(days=1)
    in_history = F.col("invoice_ts") <= _ts(cutoff)
    history = visits.where(in_history)
    outcome_cond = F.col("invoice_ts") > _ts(cutoff)
    if horizon_end is not None:
        outcome_cond = outcome_cond & (F.col("invoice_ts") <= _ts(horizon_end))

    invoices = invoice_table(history)
    per = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("_money"),
        F.sum("lines").alias("_lines"),
        F.sum("units").alias("_units"),
        F.min("first_ts").alias("_first"),
        F.max("last_ts").alias("_last"),
        F.count_if(F.col("last_ts") >= _ts(cutoff - dt.timedelta(days=30))).alias("purchases_last_30d"),
        F.count_if(F.col("last_ts") >= _ts(cutoff - dt.timedelta(days=60))).alias("purchases_last_60d"),
    )
    active = per.where(F.col("_last") >= _ts(cutoff - dt.timedelta(days=lookback_days)))

    products = (
        tx.where(in_history & F.col("stock_code").isNotNull())
        .select("customer_id", "stock_code")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("unique_products"))
    )
    gaps = purchase_gaps(history)
    trend = value_trend(invoices, "first_ts" if trend_order == "time" else "invoice")
    bought_after = visits.where(outcome_cond).select("customer_id").distinct().withColumn("_after", F.lit(True))

    joined = (
        active.join(products, "customer_id", "left")
        .join(gaps, "customer_id", "left")
        .join(trend, "customer_id", "left")
        .join(bought_after, "customer_id", "left")
    )
    as_of_lit = _ts(as_of)
    lines = F.col("_lines") if grain == "line" else F.col("frequency")
    return joined.select(
        "customer_id",
        dates.whole_days("_last", as_of_lit).cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.bround("_money", 2).cast("double").alias("monetary"),
        round_half_even(F.col("_money").cast("double") / lines).alias("avg_order_value"),
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("long").alias("unique_products"),
        (F.col("_units").cast("double") / F.col("_lines")).alias("avg_quantity"),
        F.col("_units").cast("long").alias("total_items"),
        dates.whole_days("_first", as_of_lit).cast("long").alias("days_since_first"),
        F.when(lines > 1, F.col("_gap_days").cast("double") / (lines - 1)).otherwise(F.lit(0.0)).alias(
            "avg_days_between"
        ),
        F.col("purchases_last_30d").cast("long").alias("purchases_last_30d"),
        F.col("purchases_last_60d").cast("long").alias("purchases_last_60d"),
        (F.col("frequency") == 1).cast("int").alias("is_single_purchase"),
        F.coalesce(F.col("value_trend"), F.lit(0.0)).alias("value_trend"),
        F.when(F.col("_after").isNull(), 1).otherwise(0).cast("int").alias("churned"),
    )
