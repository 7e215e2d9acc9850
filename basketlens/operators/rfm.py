"""RFM segmentation: recency, frequency and monetary value per customer,
quartile scores and named segments, and the reports over them.

One shuffle by customer builds the metrics.  Scores come from three small
cut tables (``quantiles.quartile_cuts``), so no window ever orders all
customers in one task and no join goes back from the value tables to the
customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.rules import segment_of
from basketlens.operators.ordering import materialize
from basketlens.operators.quantiles import attach, quartile_cuts, quartile_score

RFM_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "segment",
]


def rfm_metrics(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer (within each ``by`` group): recency in whole days from the
    last purchase to ``as_of``, distinct invoices, and revenue to 2 decimals.

    ``as_of`` is the latest timestamp of all lines plus one day, so recency is
    at least 1.  It is derived from the customer table itself, which is kept,
    as scores and the final table read the metrics again.
    """
    by = list(by)
    per_customer = materialize(tx.groupBy(*by, "customer_id").agg(
        F.max("invoice_ts").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("_revenue"),
    ))
    as_of = per_customer.agg(dates.add_days(F.max("_last"), 1).alias("_as_of"))
    return per_customer.crossJoin(F.broadcast(as_of)).select(
        *by,
        "customer_id",
        dates.whole_days("_last", "_as_of").cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.bround("_revenue", 2).cast("decimal(38,2)").alias("monetary"),
    )


def rfm_scores(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Quartile scores of frequency and monetary, reversed for recency, and
    the three digits as ``rfm_score``; ranks are taken within each group.

    The three metrics are stacked into one long table so a single ranking
    pass serves all of them, then the nine cut values are pivoted into one
    row per group and attached.
    """
    by = list(by)
    long = metrics.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("decimal(38,2)").alias("value"))
                    for name in ("recency", "frequency", "monetary")
                ]
            )
        ).alias("_m"),
    ).select(*by, "_m.metric", "_m.value")
    cuts = quartile_cuts(long, "value", "_c", [*by, "metric"])
    wide = cuts.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("metric") == name, F.col(f"_c{k}"))).alias(f"_c{name[0]}{k}")
            for name in ("recency", "frequency", "monetary")
            for k in (1, 2, 3)
        ]
    )
    scored = attach(metrics, wide, by).select(
        *metrics.columns,
        (5 - quartile_score(F.col("recency").cast("decimal(38,2)"), "_cr")).alias("recency_score"),
        quartile_score(F.col("frequency").cast("decimal(38,2)"), "_cf").alias("frequency_score"),
        quartile_score("monetary", "_cm").alias("monetary_score"),
    )
    return scored.withColumn(
        "rfm_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Seven named segments from the scores; the first matching rule wins."""
    return scores.withColumn("segment", segment_of("recency_score", "frequency_score", "monetary_score"))


def compute_rfm(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Metrics, scores and segment per customer, in the RFM table layout."""
    out = rfm_segments(rfm_scores(rfm_metrics(tx, by), by))
    return out.select(*by, *RFM_COLUMNS)


def filter_segments(rfm: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Keep the chosen segments; ``None`` keeps all."""
    if segments is None:
        return rfm
    return rfm.where(F.col("segment").isin(list(segments)))


def rfm_kpis(rfm: DataFrame) -> DataFrame:
    """One row: customers and the mean recency, frequency and monetary value."""
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
    )


def segment_sizes(rfm: DataFrame) -> DataFrame:
    """Customers per present segment, largest first, ties by name."""
    return (
        rfm.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment").asc())
    )


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Monetary sum per segment and its percent share of the total.

    The share needs the grand total; the window runs over the per-segment
    rows, at most seven.
    """
    per = rfm.groupBy("segment").agg(F.sum("monetary").cast("decimal(38,2)").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select(
        "segment",
        "revenue",
        (F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double")).alias("share_pct"),
    )


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per segment, as long rows."""
    means = rfm.groupBy("segment").agg(
        F.avg(F.col("recency").cast("double")).alias("recency"),
        F.avg(F.col("frequency").cast("double")).alias("frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("monetary"),
    )
    return means.unpivot("segment", ["recency", "frequency", "monetary"], "metric", "value")


def campaign_playbook(rfm: DataFrame, playbook: DataFrame) -> DataFrame:
    """The ordered recommendations of each present segment, with its size.

    The playbook is a fixed lookup of a few dozen rows, so it is broadcast.
    """
    sizes = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    actions = playbook.where(F.col("scope") == "segment").select(
        F.col("label").alias("segment"), "position", "action"
    )
    return sizes.join(F.broadcast(actions), "segment").select("segment", "position", "action", "customers")


def customer_playbook_actions(rfm: DataFrame, playbook: DataFrame) -> DataFrame:
    """Per customer, the segment's action texts ordered by position (empty
    when the segment has none), for a CRM load."""
    lists = (
        playbook.where(F.col("scope") == "segment")
        .groupBy(F.col("label").alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "action"))).alias("_steps"))
        .select("segment", F.transform("_steps", lambda s: s["action"]).alias("actions"))
    )
    return rfm.join(F.broadcast(lists), "segment", "left").select(
        "customer_id",
        "segment",
        "rfm_score",
        F.coalesce(F.col("actions"), F.array().cast("array<string>")).alias("actions"),
    )


def monthly_snapshots(tx: DataFrame) -> DataFrame:
    """RFM metrics of every month-end snapshot of the history.

    The snapshot of month M covers the lines before the first day of the
    month after M; its reference date is that subset's latest timestamp plus
    one day.  Rows are (year_month, customer_id, recency, frequency,
    monetary) for every customer who bought in or before M.

    Customers are expanded over the snapshot months after their first
    purchase (a literal list bounded by the calendar), monthly aggregates
    are accumulated with a window per customer over at most that many rows,
    and distinct invoices are counted once, in the month they first appear.
    """
    months = [r[0] for r in tx.select("year_month").distinct().orderBy("year_month").collect()]
    monthly = tx.groupBy("customer_id", "year_month").agg(
        F.max("invoice_ts").alias("_last"), F.sum("revenue").alias("_rev")
    )
    first_seen = tx.groupBy("customer_id", "invoice").agg(F.min("year_month").alias("year_month"))
    new_invoices = first_seen.groupBy("customer_id", "year_month").agg(F.count(F.lit(1)).alias("_new"))
    firsts = monthly.groupBy("customer_id").agg(F.min("year_month").alias("_first"))
    month_array = F.array(*[F.lit(m) for m in months])
    grid = firsts.select(
        "customer_id", F.explode(F.filter(month_array, lambda m: m >= F.col("_first"))).alias("year_month")
    )
    filled = grid.join(monthly, ["customer_id", "year_month"], "left").join(
        new_invoices, ["customer_id", "year_month"], "left"
    )
    upto = Window.partitionBy("customer_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        "year_month",
        "customer_id",
        F.max("_last").over(upto).alias("_last"),
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(upto).alias("frequency"),
        F.sum("_rev").over(upto).alias("_revenue"),
    )
    as_of = cum.groupBy("year_month").agg(dates.add_days(F.max("_last"), 1).alias("_as_of"))
    # One row per calendar month of the history.
    return cum.join(F.broadcast(as_of), "year_month").select(
        "year_month",
        "customer_id",
        dates.whole_days("_last", "_as_of").cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.bround("_revenue", 2).cast("decimal(38,2)").alias("monetary"),
    )


def segment_migration(tx: DataFrame) -> DataFrame:
    """Customers moving between segments from each month's snapshot to the
    previous month with lines ('New' when absent there)."""
    # Scores, both sides of the join and the list of months read the snapshots.
    snaps = materialize(monthly_snapshots(tx))
    segs = rfm_segments(rfm_scores(snaps, by=["year_month"])).select("year_month", "customer_id", "segment")
    months = [r[0] for r in snaps.select("year_month").distinct().orderBy("year_month").collect()]
    pairs = snaps.sparkSession.createDataFrame(list(zip(months[1:], months[:-1])), "year_month string, _prev string")
    current = segs.join(F.broadcast(pairs), "year_month")
    before = segs.select(F.col("year_month").alias("_prev"), "customer_id", F.col("segment").alias("from_segment"))
    moved = current.join(before, ["_prev", "customer_id"], "left")
    return moved.groupBy(
        "year_month", F.coalesce(F.col("from_segment"), F.lit("New")).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))
