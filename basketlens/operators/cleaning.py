"""Cleaning of raw invoice lines into the transaction table.

Every customer analysis reads the clean lines: identified customers of the
home market, no returns, and quantity and price inside inclusive limits.
Outliers are dropped, not capped; returns are not netted against sales;
repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.rules import (
    CANCEL_PREFIX,
    HOME_COUNTRY,
    MAX_PRICE,
    MAX_QUANTITY,
    is_cancellation,
    valid_sale,
)
from basketlens.sources.tables import LINE_COLUMNS

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["no_customer", "other_country", "cancelled", "bad_quantity", "bad_price"]


def identified_customers(raw: DataFrame) -> DataFrame:
    """Lines with a customer number."""
    return raw.where(F.col("customer_id").isNotNull())


def filter_country(df: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Lines whose country equals ``country`` exactly (case and blanks count)."""
    return df.where(F.col("country") == F.lit(country))


def keep_condition(
    country: str | None = HOME_COUNTRY,
    prefix: str = CANCEL_PREFIX,
    max_quantity: int = MAX_QUANTITY,
    max_price: float = MAX_PRICE,
) -> Column:
    """True for lines that cleaning keeps (NULL counts as not kept);
    ``country=None`` keeps every country.

    Written as a conjunction of plain comparisons so that every part can be
    pushed into the Parquet reader as a row-group filter.
    """
    cond = F.col("customer_id").isNotNull()
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    not_cancelled = F.col("invoice").isNull() | ~F.col("invoice").startswith(prefix)
    return cond & not_cancelled & valid_sale("quantity", "price", max_quantity, max_price)


def with_revenue(df: DataFrame) -> DataFrame:
    """revenue = quantity * price, exact decimal, unrounded."""
    return df.withColumn("revenue", F.col("quantity") * F.col("price"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Year, month number, full English weekday and 'yyyy-MM' of invoice_ts."""
    return (
        df.withColumn("year", F.year("invoice_ts"))
        .withColumn("month", F.month("invoice_ts"))
        .withColumn("day_of_week", dates.weekday_name("invoice_ts"))
        .withColumn("year_month", dates.year_month("invoice_ts"))
    )


def clean_transactions(
    raw: DataFrame,
    country: str | None = HOME_COUNTRY,
    prefix: str = CANCEL_PREFIX,
    max_quantity: int = MAX_QUANTITY,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """The cleaned transaction table: the raw columns plus is_cancel, revenue
    and calendar columns, one row per kept input row.

    All conditions are plain comparisons on raw columns, so Catalyst pushes
    them into the Parquet scan.
    """
    kept = raw.where(keep_condition(country, prefix, max_quantity, max_price))
    out = kept.select(
        *[F.col(c) for c in LINE_COLUMNS],
        is_cancellation("invoice", prefix).alias("is_cancel"),
        (F.col("quantity") * F.col("price")).alias("revenue"),
    )
    return with_calendar(out)


def reject_reason(
    country: str = HOME_COUNTRY,
    prefix: str = CANCEL_PREFIX,
    max_quantity: int = MAX_QUANTITY,
    max_price: float = MAX_PRICE,
) -> Column:
    """The first cleaning rule a line fails, or NULL for a kept line."""
    q, p = F.col("quantity"), F.col("price")
    return (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(~F.coalesce(F.col("country") == F.lit(country), F.lit(False)), "other_country")
        .when(is_cancellation("invoice", prefix), "cancelled")
        .when(~F.coalesce((q > 0) & (q <= max_quantity), F.lit(False)), "bad_quantity")
        .when(~F.coalesce((p > 0) & (p <= F.lit(max_price)), F.lit(False)), "bad_price")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning removes, each with the first rule it fails."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """Lines and revenue (quantity * price) per rejection reason."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,4)").alias("revenue"),
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: raw, clean and removed counts, percent removed, and what the
    clean lines cover.  One pass over the raw lines with conditional
    aggregates."""
    keep = keep_condition()
    stats = raw.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(keep).alias("clean_records"),
        F.count_distinct(F.when(keep, F.col("customer_id"))).alias("unique_customers"),
        F.count_distinct(F.when(keep, F.col("invoice"))).alias("unique_invoices"),
        F.min(F.when(keep, F.col("invoice_ts"))).alias("date_min"),
        F.max(F.when(keep, F.col("invoice_ts"))).alias("date_max"),
        F.sum(F.when(keep, F.col("quantity") * F.col("price"))).alias("_revenue"),
    )
    removed = F.col("raw_records") - F.col("clean_records")
    return stats.select(
        "raw_records",
        "clean_records",
        removed.alias("records_removed"),
        (F.rint(F.try_divide(removed * 1000.0, F.col("raw_records"))) / 10.0).alias("pct_removed"),
        "unique_customers",
        "unique_invoices",
        "date_min",
        "date_max",
        F.bround(F.col("_revenue"), 2).cast("decimal(38,2)").alias("total_revenue"),
    )


def cancellation_rates(raw: DataFrame, country: str = HOME_COUNTRY, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Per identified home-market customer: distinct invoices, distinct
    returned invoices and their ratio (0 when none)."""
    lines = filter_country(identified_customers(raw), country)
    counts = lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(F.when(is_cancellation("invoice", prefix), F.col("invoice"))).alias(
            "cancelled_invoices"
        ),
    )
    return counts.select(
        "customer_id",
        "invoices",
        "cancelled_invoices",
        F.coalesce(
            F.try_divide(F.col("cancelled_invoices").cast("double"), F.col("invoices").cast("double")),
            F.lit(0.0),
        ).alias("cancel_rate"),
    )


def filter_dates(tx: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Clean lines whose calendar date lies in [start_date, end_date], both
    inclusive; either bound may be absent.

    The bounds are compared with the bare timestamp column (start midnight,
    and midnight after the end day) so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("invoice_ts") >= F.to_timestamp_ntz(F.lit(f"{start_date} 00:00:00")))
    if end_date is not None:
        end = F.timestamp_add("DAY", F.lit(1), F.to_timestamp_ntz(F.lit(f"{end_date} 00:00:00")))
        cond = cond & (F.col("invoice_ts") < end)
    return tx.where(cond)
