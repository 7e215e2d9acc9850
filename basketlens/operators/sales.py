"""Sales and cohort reports over clean lines.

All of them are aggregations keyed by month, weekday, invoice or customer.
Distinct counts per customer are planned by Spark as a two-level aggregate
(first by customer and the counted column), so a customer with a third of
all lines is pre-aggregated before the shuffle by customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.numbers import equal_width_bin, safe_ratio
from basketlens.operators.ordering import with_running


def sales_kpis(tx: DataFrame) -> DataFrame:
    """One row: lines, customers, revenue, invoices and mean invoice value."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.count_distinct("invoice").alias("unique_invoices"),
    )
    return agg.withColumn("avg_invoice_value", safe_ratio("total_revenue", "unique_invoices"))


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month with lines, ascending; empty months absent."""
    return (
        tx.groupBy("year_month")
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
        .orderBy("year_month")
    )


def orders_per_customer(tx: DataFrame) -> DataFrame:
    """Distinct invoices per customer."""
    return tx.groupBy("customer_id").agg(F.count_distinct("invoice").alias("orders"))


def order_frequency_distribution(tx: DataFrame, cap: int = 20) -> DataFrame:
    """Customers per number of orders, with counts above ``cap`` set to ``cap``."""
    capped = orders_per_customer(tx).select(F.least(F.col("orders"), F.lit(cap)).cast("long").alias("orders"))
    return capped.groupBy("orders").agg(F.count(F.lit(1)).alias("customers"))


def customer_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per customer."""
    return tx.groupBy("customer_id").agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))


def pareto_curve(
    df: DataFrame, value: str, value_pct: str, customer_pct: str = "cum_customer_pct"
) -> DataFrame:
    """Customers by ``value`` descending (ties by customer_id) with rank,
    cumulative percent of value and cumulative percent of customers.

    Ranks and running sums come from ``with_running``; total and count are a
    one-row aggregate broadcast to every row.
    """
    ranked = with_running(
        df,
        [F.col(value).desc(), F.col("customer_id").asc()],
        sums={"_cum": F.col(value)},
        position="rank",
    )
    totals = df.agg(F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(totals)).select(
        *df.columns,
        "rank",
        (F.lit(100.0) * F.col("_cum").cast("double") / F.col("_total").cast("double")).alias(value_pct),
        (F.lit(100.0) * F.col("rank") / F.col("_n")).alias(customer_pct),
    )


def revenue_concentration(tx: DataFrame) -> DataFrame:
    """Pareto curve of customer revenue."""
    return pareto_curve(customer_revenue(tx), "revenue", "cum_revenue_pct")


def weekday_dimension(spark) -> DataFrame:
    """Seven rows: day_index 1 (Monday) to 7 and the weekday's English name."""
    monday = F.to_date(F.lit("2024-01-01"))
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_index"),
        F.date_format(F.date_add(monday, (F.col("id") - 1).cast("int")), "EEEE").alias("day_of_week"),
    )


def weekday_revenue(tx: DataFrame) -> DataFrame:
    """Revenue by weekday, always seven rows from Monday; NULL for a day without sales."""
    per_day = tx.groupBy(dates.weekday_index("invoice_ts").alias("day_index")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    return (
        weekday_dimension(tx.sparkSession)
        .join(F.broadcast(per_day), "day_index", "left")
        .select("day_index", "day_of_week", "revenue")
        .orderBy("day_index")
    )


def active_months(tx: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month as ``cohort``.

    A customer has at most one row per calendar month, so the window by
    customer is bounded by the calendar, not by the customer's volume.
    """
    pairs = tx.select("customer_id", "year_month").distinct()
    return pairs.withColumn("cohort", F.min("year_month").over(Window.partitionBy("customer_id")))


def new_vs_returning(tx: DataFrame) -> DataFrame:
    """Distinct customers per month who buy for the first time or come back."""
    months = active_months(tx)
    kind = F.when(F.col("year_month") == F.col("cohort"), "New").otherwise("Returning")
    return months.groupBy("year_month", kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("customers"))


def invoice_totals(tx: DataFrame) -> DataFrame:
    """Revenue per invoice."""
    return tx.groupBy("invoice").agg(F.sum("revenue").alias("total"))


def order_value_distribution(tx: DataFrame, cap: float = 500.0, bins: int = 50) -> DataFrame:
    """Invoice totals capped at ``cap`` in ``bins`` equal-width bins."""
    width = float(cap) / bins
    x = F.least(F.col("total").cast("double"), F.lit(float(cap)))
    binned = invoice_totals(tx).select(equal_width_bin(x, 0.0, width, bins).alias("bin"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("invoices")).select(
        "bin",
        ((F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.col("bin") * F.lit(width)).alias("bin_high"),
        "invoices",
    )


def cohort_activity(tx: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase month and month offset."""
    months = active_months(tx)
    offset = dates.month_index_of_text("year_month") - dates.month_index_of_text("cohort")
    return months.groupBy("cohort", offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def cohort_retention(tx: DataFrame, cohorts: int = 12, periods: int = 12) -> DataFrame:
    """Percent of each of the earliest ``cohorts`` cohorts active at true
    month offsets 0 to ``periods - 1``; NULL where nobody bought."""
    activity = cohort_activity(tx).where(F.col("month_offset") < periods)
    # The earliest cohorts: one row per calendar month, so a tiny table.
    first = activity.select("cohort").distinct().orderBy("cohort").limit(cohorts)
    kept = activity.join(F.broadcast(first), "cohort")
    cells = [F.max(F.when(F.col("month_offset") == k, F.col("customers"))).alias(f"_c{k}") for k in range(periods)]
    wide = kept.groupBy("cohort").agg(*cells)
    size = F.col("_c0")
    return wide.select(
        "cohort",
        size.cast("long").alias("cohort_size"),
        *[(F.lit(100.0) * F.col(f"_c{k}") / size).alias(f"m{k}") for k in range(periods)],
    ).orderBy("cohort")


def approx_distinct_customers_monthly(tx: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers per month from a HyperLogLog++ sketch.

    Each task keeps a sketch of a few kilobytes per month, so the estimate
    costs no shuffle of customer ids however many there are.
    """
    return tx.groupBy("year_month").agg(
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("long").alias("customers_estimate")
    )


def approx_invoice_value_quantiles(
    tx: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of invoice totals; the rank error is at most
    N / ``accuracy``."""
    totals = invoice_totals(tx)
    agg = totals.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx(F.col("total").cast("double"), list(probs), accuracy).alias("_values"),
    )
    return agg.select(
        F.posexplode(F.col("_values")).alias("_i", "value"), "invoices"
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "invoices",
        "value",
    )


def sales_cube(tx: DataFrame) -> DataFrame:
    """Lines, invoices, customers and revenue by month, country and weekday, with all subtotals.

    A dimension that is summed over is NULL; the grand total has three NULLs.
    Lines are first brought down to one row per invoice, so the eight
    groupings read no more than that.
    """
    dimensions = ["year_month", "country", "day_of_week"]
    invoices = tx.groupBy(*dimensions, "invoice", "customer_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    return invoices.cube(*dimensions).agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
