"""Customer lifetime value: the run-rate estimate, the repeat-purchase
summary that feeds the purchase and spend models, value tiers and the
reports over a CLV table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.numbers import equal_width_bin, round_half_even
from basketlens.functions.rules import TIER_QUANTILES, TIERS, tier_of, tier_rank
from basketlens.operators.ordering import materialize
from basketlens.operators.quantiles import exact_percentiles
from basketlens.operators.sales import pareto_curve

HORIZON_DAYS = 180

RUN_RATE_COLUMNS = [
    "customer_id",
    "total_revenue",
    "order_count",
    "avg_order_value",
    "tenure_days",
    "daily_rate",
    "predicted_clv",
    "historical_clv",
    "clv_tier",
]


def tier_edges(df: DataFrame, column: str = "predicted_clv", cuts: Sequence[float] = TIER_QUANTILES) -> DataFrame:
    """One row with the exact interpolated quantile edges ``_e1``.. of ``column``."""
    return exact_percentiles(df, column, list(cuts), [f"_e{i + 1}" for i in range(len(cuts))])


def quantile_tiers(df: DataFrame, column: str = "predicted_clv", cuts: Sequence[float] = TIER_QUANTILES,
                   name: str = "clv_tier") -> DataFrame:
    """Bronze, Silver, Gold, Platinum at the interpolated quantiles ``cuts``.

    A value on an edge takes the lower tier; equal edges leave a tier empty
    rather than failing.
    """
    edges = tier_edges(df, column, cuts)
    return (
        df.crossJoin(F.broadcast(edges))
        .withColumn(name, tier_of(column, F.col("_e1"), F.col("_e2"), F.col("_e3")))
        .drop("_e1", "_e2", "_e3")
    )


def run_rate_clv(tx: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Run-rate lifetime value per customer (see ``run_rate_values``) with value tiers."""
    # The tier edges and the final rows both read the customer table.
    return quantile_tiers(materialize(run_rate_values(tx, horizon))).select(*RUN_RATE_COLUMNS)


def run_rate_values(tx: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Simple lifetime value per customer: revenue over tenure, projected
    ``horizon`` days.

    Tenure is whole days from the first purchase to the latest timestamp
    plus one day, at least 1.  One aggregation by customer; the reference
    date is a one-row aggregate of it, broadcast back.
    """
    per = tx.groupBy("customer_id").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("invoice").alias("order_count"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("invoice_ts").alias("_first"),
        F.max("invoice_ts").alias("_last"),
    )
    as_of = per.agg(dates.add_days(F.max("_last"), 1).alias("_as_of"))
    total = F.col("_rev").cast("double")
    tenure = F.greatest(dates.whole_days("_first", "_as_of"), F.lit(1)).cast("long")
    base = per.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        total.alias("total_revenue"),
        F.col("order_count").cast("long").alias("order_count"),
        (total / F.col("_lines")).alias("avg_order_value"),
        tenure.alias("tenure_days"),
    )
    base = base.withColumn("daily_rate", F.col("total_revenue") / F.col("tenure_days"))
    base = base.withColumn("predicted_clv", round_half_even(F.col("daily_rate") * horizon))
    return base.withColumn("historical_clv", round_half_even("total_revenue"))


def purchase_summary(tx: DataFrame) -> DataFrame:
    """Per customer on calendar days: frequency (purchase days - 1), recency
    (first to last purchase day), age (first purchase day to the latest date
    of all lines), mean revenue of the purchase days after the first (0 if
    none) and total revenue.

    Lines are first reduced to one row per (customer, day), so the second
    aggregation sees at most one row per calendar day per customer.
    """
    daily = tx.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum("revenue").alias("_day_rev"))
    # The latest date of all lines is read from the customers too, not from the lines again.
    per = materialize(daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("day").alias("_first"),
        F.max("day").alias("_lastday"),
        F.sum("_day_rev").alias("_total"),
        F.min_by("_day_rev", "day").alias("_first_rev"),
    ))
    end = per.agg(F.max("_lastday").alias("_end"))
    freq = (F.col("_days") - 1).cast("long")
    return per.crossJoin(F.broadcast(end)).select(
        "customer_id",
        freq.alias("frequency"),
        F.datediff("_lastday", "_first").cast("double").alias("recency"),
        F.datediff("_end", "_first").cast("double").alias("age"),
        F.when(freq > 0, (F.col("_total") - F.col("_first_rev")).cast("double") / freq)
        .otherwise(F.lit(0.0))
        .alias("monetary_value"),
        F.col("_total").cast("decimal(38,4)").alias("total_revenue"),
    )


def repeat_customers(summary: DataFrame) -> DataFrame:
    """Customers with at least one repeat purchase day and positive repeat spend."""
    return summary.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))


def holdout_comparison(known: DataFrame, later: DataFrame, model: DataFrame | None, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Predicted and actual purchase days and value of repeat customers, by frequency.

    Both methods see ``known`` lines only; ``later`` lines are what happened.
    ``model`` holds the purchase and spend models' values; without it their
    columns are NULL.
    """
    customers = repeat_customers(purchase_summary(known)).select("customer_id", "frequency")
    if model is None:
        predicted = customers.select("customer_id", *(F.lit(None).cast("double").alias(c) for c in ("predicted_purchases", "model_clv")))
    else:
        predicted = model.select("customer_id", "predicted_purchases", F.col("predicted_clv").alias("model_clv"))
    run_rate = run_rate_values(known, horizon).select("customer_id", F.col("predicted_clv").alias("run_rate_clv"))
    # One row for each customer and day first, as a few customers have most lines.
    daily = later.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum("revenue").alias("revenue"))
    actual = daily.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    joined = customers.join(predicted, "customer_id").join(run_rate, "customer_id").join(actual, "customer_id", "left")
    return joined.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("predicted_purchases").alias("predicted_purchases"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("actual_purchases"),
        # Expected spend depends on the frequency, so it is undefined for all customers of a row or for none.
        F.sum("model_clv").alias("model_value"),
        F.sum("run_rate_clv").alias("run_rate_value"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("actual_value"),
    )


def clv_kpis(clv: DataFrame) -> DataFrame:
    """One row: customers, mean, median and total predicted value."""
    med = exact_percentiles(clv, "predicted_clv", [0.5], ["median_clv"])
    agg = clv.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_clv").alias("mean_clv"),
        F.sum("predicted_clv").alias("total_clv"),
    )
    return agg.crossJoin(med).select("customers", "mean_clv", "median_clv", "total_clv")


def clv_distribution(clv: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of predicted value in ``bins`` equal bins from its min to max."""
    rng = clv.agg(F.min("predicted_clv").alias("_lo"), F.max("predicted_clv").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = clv.crossJoin(F.broadcast(rng)).select(
        equal_width_bin("predicted_clv", F.col("_lo"), width, bins).alias("bin"), "_lo", "_hi"
    )
    counts = binned.groupBy("bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("customers"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        "customers",
    )


def tier_floors(clv: DataFrame) -> DataFrame:
    """Lowest predicted value in each non-empty tier above Bronze."""
    return (
        clv.where(F.col("clv_tier").isin("Silver", "Gold", "Platinum"))
        .groupBy("clv_tier")
        .agg(F.min("predicted_clv").alias("floor_clv"))
    )


def clv_concentration(clv: DataFrame, target: float = 80.0) -> DataFrame:
    """Pareto curve of predicted value, plus the customer percent at the
    first rank whose cumulative value share reaches ``target`` (50 if none)."""
    curve = pareto_curve(clv.select("customer_id", "predicted_clv"), "predicted_clv", "cum_value_pct")
    hit = curve.agg(
        F.coalesce(F.min_by("cum_customer_pct", F.when(F.col("cum_value_pct") >= target, F.col("rank"))),
                   F.lit(50.0)).alias("target_customer_pct")
    )
    return curve.crossJoin(F.broadcast(hit))


def tier_summary(clv: DataFrame, dense: bool = False) -> DataFrame:
    """Customers, mean and total value and customer share per tier, Platinum first."""
    n = clv.agg(F.count(F.lit(1)).alias("_n"))
    per = clv.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_clv").alias("mean_clv"),
        F.sum("predicted_clv").alias("total_clv"),
    )
    if dense:
        tiers = clv.sparkSession.createDataFrame([(t,) for t in TIERS], "clv_tier string")
        per = tiers.join(per, "clv_tier", "left").fillna({"customers": 0})
    return (
        per.crossJoin(F.broadcast(n))
        .select(
            "clv_tier",
            tier_rank("clv_tier").alias("tier_rank"),
            F.col("customers").cast("long").alias("customers"),
            "mean_clv",
            "total_clv",
            (F.lit(100.0) * F.col("customers") / F.col("_n")).alias("share_pct"),
        )
        .orderBy("tier_rank")
    )


def acquisition_economics(clv: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per tier and distinct acquisition cost: value-to-cost ratio, whether
    mean value exceeds the cost, and the margin.  The cost grid is a fixed
    lookup of a few hundred rows, reduced to its distinct costs and broadcast."""
    means = clv.groupBy("clv_tier").agg(F.avg("predicted_clv").alias("mean_clv"))
    costs = scenarios.select("acquisition_cost").distinct()
    cost = F.col("acquisition_cost").cast("double")
    return means.crossJoin(F.broadcast(costs)).select(
        "clv_tier",
        "acquisition_cost",
        "mean_clv",
        round_half_even(F.col("mean_clv") / cost, 1).alias("clv_to_cac"),
        (F.col("mean_clv") > cost).alias("profitable"),
        round_half_even(F.col("mean_clv") - cost, 2).alias("margin"),
    )


def cohort_value(tx: DataFrame, clv: DataFrame) -> DataFrame:
    """Predicted and historical value per acquisition cohort month."""
    cohorts = tx.groupBy("customer_id").agg(F.min("year_month").alias("cohort"))
    joined = clv.join(cohorts, "customer_id")
    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_clv").alias("mean_clv"),
        F.sum("predicted_clv").alias("total_clv"),
        F.sum("total_revenue").alias("historical_revenue"),
        F.count_if(F.col("clv_tier") == "Platinum").alias("platinum_customers"),
    )


def approx_tiers(df: DataFrame, column: str = "predicted_clv", cuts: Sequence[float] = TIER_QUANTILES,
                 accuracy: int = 10000) -> DataFrame:
    """Value tiers from ``percentile_approx`` edges (rank error <= N / accuracy).

    Each task keeps a bounded quantile summary, so the edges cost one
    aggregation with no sort, for customer counts too large for exact
    percentiles.
    """
    edges = df.agg(F.percentile_approx(F.col(column), list(cuts), accuracy).alias("_e"))
    e = [F.col("_e")[i] for i in range(len(cuts))]
    return df.crossJoin(F.broadcast(edges)).withColumn("clv_tier", tier_of(column, *e)).drop("_e")
