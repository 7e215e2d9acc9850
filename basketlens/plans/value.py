"""Lifetime value jobs: run-rate value and its reports, the repeat-purchase
summary, approximate tiers and cohort value."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.numbers import round_half_even
from basketlens.operators import clv
from basketlens.operators import purchase_models as pm
from basketlens.operators.ordering import materialize
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines
from basketlens.session import work_folder
from basketlens.sources import tables
from basketlens.sources.sinks import export_csv, write_table

log = logging.getLogger(__name__)

# Default model parameters for the expectation queries (a fit on the
# reference scale-0.01 retail data): BG/NBD r, alpha, a, b and Gamma-Gamma p, q, v.
BGNBD_DEFAULTS = {"r": 3.1418, "alpha": 828.3, "a": 0.12758, "b": 1.2933}
GAMMA_GAMMA_DEFAULTS = {"p": 2.5731, "q": 0.12743, "v": 2.5209}

CLV_EXPORT_COLUMNS = [
    "customer_id",
    "frequency",
    "recency",
    "age",
    "monetary_value",
    "predicted_purchases",
    "predicted_avg_value",
    "predicted_clv",
    "historical_clv",
    "clv_tier",
    "clv_method",
]


def run_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    return clv.run_rate_clv(clean_lines(spark, folder))


def run_rate_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue run rate over tenure projected 180 days, with value tiers."""
    return run_rate_table(spark, folder)


def purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer repeat-purchase summary on calendar days."""
    return clv.purchase_summary(clean_lines(spark, folder))


def clv_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return clv.clv_kpis(run_rate_table(spark, folder))


def clv_distribution(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return clv.clv_distribution(run_rate_table(spark, folder), bins)


def tier_floors(spark: SparkSession, folder: str) -> DataFrame:
    return clv.tier_floors(run_rate_table(spark, folder))


def clv_concentration(spark: SparkSession, folder: str, target: float = 80.0) -> DataFrame:
    return clv.clv_concentration(run_rate_table(spark, folder), target)


def tier_summary(spark: SparkSession, folder: str, dense: bool = False) -> DataFrame:
    return clv.tier_summary(run_rate_table(spark, folder), dense)


def acquisition_economics(spark: SparkSession, folder: str) -> DataFrame:
    return clv.acquisition_economics(run_rate_table(spark, folder), tables.cost_scenarios(spark, folder))


def cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    tx = clean_lines(spark, folder)
    return clv.cohort_value(tx, clv.run_rate_clv(tx))


def approx_clv_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Run-rate value tiers from approximate percentile edges."""
    base = materialize(clv.run_rate_values(clean_lines(spark, folder)).select("customer_id", "predicted_clv"))
    return clv.approx_tiers(base).select("customer_id", "predicted_clv", "clv_tier")


def repeat_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase summary of repeat customers (frequency > 0, repeat spend > 0)."""
    return clv.repeat_customers(purchase_summary(spark, folder))


def fit_bgnbd(spark: SparkSession, folder: str, penalizer: float = pm.PENALIZER) -> DataFrame:
    """Fit the BG/NBD repeat-purchase model to repeat customers; one row."""
    res = pm.fit_bgnbd(repeat_summary(spark, folder), penalizer)
    p = res.params
    return spark.createDataFrame(
        [(p["r"], p["alpha"], p["a"], p["b"], res.customers, res.objective, res.converged)],
        "r double, alpha double, a double, b double, customers bigint, objective double, converged boolean",
    )


def fit_gamma_gamma(spark: SparkSession, folder: str, penalizer: float = pm.PENALIZER) -> DataFrame:
    """Fit the Gamma-Gamma spend model to repeat customers; one row."""
    res = pm.fit_gamma_gamma(repeat_summary(spark, folder), penalizer)
    p = res.params
    return spark.createDataFrame(
        [(p["p"], p["q"], p["v"], res.customers, res.objective, res.converged)],
        "p double, q double, v double, customers bigint, objective double, converged boolean",
    )


def expected_purchases(spark: SparkSession, folder: str, params: dict | None = None,
                       horizon: float = clv.HORIZON_DAYS) -> DataFrame:
    """Expected purchase days of each repeat customer in the next 180 days."""
    p = params or BGNBD_DEFAULTS
    return repeat_summary(spark, folder).select(
        "customer_id", "frequency", "recency", "age",
        pm.expected_purchases(p["r"], p["alpha"], p["a"], p["b"], horizon).alias("expected_purchases"),
    )


def expected_order_value(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Expected spend per purchase day of each repeat customer."""
    p = params or GAMMA_GAMMA_DEFAULTS
    return repeat_summary(spark, folder).select(
        "customer_id", "frequency", "monetary_value",
        pm.expected_order_value(p["p"], p["q"], p["v"]).alias("expected_value"),
    )


def model_values(tx: DataFrame, horizon: float = clv.HORIZON_DAYS,
                 penalizer: float = pm.PENALIZER) -> tuple[DataFrame | None, str]:
    """Model-based value of repeat customers, without tiers, or (None, reason)
    when the models cannot be used."""
    # Both fits and the final rows read the repeat customers: compute them once.
    repeat = materialize(clv.repeat_customers(clv.purchase_summary(tx)))
    if repeat.limit(1).count() == 0:
        return None, "no repeat customers"
    try:
        bg = pm.fit_bgnbd(repeat, penalizer)
        gg = pm.fit_gamma_gamma(repeat, penalizer)
    except (ValueError, ArithmeticError) as err:
        return None, f"fit failed: {err}"
    if not (bg.converged and gg.converged):
        return None, "fit failed: the optimiser did not converge"
    values = list(bg.params.values()) + list(gg.params.values()) + [bg.objective, gg.objective]
    if not all(math.isfinite(v) for v in values):
        return None, "fit failed: non-finite parameters"
    b, g = bg.params, gg.params
    model = repeat.select(
        "customer_id", "frequency", "recency", "age", "monetary_value", "total_revenue",
        pm.expected_purchases(b["r"], b["alpha"], b["a"], b["b"], horizon).alias("predicted_purchases"),
        pm.expected_order_value(g["p"], g["q"], g["v"]).alias("predicted_avg_value"),
    )
    # Where p x + q <= 1 there is no expected spend, and so no value and no tier.
    model = model.withColumn(
        "predicted_clv", round_half_even(F.col("predicted_purchases") * F.col("predicted_avg_value"))
    ).withColumn("historical_clv", F.col("total_revenue").cast("double"))
    return model, "model"


def model_clv_table(tx: DataFrame, horizon: float = clv.HORIZON_DAYS,
                    penalizer: float = pm.PENALIZER) -> tuple[DataFrame | None, str]:
    """Model-based value of repeat customers with value tiers, or (None, reason)."""
    model, method = model_values(tx, horizon, penalizer)
    # Tiers read the values twice, and their series takes longer than all else that is done for a customer.
    return (None if model is None else clv.quantile_tiers(materialize(model))), method


def clv_table(tx: DataFrame) -> tuple[DataFrame, str]:
    """CLV per customer with the model method, falling back to the run rate.

    ``tx`` holds the clean lines or their visit table; both give the same values.
    """
    model, reason = model_clv_table(tx)
    if model is not None:
        log.info("clv: BG/NBD and Gamma-Gamma models fitted; method model")
        return model.withColumn("clv_method", F.lit("model")).select(*CLV_EXPORT_COLUMNS), "model"
    log.warning("clv: falling back to the run rate (%s)", reason)
    rr = clv.run_rate_clv(tx)
    null = F.lit(None)
    out = rr.select(
        "customer_id",
        null.cast("long").alias("frequency"),
        null.cast("double").alias("recency"),
        null.cast("double").alias("age"),
        null.cast("double").alias("monetary_value"),
        null.cast("double").alias("predicted_purchases"),
        null.cast("double").alias("predicted_avg_value"),
        "predicted_clv",
        "historical_clv",
        "clv_tier",
        F.lit("run_rate").alias("clv_method"),
    )
    return out, "run_rate"


def clv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Estimate each customer's 180-day value with the purchase and spend
    models (run rate as fallback), assign tiers, write the table and a CSV."""
    base = out or work_folder(spark, "clv_export")
    table, _ = clv_table(clean_lines(spark, folder))
    written = write_table(table, f"{base}/table")
    export_csv(written, f"{base}/csv")
    return written


def clv_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, and mean value under each method, per pair of model-based
    and run-rate tiers of repeat customers."""
    tx = clean_lines(spark, folder)
    model, reason = model_clv_table(tx)
    if model is None:
        raise ValueError(f"the model method cannot run: {reason}")
    rr = clv.run_rate_clv(tx)
    joined = model.select("customer_id", F.col("clv_tier").alias("model_tier"),
                          F.col("predicted_clv").alias("_m")).join(
        rr.select("customer_id", F.col("clv_tier").alias("run_rate_tier"), F.col("predicted_clv").alias("_r")),
        "customer_id",
    )
    return joined.groupBy("model_tier", "run_rate_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("_m").alias("mean_model_clv"),
        F.avg("_r").alias("mean_run_rate_clv"),
    )


def clv_holdout_validation(spark: SparkSession, folder: str, days: int = clv.HORIZON_DAYS) -> DataFrame:
    """Hold back the last ``days`` days, predict them with both value methods,
    and compare with what customers then bought, by purchase frequency."""
    tx = clean_lines(spark, folder)
    end = tx.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    held_back = F.to_date("invoice_ts") > F.date_sub(F.lit(end).cast("date"), days)
    known = tx.where(~held_back)
    model, reason = model_values(known, days)
    log.info("clv hold-out: %s", "both fits converged" if model is not None else f"no model values ({reason})")
    return clv.holdout_comparison(known, tx.where(held_back), model, days)


# Run-rate value in DuckDB, as the named CTE ``rr``.
RUN_RATE_CTE_SQL = f"""{CLEAN_LINES_SQL},
rr_per AS (
  SELECT customer_id, sum(revenue) AS rev, count(DISTINCT invoice) AS order_count, count(*) AS lines,
         min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
  FROM clean GROUP BY customer_id),
rr_ref AS (SELECT max(last_ts) + INTERVAL 1 DAY AS as_of FROM rr_per),
rr_b AS (
  SELECT customer_id, rev::DOUBLE AS total_revenue, CAST(order_count AS BIGINT) AS order_count,
         rev::DOUBLE / lines AS avg_order_value,
         CAST(greatest(date_diff('second', first_ts, as_of) // 86400, 1) AS BIGINT) AS tenure_days
  FROM rr_per, rr_ref),
rr_c AS (
  SELECT *, total_revenue / tenure_days AS daily_rate,
         round_even(total_revenue / tenure_days * 180 * 100, 0) / 100 AS predicted_clv,
         round_even(total_revenue * 100, 0) / 100 AS historical_clv
  FROM rr_b),
rr_e AS (SELECT quantile_cont(predicted_clv, 0.4) AS e1, quantile_cont(predicted_clv, 0.7) AS e2,
                quantile_cont(predicted_clv, 0.9) AS e3 FROM rr_c),
rr AS (
  SELECT customer_id, total_revenue, order_count, avg_order_value, tenure_days, daily_rate, predicted_clv,
         historical_clv,
         CASE WHEN predicted_clv <= e1 THEN 'Bronze' WHEN predicted_clv <= e2 THEN 'Silver'
              WHEN predicted_clv <= e3 THEN 'Gold' ELSE 'Platinum' END AS clv_tier
  FROM rr_c, rr_e)"""

RUN_RATE_CLV_SQL = f"WITH {RUN_RATE_CTE_SQL} SELECT * FROM rr"

PURCHASE_SUMMARY_SQL = f"""WITH {CLEAN_LINES_SQL},
daily AS (SELECT customer_id, CAST(invoice_ts AS DATE) AS day, sum(revenue) AS rev FROM clean GROUP BY 1, 2),
per AS (SELECT customer_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day, sum(rev) AS total,
               arg_min(rev, day) AS first_rev FROM daily GROUP BY 1),
e AS (SELECT max(last_day) AS end_day FROM per)
SELECT customer_id, CAST(days - 1 AS BIGINT) AS frequency, CAST(last_day - first_day AS DOUBLE) AS recency,
       CAST(end_day - first_day AS DOUBLE) AS age,
       CASE WHEN days > 1 THEN (total - first_rev)::DOUBLE / (days - 1) ELSE 0.0 END AS monetary_value,
       CAST(total AS DECIMAL(38,4)) AS total_revenue
FROM per, e"""

# The hold-out comparison without the columns of the fitted models.
CLV_HOLDOUT_ACTUALS_SQL = f"""WITH {CLEAN_LINES_SQL},
dated AS (SELECT *, CAST(invoice_ts AS DATE) AS day, max(CAST(invoice_ts AS DATE)) OVER () - 180 AS cut FROM clean),
daily AS (SELECT customer_id, day, sum(revenue) AS rev FROM dated WHERE day <= cut GROUP BY 1, 2),
summary AS (SELECT customer_id, count(*) - 1 AS frequency, sum(rev) > arg_min(rev, day) AS spent FROM daily GROUP BY 1),
rate AS (
  SELECT customer_id, sum(revenue)::DOUBLE / greatest(date_diff('second', min(invoice_ts), latest + INTERVAL 1 DAY) // 86400, 1) AS daily_rate
  FROM (SELECT *, max(invoice_ts) OVER () AS latest FROM dated WHERE day <= cut) GROUP BY customer_id, latest),
actual AS (SELECT customer_id, count(DISTINCT day) AS days, sum(revenue) AS revenue FROM dated WHERE day > cut GROUP BY 1)
SELECT frequency, count(*) AS customers, CAST(coalesce(sum(days), 0) AS BIGINT) AS actual_purchases,
       sum(round_even(daily_rate * 180 * 100, 0) / 100) AS run_rate_value,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS actual_value
FROM summary JOIN rate USING (customer_id) LEFT JOIN actual USING (customer_id) WHERE frequency > 0 AND spent GROUP BY 1"""

CLV_KPIS_SQL = f"""WITH {RUN_RATE_CTE_SQL}
SELECT count(*) AS customers, avg(predicted_clv) AS mean_clv, quantile_cont(predicted_clv, 0.5) AS median_clv,
       sum(predicted_clv) AS total_clv FROM rr"""

CLV_DISTRIBUTION_SQL = f"""WITH {RUN_RATE_CTE_SQL},
r AS (SELECT min(predicted_clv) AS lo, max(predicted_clv) AS hi FROM rr),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((predicted_clv - lo) / ((hi - lo) / 50.0)) + 1, 50) END
                 AS INTEGER) AS bin, lo, hi FROM rr, r)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 50.0) AS bin_low, lo + bin * ((hi - lo) / 50.0) AS bin_high,
       count(*) AS customers
FROM b GROUP BY bin, lo, hi"""

TIER_FLOORS_SQL = f"""WITH {RUN_RATE_CTE_SQL}
SELECT clv_tier, min(predicted_clv) AS floor_clv FROM rr WHERE clv_tier <> 'Bronze' GROUP BY clv_tier"""

CLV_CONCENTRATION_SQL = f"""WITH {RUN_RATE_CTE_SQL},
c AS (
  SELECT customer_id, predicted_clv, row_number() OVER (ORDER BY predicted_clv DESC, customer_id) AS rank,
         100.0 * sum(predicted_clv) OVER (ORDER BY predicted_clv DESC, customer_id ROWS UNBOUNDED PRECEDING)
           / sum(predicted_clv) OVER () AS cum_value_pct,
         100.0 * row_number() OVER (ORDER BY predicted_clv DESC, customer_id) / count(*) OVER ()
           AS cum_customer_pct
  FROM rr)
SELECT c.*, coalesce((SELECT arg_min(cum_customer_pct, rank) FROM c WHERE cum_value_pct >= 80), 50.0)
         AS target_customer_pct
FROM c"""

TIER_SUMMARY_SQL = f"""WITH {RUN_RATE_CTE_SQL}
SELECT clv_tier,
       CAST(CASE clv_tier WHEN 'Platinum' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 3 ELSE 4 END AS INTEGER)
         AS tier_rank,
       count(*) AS customers, avg(predicted_clv) AS mean_clv, sum(predicted_clv) AS total_clv,
       100.0 * count(*) / (SELECT count(*) FROM rr) AS share_pct
FROM rr GROUP BY clv_tier ORDER BY tier_rank"""

ACQUISITION_ECONOMICS_SQL = f"""WITH {RUN_RATE_CTE_SQL},
m AS (SELECT clv_tier, avg(predicted_clv) AS mean_clv FROM rr GROUP BY clv_tier),
c AS (SELECT DISTINCT acquisition_cost FROM cost_scenarios)
SELECT clv_tier, acquisition_cost, mean_clv,
       round_even(mean_clv / acquisition_cost::DOUBLE * 10, 0) / 10 AS clv_to_cac,
       mean_clv > acquisition_cost::DOUBLE AS profitable,
       round_even((mean_clv - acquisition_cost::DOUBLE) * 100, 0) / 100 AS margin
FROM m, c"""

COHORT_VALUE_SQL = f"""WITH {RUN_RATE_CTE_SQL},
co AS (SELECT customer_id, min(year_month) AS cohort FROM clean GROUP BY customer_id)
SELECT cohort, count(*) AS customers, avg(predicted_clv) AS mean_clv, sum(predicted_clv) AS total_clv,
       sum(total_revenue) AS historical_revenue, count(*) FILTER (WHERE clv_tier = 'Platinum') AS platinum_customers
FROM rr JOIN co USING (customer_id) GROUP BY cohort"""


EXPECTED_ORDER_VALUE_SQL = f"""WITH ps AS ({PURCHASE_SUMMARY_SQL})
SELECT customer_id, frequency, monetary_value,
       CASE WHEN 2.5731 * frequency + 0.12743 - 1 > 0
            THEN 2.5731 * (2.5209 + frequency * monetary_value) / (2.5731 * frequency + 0.12743 - 1) END
         AS expected_value
FROM ps WHERE frequency > 0 AND monetary_value > 0"""
