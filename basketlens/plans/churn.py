"""Churn jobs: features and labels at a cutoff, the split, the feature
matrix, forced labels, the trained models and their scored export, and a
backtest of the churn label over monthly cutoffs."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.operators import churn_features as cf
from basketlens.operators import churn_models, evaluation
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines
from basketlens.session import checkpoint_root
from basketlens.sources import tables
from basketlens.sources.sinks import export_csv, input_fingerprint, table_exists

log = logging.getLogger(__name__)


def churn_features(spark: SparkSession, folder: str, window_days: int = 90, lookback_days: int = 180,
                   visits: DataFrame | None = None) -> DataFrame:
    """Per active customer, 13 behaviour features before the cutoff and the churn label."""
    return cf.churn_features(clean_lines(spark, folder), window_days, lookback_days, visits=visits)


def churn_train_test_split(spark: SparkSession, folder: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """The churn population split 75/25 into training and test customers, per class."""
    return evaluation.stratified_split(churn_features(spark, folder), test_size, seed)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 churn features per customer as one ordered vector, with the label."""
    return evaluation.feature_matrix(churn_features(spark, folder))


def relabel_single_class(spark: SparkSession, folder: str) -> DataFrame:
    """Forced churn labels for the longest-inactive customers when nobody churned."""
    return evaluation.relabel_single_class(churn_features(spark, folder))


def model_folder(spark: SparkSession, folder: str, **params) -> str:
    """Stable folder for the churn models trained on ``folder`` with ``params``."""
    key = input_fingerprint(spark, [tables.table_path(folder, "invoice_lines")])
    tag = "-".join(f"{k}{v}" for k, v in sorted(params.items()))
    return f"{checkpoint_root(spark)}/basketlens/churn_models/{key}-{tag}"


def train_and_score(
    spark: SparkSession, folder: str, out: str | None = None, trees: int = 200, depth: int = 10, seed: int = 42,
    visits: DataFrame | None = None,
) -> str:
    """Build features, train both classifiers, score every active customer
    and write the scored table, the models, importances and test AUCs.

    Everything lands in one folder keyed by the input and parameters.  The
    metrics table is written last; a rerun that finds it does not train
    again, and one that finds only the features table starts from it.
    ``visits`` is the visit table of the clean lines, if it is at hand.
    Returns the folder.
    """
    base = out or model_folder(spark, folder, trees=trees, depth=depth, seed=seed)
    if table_exists(spark, f"{base}/metrics"):
        return base
    if not table_exists(spark, f"{base}/features"):
        churn_features(spark, folder, visits=visits).write.mode("overwrite").parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    models, rows = churn_models.fit_churn_models(features, seed=seed, trees=trees, depth=depth)
    churn_models.score_churn(rows, models).write.mode("overwrite").parquet(f"{base}/scored")
    scored = spark.read.parquet(f"{base}/scored")
    export_csv(scored, f"{base}/csv")
    importances = [float(v) for v in models.forest.featureImportances.toArray()]
    evaluation.importance_table(spark, importances).write.mode("overwrite").parquet(f"{base}/importances")
    models.forest.write().overwrite().save(f"{base}/forest")
    models.logistic.write().overwrite().save(f"{base}/logistic")
    with open_text(spark, f"{base}/standardization.json") as fh:
        fh.write(json.dumps({"means": models.means, "deviations": models.deviations}))
    aucs = evaluation.roc_auc(scored, "churn_prob_lr").select(F.lit("churn_prob_lr").alias("model"), "auc").unionByName(
        evaluation.roc_auc(scored, "churn_prob_rf").select(F.lit("churn_prob_rf").alias("model"), "auc")
    ).withColumnRenamed("auc", "test_auc")
    aucs.write.mode("overwrite").parquet(f"{base}/metrics")
    log.info(
        "churn models: test AUC %s; forest importances %s",
        {r["model"]: r["test_auc"] for r in spark.read.parquet(f"{base}/metrics").collect()},
        dict(zip(cf.FEATURES, importances)),
    )
    return base


class open_text:
    """Write a small text file through the Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path, self._parts = spark, path, []

    def __enter__(self):
        return self

    def write(self, text: str) -> None:
        self._parts.append(text)

    def __exit__(self, *exc) -> None:
        if exc[0] is not None:
            return
        jvm = self._spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(self._path)
        fs = hp.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.create(hp, True)
        stream.write(bytearray("".join(self._parts).encode()))
        stream.close()


def churn_scoring_export(spark: SparkSession, folder: str, out: str | None = None,
                         visits: DataFrame | None = None) -> DataFrame:
    """Scored churn table of every active customer: features, label, split,
    both models' probabilities and the risk band; exported as CSV."""
    return spark.read.parquet(f"{train_and_score(spark, folder, out, visits=visits)}/scored")


def feature_importance(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Impurity importances of the 13 features in the trained forest, largest first."""
    imp = spark.read.parquet(f"{train_and_score(spark, folder)}/importances")
    return imp if top is None else imp.where(F.col("rank") <= top)


def churn_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of the logistic and forest churn models."""
    return spark.read.parquet(f"{train_and_score(spark, folder)}/metrics")


def churn_model_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Observed churn rate per bin of the forest's churn probability on
    held-out customers, to check that the scores can be read as rates."""
    return evaluation.calibration_table(churn_scoring_export(spark, folder), "churn_prob_rf", bins)


def churn_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and ROC points of both trained models on held-out customers, at every score."""
    scored = churn_scoring_export(spark, folder)
    curves = [
        evaluation.confusion_curve(scored, score).select(F.lit(model).alias("model"), "*")
        for model, score in (("logistic", "churn_prob_lr"), ("forest", "churn_prob_rf"))
    ]
    return curves[0].unionByName(curves[1]).select("model", "point", "threshold", "tp", "fp", "fn", "tn", "fpr", "tpr")


def retention_contact_return(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS,
    cost: float = 3.0, save_rate: float = 0.3,
) -> DataFrame:
    """Return on contacting likely churners by the trained forest's score."""
    return evaluation.contact_return(
        churn_scoring_export(spark, folder), clean_lines(spark, folder), thresholds, cost, save_rate
    )


def backtest_cutoffs(tx: DataFrame, window_days: int = 90, lookback_days: int = 180) -> list[dt.datetime]:
    """Midnight on each first of the month from the first one at least
    ``lookback_days`` after the earliest line, while cutoff + window <= latest line."""
    row = tx.agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    start = row["lo"] + dt.timedelta(days=lookback_days)
    month = dt.datetime(start.year, start.month, 1)
    if month < start:
        month = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    out = []
    while month + dt.timedelta(days=window_days) <= row["hi"]:
        out.append(month)
        month = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return out


def churn_backtest(
    spark: SparkSession, folder: str, cutoffs: list[dt.datetime] | None = None,
    window_days: int = 90, lookback_days: int = 180,
) -> DataFrame:
    """Churn population and churn rate at a series of cutoffs.

    Each line is matched to the cutoffs whose history or outcome window it
    falls in (a handful, from a literal list), then one aggregation per
    (customer, cutoff) and one per cutoff give the counts.
    """
    tx = clean_lines(spark, folder)
    cutoffs = backtest_cutoffs(tx, window_days, lookback_days) if cutoffs is None else list(cutoffs)
    grid = spark.createDataFrame([(c,) for c in cutoffs], "cutoff timestamp_ntz")
    if not cutoffs:
        return grid.select("cutoff", F.lit(0).cast("long").alias("customers"),
                           F.lit(0).cast("long").alias("churned_customers"),
                           F.lit(None).cast("double").alias("churn_pct"))
    windows = F.array(*[
        F.struct(
            dates.ntz_literal(c).alias("c"),
            dates.ntz_literal(c - dt.timedelta(days=lookback_days)).alias("lo"),
            dates.ntz_literal(c + dt.timedelta(days=window_days)).alias("hi"),
        )
        for c in cutoffs
    ])
    ts = F.col("invoice_ts")
    hits = F.filter(windows, lambda w: (ts >= w["lo"]) & (ts <= w["hi"]))
    # Lines of a customer at one timestamp count once, so the expansion
    # over cutoffs runs on distinct (customer, timestamp) pairs.
    stamps = tx.select("customer_id", "invoice_ts").distinct()
    matched = stamps.select("customer_id", "invoice_ts", F.explode(hits).alias("w")).select(
        "customer_id",
        F.col("w.c").alias("cutoff"),
        (F.col("invoice_ts") <= F.col("w.c")).alias("_hist"),
        (F.col("invoice_ts") > F.col("w.c")).alias("_after"),
    )
    per = matched.groupBy("customer_id", "cutoff").agg(
        F.max("_hist").alias("_hist"), F.max("_after").alias("_after")
    ).where(F.col("_hist"))
    counts = per.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(~F.col("_after")).alias("churned_customers")
    )
    return grid.join(counts, "cutoff", "left").select(
        "cutoff",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("churned_customers"), F.lit(0)).cast("long").alias("churned_customers"),
        F.when(F.col("customers") > 0, F.lit(100.0) * F.col("churned_customers") / F.col("customers"))
        .alias("churn_pct"),
    )


# Churn features in DuckDB over clean lines, as the named CTE ``features``;
# {lookback} is the activity lookback in days.
def churn_features_cte(lookback: int = 180, window: int = 90) -> str:
    return f"""{CLEAN_LINES_SQL},
cref AS (SELECT max(invoice_ts) - INTERVAL {window} DAY AS cutoff FROM clean),
hist AS (SELECT clean.* FROM clean, cref WHERE invoice_ts <= cutoff),
act AS (SELECT customer_id FROM hist, cref GROUP BY customer_id, cutoff
        HAVING max(invoice_ts) >= cutoff - INTERVAL {lookback} DAY),
h AS (SELECT hist.* FROM hist JOIN act USING (customer_id)),
inv AS (SELECT customer_id, invoice, sum(revenue) AS total FROM h GROUP BY 1, 2),
trend AS (
  SELECT customer_id, CASE WHEN count(*) > 1 THEN regr_slope(total::DOUBLE, pos::DOUBLE) ELSE 0.0 END AS value_trend
  FROM (SELECT customer_id, total, row_number() OVER (PARTITION BY customer_id ORDER BY invoice) - 1 AS pos FROM inv)
  GROUP BY customer_id),
gaps AS (
  SELECT customer_id, sum(coalesce(date_diff('second', prev, invoice_ts) // 86400, 0)) AS gap_days
  FROM (SELECT customer_id, invoice_ts, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS prev
        FROM (SELECT DISTINCT customer_id, invoice_ts FROM h))
  GROUP BY customer_id),
after AS (SELECT DISTINCT customer_id FROM clean, cref WHERE invoice_ts > cutoff),
f AS (
  SELECT customer_id,
         CAST(date_diff('second', max(invoice_ts), cutoff + INTERVAL 1 DAY) // 86400 AS BIGINT) AS recency,
         count(DISTINCT invoice) AS frequency,
         round_even(sum(revenue), 2)::DOUBLE AS monetary,
         round_even(sum(revenue)::DOUBLE / count(*) * 100, 0) / 100 AS avg_order_value,
         count(DISTINCT stock_code) AS unique_products,
         sum(quantity)::DOUBLE / count(*) AS avg_quantity,
         CAST(sum(quantity) AS BIGINT) AS total_items,
         CAST(date_diff('second', min(invoice_ts), cutoff + INTERVAL 1 DAY) // 86400 AS BIGINT) AS days_since_first,
         count(*) AS lines,
         count(DISTINCT CASE WHEN invoice_ts >= cutoff - INTERVAL 30 DAY THEN invoice END) AS purchases_last_30d,
         count(DISTINCT CASE WHEN invoice_ts >= cutoff - INTERVAL 60 DAY THEN invoice END) AS purchases_last_60d
  FROM h, cref GROUP BY customer_id, cutoff),
features AS (
  SELECT f.customer_id, recency, frequency, monetary, avg_order_value, unique_products, avg_quantity, total_items,
         days_since_first,
         CASE WHEN lines > 1 THEN gap_days::DOUBLE / (lines - 1) ELSE 0.0 END AS avg_days_between,
         purchases_last_30d, purchases_last_60d, CAST(frequency = 1 AS INTEGER) AS is_single_purchase,
         coalesce(value_trend, 0.0) AS value_trend,
         CASE WHEN after.customer_id IS NULL THEN 1 ELSE 0 END AS churned
  FROM f LEFT JOIN gaps USING (customer_id) LEFT JOIN trend USING (customer_id)
         LEFT JOIN after ON after.customer_id = f.customer_id)"""


CHURN_FEATURES_SQL = f"WITH {churn_features_cte()} SELECT * FROM features"

FEATURE_MATRIX_SQL = f"""WITH {churn_features_cte()}
SELECT customer_id, [""" + ", ".join(
    f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE ELSE 0.0 END" for c in cf.FEATURES
) + """] AS features, churned AS label FROM features"""

RELABEL_SINGLE_CLASS_SQL = f"""WITH {churn_features_cte()},
r AS (SELECT customer_id, recency, churned,
             row_number() OVER (ORDER BY recency DESC, customer_id) AS pos,
             max(churned) OVER () AS top, count(*) OVER () AS n FROM features)
SELECT customer_id, recency,
       CAST(CASE WHEN top = 0 AND pos <= greatest(10, floor(0.3 * n)) THEN 1 ELSE churned END AS INTEGER) AS churned,
       top = 0 AND pos <= greatest(10, floor(0.3 * n)) AS label_forced
FROM r"""

CHURN_BACKTEST_SQL = f"""WITH {CLEAN_LINES_SQL},
b AS (SELECT min(invoice_ts) AS lo, max(invoice_ts) AS hi FROM clean),
c AS (SELECT CAST(m AS TIMESTAMP) AS cutoff
      FROM b, range(date_trunc('month', lo + INTERVAL 180 DAY)::TIMESTAMP,
                    date_trunc('month', hi)::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
      WHERE m >= lo + INTERVAL 180 DAY AND m + INTERVAL 90 DAY <= hi),
pc AS (SELECT c.cutoff, l.customer_id,
              bool_or(l.invoice_ts <= c.cutoff) AS hist, bool_or(l.invoice_ts > c.cutoff) AS after
       FROM c JOIN clean l ON l.invoice_ts >= c.cutoff - INTERVAL 180 DAY AND l.invoice_ts <= c.cutoff + INTERVAL 90 DAY
       GROUP BY 1, 2),
agg AS (SELECT cutoff, count(*) FILTER (WHERE hist) AS customers,
               count(*) FILTER (WHERE hist AND NOT after) AS churned_customers FROM pc GROUP BY cutoff)
SELECT c.cutoff, coalesce(customers, 0) AS customers, coalesce(churned_customers, 0) AS churned_customers,
       CASE WHEN customers > 0 THEN 100.0 * churned_customers / customers END AS churn_pct
FROM c LEFT JOIN agg USING (cutoff)"""
