"""Evaluation of churn scores and the reports and what-if tables built on them.

A scored table has one row per customer with ``churned`` (0/1), a score
column (``churn_prob`` by default) and ``is_test``.  Curves and areas are
computed from the table of distinct scores with their class counts and
running counts (``ordering.with_running``), never by sorting all customers in
one task.  Threshold reports first bucket each distinct score by the
thresholds it passes, so their cost does not grow with the number of
thresholds times customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.numbers import finite_or_zero
from basketlens.functions.rules import risk_band, risk_rank
from basketlens.operators.churn_features import FEATURES
from basketlens.operators.ordering import with_running

DEFAULT_THRESHOLDS = [round(0.10 + 0.05 * i, 2) for i in range(17)]


def score_counts(scored: DataFrame, score: str = "churn_prob", test_only: bool = True) -> DataFrame:
    """Distinct scores with their churned (``pos``) and retained (``neg``) counts."""
    rows = scored.where(F.col("is_test")) if test_only else scored
    return rows.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col("churned") == 1).alias("pos"),
        F.count_if(F.col("churned") != 1).alias("neg"),
    )


def _ranked_scores(scored: DataFrame, score: str) -> DataFrame:
    counts = score_counts(scored, score)
    return with_running(
        counts, [F.col("score").desc()], sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, position="point"
    )


def _class_totals(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_test")).agg(
        F.count_if(F.col("churned") == 1).alias("_P"), F.count_if(F.col("churned") != 1).alias("_Q")
    )


def confusion_curve(scored: DataFrame, score: str = "churn_prob") -> DataFrame:
    """Confusion counts and rates on test rows at every distinct score.

    Point 0 predicts no churn; each further point, highest score first,
    predicts churn for rows scoring at least its threshold.
    """
    totals = _class_totals(scored)
    origin = totals.select(
        F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
    )
    ranked = _ranked_scores(scored, score).select(
        F.col("point").cast("long").alias("point"), F.col("score").cast("double").alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp"),
    )
    return origin.unionByName(ranked).crossJoin(F.broadcast(totals)).select(
        "point", "threshold", "tp", "fp",
        (F.col("_P") - F.col("tp")).alias("fn"),
        (F.col("_Q") - F.col("fp")).alias("tn"),
        F.when(F.col("_Q") > 0, F.col("fp") / F.col("_Q")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"),
    )


def roc_curve(scored: DataFrame, score: str = "churn_prob") -> DataFrame:
    """ROC points on test rows: the origin, then one point per distinct score,
    highest first, with the rates of rows scoring at least that much."""
    return confusion_curve(scored, score).select(F.col("point").cast("int").alias("point"), "threshold", "fpr", "tpr")


def roc_auc(scored: DataFrame, score: str = "churn_prob") -> DataFrame:
    """Trapezoid area under the test ROC curve: the share of (churned,
    retained) test pairs ranked correctly, ties counting one half."""
    ranked = _ranked_scores(scored, score)
    area = ranked.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)).alias("_pairs")
    )
    totals = _class_totals(scored)
    return area.crossJoin(totals).select(
        F.when((F.col("_P") > 0) & (F.col("_Q") > 0), F.col("_pairs") / (F.col("_P") * F.col("_Q"))).alias("auc"),
        F.col("_P").alias("positives"),
        F.col("_Q").alias("negatives"),
    )


def threshold_counts(
    spark: SparkSession, scored: DataFrame, thresholds: Sequence[float], score: str = "churn_prob",
    test_only: bool = True,
) -> DataFrame:
    """Per threshold: tp, fp, fn, tn when predicting churn at score >= threshold.

    Each distinct score falls in the bucket of the highest threshold it
    reaches; bucket counts summed from the top give every threshold's counts.
    """
    ts = sorted(set(float(t) for t in thresholds))
    arr = F.array(*[F.lit(t) for t in ts])
    counts = score_counts(scored, score, test_only)
    bucket = F.size(F.filter(arr, lambda t: t <= F.col("score")))
    per_bucket = counts.groupBy(bucket.alias("_b")).agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    totals = per_bucket.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_Q"))
    grid = spark.createDataFrame([(i + 1, t) for i, t in enumerate(ts)], "_k int, threshold double")
    passed = grid.join(F.broadcast(per_bucket), F.col("_b") >= F.col("_k"), "left").groupBy("_k", "threshold").agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("fp")
    )
    return passed.crossJoin(F.broadcast(totals)).select(
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.coalesce(F.col("_P"), F.lit(0)) - F.col("tp")).cast("long").alias("fn"),
        (F.coalesce(F.col("_Q"), F.lit(0)) - F.col("fp")).cast("long").alias("tn"),
    )


def confusion_matrix(scored: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                     score: str = "churn_prob") -> DataFrame:
    """Confusion counts on test rows at each threshold."""
    return threshold_counts(scored.sparkSession, scored, thresholds, score, test_only=True)


def churn_kpis(scored: DataFrame, score: str = "churn_prob") -> DataFrame:
    """One row: scored customers, churned customers, churn percent, test AUC."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churned") == 1).alias("churned_customers")
    )
    return counts.crossJoin(roc_auc(scored, score).select("auc")).select(
        "customers",
        "churned_customers",
        (F.lit(100.0) * F.col("churned_customers") / F.col("customers")).alias("churn_pct"),
        "auc",
    )


def probability_distribution(scored: DataFrame, bins: int = 40, score: str = "churn_prob") -> DataFrame:
    """Histogram of the score in ``bins`` equal bins on [0, 1], per label."""
    raw = F.floor(F.col(score) * F.lit(float(bins))) + 1
    binned = scored.select("churned", F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    return binned.groupBy("churned", "bin").agg(F.count(F.lit(1)).alias("customers")).select(
        "churned", "bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"), "customers"
    )


def mean_customer_revenue(tx: DataFrame) -> DataFrame:
    """One row: mean over clean customers of their revenue sum."""
    per = tx.groupBy("customer_id").agg(F.sum("revenue").alias("_r"))
    return per.agg((F.sum("_r").cast("double") / F.count(F.lit(1))).alias("avg_revenue"))


def _roi(df: DataFrame, cost: F.Column, save_rate: F.Column) -> list:
    spend = (F.col("tp") + F.col("fp")) * cost
    saved = F.col("tp") * save_rate * F.col("avg_revenue")
    return [
        spend.cast("double").alias("spend"),
        saved.cast("double").alias("saved"),
        (saved - spend).cast("double").alias("net"),
        ((saved - spend) > 0).alias("profitable"),
    ]


def intervention_roi(scored: DataFrame, tx: DataFrame, threshold: float = 0.5, cost: float = 3.0,
                     save_rate: float = 0.3, score: str = "churn_prob") -> DataFrame:
    """Contact every scored customer (test and training) at or above the
    threshold: spend, saved revenue and net return."""
    counts = threshold_counts(scored.sparkSession, scored, [threshold], score, test_only=False)
    joined = counts.crossJoin(mean_customer_revenue(tx))
    return joined.select(
        "tp", "fp", "fn", "avg_revenue", *_roi(joined, F.lit(float(cost)), F.lit(float(save_rate)))
    )


def contact_return(scored: DataFrame, tx: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                   cost: float = 3.0, save_rate: float = 0.3, score: str = "churn_prob") -> DataFrame:
    """Return on contacting customers at or above each threshold, over all
    scored customers and over held-out ones only, which the models never saw."""
    counts = [
        threshold_counts(scored.sparkSession, scored, thresholds, score, test_only=held_out)
        .withColumn("population", F.lit("held_out" if held_out else "all"))
        for held_out in (False, True)
    ]
    joined = counts[0].unionByName(counts[1]).crossJoin(F.broadcast(mean_customer_revenue(tx)))
    return joined.select(
        "population", "threshold", "tp", "fp", "fn", "avg_revenue",
        *_roi(joined, F.lit(float(cost)), F.lit(float(save_rate))),
    )


def scenario_roi_grid(scored: DataFrame, tx: DataFrame, scenarios: DataFrame, score: str = "churn_prob") -> DataFrame:
    """Intervention return for every what-if scenario of threshold, contact
    cost and save rate.  The scenario grid is a fixed lookup (hundreds of
    rows); its distinct thresholds bucket the scores once."""
    thresholds = [r[0] for r in scenarios.select("threshold").distinct().collect()]
    counts = threshold_counts(scored.sparkSession, scored, thresholds, score, test_only=False)
    joined = (
        scenarios.join(F.broadcast(counts), "threshold")
        .crossJoin(F.broadcast(mean_customer_revenue(tx)))
    )
    return joined.select(
        "scenario_id", "tp", "fp", "fn",
        *_roi(joined, F.col("intervention_cost").cast("double"), F.col("save_rate")),
    )


def with_risk(scored: DataFrame, score: str = "churn_prob") -> DataFrame:
    """Add ``churn_risk`` from the score."""
    return scored.withColumn("churn_risk", risk_band(score))


def risk_band_summary(scored: DataFrame, playbook: DataFrame, score: str = "churn_prob") -> DataFrame:
    """Customers, mean spend, mean probability and the playbook action per
    risk band, Low first."""
    banded = scored.withColumn("churn_risk", risk_band(score))
    per = banded.groupBy("churn_risk").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg(score).alias("avg_prob"),
    )
    actions = playbook.where((F.col("scope") == "risk_band") & (F.col("position") == 1)).select(
        F.col("label").alias("churn_risk"), "action"
    )
    return (
        per.join(F.broadcast(actions), "churn_risk", "left")
        .select("churn_risk", risk_rank("churn_risk").alias("band_rank"), "customers", "avg_monetary", "avg_prob",
                "action")
        .orderBy("band_rank")
    )


def feature_matrix(features: DataFrame) -> DataFrame:
    """The 13 features as an ordered array of doubles, missing and infinite
    values set to 0, with ``label``."""
    return features.select(
        "customer_id",
        F.array(*[finite_or_zero(c) for c in FEATURES]).alias("features"),
        F.col("churned").cast("int").alias("label"),
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Per training row: weight = rows / (2 * rows of its class), so each
    class weighs half the total."""
    per_class = train.groupBy("churned").agg(F.count(F.lit(1)).alias("_c"))
    total = per_class.agg(F.sum("_c").alias("_t"))
    weights = per_class.crossJoin(total).select(
        "churned", (F.col("_t") / (2.0 * F.col("_c"))).alias("weight")
    )
    return train.join(F.broadcast(weights), "churned").select("customer_id", "churned", "weight")


def standardized_features(matrix: DataFrame, train_flag: str = "is_train") -> DataFrame:
    """z-scores of every feature position from training-row means and
    population deviations (a zero deviation divides by 1)."""
    n = len(FEATURES)
    train = matrix.where(F.col(train_flag))
    stats = train.agg(
        *[F.avg(F.col("features")[i]).alias(f"_m{i}") for i in range(n)],
        *[F.stddev_pop(F.col("features")[i]).alias(f"_s{i}") for i in range(n)],
    )
    z = F.array(
        *[
            (F.col("features")[i] - F.col(f"_m{i}"))
            / F.when(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))
            for i in range(n)
        ]
    )
    return matrix.crossJoin(F.broadcast(stats)).select("customer_id", z.alias("z"), (~F.col(train_flag)).alias("is_test"))


def relabel_single_class(features: DataFrame) -> DataFrame:
    """When no customer churned, mark the max(10, floor(0.3 N)) longest
    inactive (recency descending, ties by customer) as churned and flag them.
    Otherwise labels are unchanged and nobody is flagged."""
    stats = features.agg(
        F.count(F.lit(1)).alias("_n"), F.max("churned").alias("_max"), F.min("churned").alias("_min")
    )
    ranked = with_running(
        features.select("customer_id", "recency", "churned"),
        [F.col("recency").desc(), F.col("customer_id").asc()],
        position="_pos",
    )
    k = F.greatest(F.lit(10), F.floor(F.col("_n") * 0.3))
    forced = (F.col("_max") == 0) & (F.col("_pos") <= k)
    return ranked.crossJoin(F.broadcast(stats)).select(
        "customer_id",
        "recency",
        F.when(forced, F.lit(1)).otherwise(F.col("churned")).cast("int").alias("churned"),
        forced.alias("label_forced"),
    )


def stratified_split(features: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Mark ceil(test_size * N) customers as test, keeping each class's test
    count within one of test_size times its size.

    Which customers are chosen depends only on the seed and the customer
    ids: they are ordered within their class by a seeded hash.  Class sizes
    are two numbers collected to the driver.
    """
    import math

    sizes = {int(r["churned"]): int(r["n"]) for r in
             features.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2 or min(sizes.values()) == 0:
        raise ValueError("the churn label has a single class; cannot stratify")
    total = sum(sizes.values())
    n_test = math.ceil(test_size * total - 1e-9)
    exact = {c: test_size * n for c, n in sizes.items()}
    take = {c: math.floor(v + 1e-9) for c, v in exact.items()}
    rest = n_test - sum(take.values())
    by_frac = sorted((c for c in sizes if exact[c] - take[c] > 1e-9), key=lambda c: (-(exact[c] - take[c]), c))
    for c in by_frac[:rest]:
        take[c] += 1
    quota = features.sparkSession.createDataFrame(list(take.items()), "churned int, _quota long")
    ranked = with_running(
        features.select("customer_id", F.col("churned").cast("int").alias("churned"),
                        F.xxhash64(F.lit(seed), F.col("customer_id")).alias("_h")),
        [F.col("_h").asc(), F.col("customer_id").asc()],
        by=["churned"],
        position="_pos",
    )
    return ranked.join(F.broadcast(quota), "churned").select(
        "customer_id", "churned", (F.col("_pos") <= F.col("_quota")).alias("is_test")
    )


def importance_table(spark: SparkSession, importances: Sequence[float], top: int | None = None) -> DataFrame:
    """Feature importances as rows ranked largest first, ties in feature order."""
    rows = [(name, float(v)) for name, v in zip(FEATURES, importances)]
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][1], i))
    ranked = [(rows[i][0], rows[i][1], r + 1) for r, i in enumerate(order)]
    if top is not None:
        ranked = ranked[:top]
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
         T.StructField("rank", T.IntegerType())]
    )
    return spark.createDataFrame(ranked, schema)



def calibration_table(scored: DataFrame, score: str = "churn_prob", bins: int = 10) -> DataFrame:
    """Held-out calibration: test customers in ``bins`` equal-width score
    bins with their mean score and observed churn rate."""
    raw = F.floor(F.col(score) * F.lit(float(bins))) + 1
    binned = scored.where(F.col("is_test")).select(
        F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int").alias("bin"), score, "churned"
    )
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(score).alias("mean_prob"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    ).select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"), "customers", "mean_prob",
             "churn_rate")
