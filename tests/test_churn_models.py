"""The churn models on made-up customers whose label follows from one feature,
and the reports on scored customers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import  evaluation
from basketlens.operators.churn_features import FEATURES


@pytest.fixture(scope="module")
def features(spark):
    """600 made-up customers: those inactive for over 60 days mostly churn, other features are noise."""
    noise = [(F.xxhash64("customer_id", F.lit(c)) % 100).cast("double").alias(c) for c in FEATURES if c != "recency"]
    rows = spark.range(1, 601).withColumnRenamed("id", "customer_id")
    rows = rows.select("customer_id", (F.abs(F.xxhash64("customer_id")) % 120).alias("recency"), *noise)
    odd = F.col("customer_id") % 12 == 0
    return rows.withColumn("churned", ((F.col("recency") > 60) != odd).cast("int")).persist()


def test_confusion_curve_and_contact_return(spark):
    scored = spark.createDataFrame(
        [(1, 0.9, 1, True), (2, 0.5, 0, True), (3, 0.5, 1, True), (4, 0.1, 0, True), (5, 0.9, 1, False)],
        "customer_id long, churn_prob double, churned int, is_test boolean",
    )
    curve = [tuple(r) for r in evaluation.confusion_curve(scored).orderBy("point").collect()]
    assert curve == [
        (0, None, 0, 0, 2, 2, 0.0, 0.0),
        (1, 0.9, 1, 0, 1, 2, 0.0, 0.5),
        (2, 0.5, 2, 1, 0, 1, 0.5, 1.0),
        (3, 0.1, 2, 2, 0, 0, 1.0, 1.0),
    ]
    tx = spark.createDataFrame([(1, 30.0), (1, 10.0), (9, 20.0)], "customer_id long, revenue double")
    found = evaluation.contact_return(scored, tx, [0.5, 0.95], cost=3.0, save_rate=0.5)
    assert {tuple(r) for r in found.collect()} == {
        ("all", 0.5, 3, 1, 0, 30.0, 12.0, 45.0, 33.0, True),
        ("all", 0.95, 0, 0, 3, 30.0, 0.0, 0.0, 0.0, False),
        ("held_out", 0.5, 2, 1, 0, 30.0, 9.0, 30.0, 21.0, True),
        ("held_out", 0.95, 0, 0, 2, 30.0, 0.0, 0.0, 0.0, False),
    }
