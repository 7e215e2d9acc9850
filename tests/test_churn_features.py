"""Churn features against DuckDB and on hand-checked boundary customers."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from basketlens.operators import churn_features as cf
from basketlens.operators import clv, rfm
from basketlens.operators.cleaning import clean_transactions
from basketlens.plans import churn
from basketlens.sources.tables import LINE_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_churn_features_against_sql(spark, folder):
    assert_same(churn.churn_features(spark, folder), duck(folder), churn.CHURN_FEATURES_SQL)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Five customers on the boundaries: a two-line invoice, invoice order unlike
# time order, a purchase exactly 180 days before the cutoff, two invoices on
# one day, one exactly at the cutoff, and a buyer of the outcome period only.
BOUNDARY_LINES = [
    ("1001", "A", 2, "2011-03-01 10:00", "10.00", 1),
    ("1001", "B", 1, "2011-03-01 10:00", "5.00", 1),
    ("1005", "A", 4, "2011-07-20 09:00", "10.00", 1),
    ("1004", "C", 10, "2011-08-25 15:00", "10.00", 1),
    ("1009", "A", 1, "2011-12-01 12:00", "10.00", 1),
    ("1002", "A", 3, "2011-03-06 12:00", "10.00", 2),
    ("1000", "B", 2, "2011-01-10 08:00", "5.00", 3),
    ("1006", "C", 1, "2011-09-02 09:00", "20.00", 4),
    ("1007", "C", 2, "2011-09-02 12:00", "20.00", 4),
    ("1008", "B", 12, "2011-11-30 18:00", "5.00", 5),
]


@pytest.fixture()
def boundary_tx(spark):
    rows = [
        (inv, code, None, q, _ts(ts), Decimal(price), cust, "United Kingdom")
        for inv, code, q, ts, price, cust in BOUNDARY_LINES
    ]
    return clean_transactions(spark.createDataFrame(rows, LINE_SCHEMA))


def test_boundary_customers(boundary_tx):
    assert cf.churn_cutoff(boundary_tx) == _ts("2011-09-02 12:00")
    got = {r["customer_id"]: r.asDict() for r in cf.churn_features(boundary_tx).collect()}
    assert sorted(got) == [1, 2, 4]
    c1, c2, c4 = got[1], got[2], got[4]
    assert (c1["recency"], c1["frequency"], c1["monetary"], c1["avg_order_value"]) == (8, 3, 165.0, 41.25)
    assert (c1["unique_products"], c1["avg_quantity"], c1["total_items"], c1["days_since_first"]) == (3, 4.25, 17, 186)
    assert c1["avg_days_between"] == pytest.approx(58.666667, abs=1e-6)
    assert (c1["purchases_last_30d"], c1["purchases_last_60d"], c1["is_single_purchase"]) == (1, 2, 0)
    assert c1["value_trend"] == pytest.approx(7.5)
    assert c1["churned"] == 0
    assert (c2["recency"], c2["frequency"], c2["days_since_first"], c2["value_trend"], c2["churned"]) == (181, 1, 181, 0.0, 1)
    assert (c4["recency"], c4["frequency"], c4["purchases_last_30d"], c4["value_trend"], c4["churned"]) == (1, 2, 2, 20.0, 1)


def test_empty_history_fails(spark, boundary_tx):
    with pytest.raises(ValueError):
        cf.churn_cutoff(boundary_tx, window_days=5000)


def test_outcome_rows_do_not_change_features(boundary_tx):
    cutoff = cf.churn_cutoff(boundary_tx)
    from pyspark.sql import functions as F

    base = cf.churn_features(boundary_tx, cutoff=cutoff).drop("churned").collect()
    trimmed = boundary_tx.where(~((F.col("customer_id") == 5)))
    again = cf.churn_features(trimmed, cutoff=cutoff).drop("churned").collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


@pytest.mark.parametrize("name", ["feature_matrix", "relabel_single_class", "churn_backtest"])
def test_churn_reports(spark, folder, name):
    assert_same(getattr(churn, name)(spark, folder), duck(folder), getattr(churn, f"{name.upper()}_SQL"))


def test_relabel_forces_when_nobody_churned(spark, boundary_tx):
    from pyspark.sql import functions as F

    from basketlens.operators.evaluation import relabel_single_class

    feats = cf.churn_features(boundary_tx).withColumn("churned", F.lit(0))
    rows = relabel_single_class(feats).collect()
    assert all(r["label_forced"] and r["churned"] == 1 for r in rows)


def test_split_is_stratified_and_order_free(spark, folder):
    from pyspark.sql import functions as F

    from basketlens.operators.evaluation import stratified_split

    feats = churn.churn_features(spark, folder).cache()
    split = stratified_split(feats).collect()
    n = len(split)
    tests = [r for r in split if r["is_test"]]
    assert len(tests) == -(-n // 4)
    for cls in (0, 1):
        size = sum(1 for r in split if r["churned"] == cls)
        t = sum(1 for r in tests if r["churned"] == cls)
        assert abs(t - 0.25 * size) < 1
    again = stratified_split(feats.repartition(3, F.rand(7))).collect()
    assert {r["customer_id"] for r in again if r["is_test"]} == {r["customer_id"] for r in tests}


def test_value_trend_in_time_order(boundary_tx):
    got = {r["customer_id"]: r["value_trend"] for r in cf.churn_features(boundary_tx, trend_order="time").collect()}
    assert got[1] == pytest.approx(37.5)


def test_invoice_grain(boundary_tx):
    got = {r["customer_id"]: r for r in cf.churn_features(boundary_tx, grain="invoice").collect()}
    assert got[1]["avg_order_value"] == 55.0
    assert got[1]["avg_days_between"] == 88.0
    assert got[1]["avg_quantity"] == 4.25


@pytest.mark.parametrize("table, passes", [(cf.churn_features, 2), (rfm.rfm_metrics, 1), (clv.purchase_summary, 1)])
def test_lines_are_not_read_again(spark, boundary_tx, table, passes):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(invoice):
        read.add(1)
        return True

    assert table(boundary_tx.where(counted("invoice"))).collect()
    assert read.value <= passes * len(BOUNDARY_LINES)


def test_visits_stand_for_their_lines(spark, boundary_tx):
    """Segments, lifetime values and features from one table of visits: only distinct products read the lines."""
    visits = cf.visit_table(boundary_tx).persist()
    for table in (rfm.compute_rfm, clv.purchase_summary):
        assert sorted(table(visits).collect()) == sorted(table(boundary_tx).collect())

    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(invoice):
        read.add(1)
        return True

    got = cf.churn_features(boundary_tx.where(counted("invoice")), visits=visits).collect()
    assert read.value <= len(BOUNDARY_LINES)
    assert sorted(got) == sorted(cf.churn_features(boundary_tx).collect())
