"""Small hand-checked inputs: dirty lines, CSV reading, tiers, rounding,
risk bands, ROC area, confusion counts, intervention return and priority."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.functions.numbers import round_half_even
from basketlens.functions.rules import priority_of, risk_band
from basketlens.operators import clv, cleaning, evaluation
from basketlens.sources import csv_extracts
from basketlens.sources.tables import LINE_SCHEMA

TS = dt.datetime(2011, 1, 3, 10, 0)

# Made-up dirty lines: one per cleaning rule, plus a repeated row.
DIRTY = [
    ("1", 2, "2.50", 1, "United Kingdom"),
    ("1", 2, "2.50", 1, "United Kingdom"),
    ("2", 1000, "500.00", 1, "United Kingdom"),
    ("C3", 1, "2.50", 1, "United Kingdom"),
    ("4", 1001, "1.00", 1, "United Kingdom"),
    ("5", 1, "500.01", 2, "United Kingdom"),
    ("6", 0, "1.00", 2, "United Kingdom"),
    ("7", 1, "0.00", 2, "United Kingdom"),
    ("8", 1, "1.00", None, "United Kingdom"),
    ("9", 1, "1.00", 3, "France"),
]


@pytest.fixture()
def dirty(spark):
    rows = [(inv, "A", None, q, TS, Decimal(p), c, country) for inv, q, p, c, country in DIRTY]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_cleaning_report_on_dirty_lines(dirty):
    r = cleaning.cleaning_report(dirty).first()
    assert (r["raw_records"], r["clean_records"], r["records_removed"], r["pct_removed"]) == (10, 3, 7, 70.0)
    assert (r["unique_customers"], r["unique_invoices"]) == (1, 2)
    assert r["total_revenue"] == Decimal("500010.00")
    reasons = {x["reason"]: x["lines"] for x in cleaning.rejected_summary(cleaning.rejected_lines(dirty)).collect()}
    assert reasons == {"cancelled": 1, "bad_quantity": 2, "bad_price": 2, "no_customer": 1, "other_country": 1}


def test_cancellation_rates_on_dirty_lines(dirty):
    got = {r["customer_id"]: r["cancel_rate"] for r in cleaning.cancellation_rates(dirty).collect()}
    assert got == {1: 0.25, 2: 0.0}


def test_read_transactions_csv(spark, scratch, dirty):
    # The same made-up lines as a CSV extract with the export header, an
    # extra column and customer numbers written as decimals.
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w") as fh:
        fh.write(csv_extracts.CSV_HEADER + ",Extra\n")
        for inv, q, p, c, country in DIRTY:
            cust = "" if c is None else f"{c}.0"
            fh.write(f'{inv},A,"Mug, large",{q},2011-01-03 10:00:00,{p},{cust},{country},x\n')
    df = csv_extracts.read_transactions(spark, path)
    assert df.columns == [f.name for f in LINE_SCHEMA.fields]
    rows = df.collect()
    assert [r["customer_id"] for r in rows] == [c for *_, c, _ in DIRTY]
    assert rows[0]["description"] == "Mug, large" and rows[0]["invoice_ts"] == TS
    assert cleaning.cleaning_report(df).first()["clean_records"] == 3


def test_quantile_tiers(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 12)], "customer_id long, predicted_clv double")
    tiers = [r["clv_tier"] for r in clv.quantile_tiers(df).orderBy("customer_id").collect()]
    assert tiers == ["Bronze"] * 5 + ["Silver"] * 3 + ["Gold"] * 2 + ["Platinum"]
    ties = spark.createDataFrame([(i, v) for i, v in enumerate([1.0] * 6 + [2.0, 3.0, 4.0, 5.0])],
                                 "customer_id long, predicted_clv double")
    got = clv.quantile_tiers(ties).orderBy("customer_id").collect()
    assert all(r["clv_tier"] == "Bronze" for r in got[:6])


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 1.0, 1.01, 2.68]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.6,), (0.8,)], "p double")
    assert [r[0] for r in df.select(risk_band("p")).collect()] == ["Low", "Medium", "High", "Critical"]


@pytest.fixture()
def four_scores(spark):
    rows = [(1, 0.9, 1, True), (2, 0.5, 1, True), (3, 0.5, 0, True), (4, 0.1, 0, True)]
    return spark.createDataFrame(rows, "customer_id long, churn_prob double, churned int, is_test boolean")


def test_auc_confusion_and_roi(spark, four_scores):
    assert evaluation.roc_auc(four_scores).first()["auc"] == pytest.approx(0.875)
    c = evaluation.confusion_matrix(four_scores, [0.5]).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 0, 1)
    tx = spark.createDataFrame([(1, Decimal("100")), (2, Decimal("100"))], "customer_id long, revenue decimal(29,4)")
    roi = evaluation.intervention_roi(four_scores, tx).first()
    assert (roi["spend"], roi["saved"], roi["net"], roi["profitable"]) == (9.0, pytest.approx(60.0), pytest.approx(51.0), True)


def test_priority_rules(spark):
    df = spark.createDataFrame([(p,) for p in (0.3, 0.5, 0.6, 0.61)], "p double")
    prio = priority_of(F.lit("At Risk"), F.col("p"), F.lit(200.0), F.lit(100.0), F.lit(50.0))
    assert [r[0] for r in df.select(prio).collect()] == ["Low", "Medium", "High", "Critical"]


def test_calibration_table(spark):
    rows = [(i, (i % 10) / 10 + 0.05, int(i % 10 >= 5), True) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id long, churn_prob double, churned int, is_test boolean")
    got = {r["bin"]: r for r in evaluation.calibration_table(df).collect()}
    assert sorted(got) == list(range(1, 11))
    assert all(r["customers"] == 10 for r in got.values())
    assert got[1]["churn_rate"] == 0.0 and got[10]["churn_rate"] == 1.0


def test_clv_falls_back_to_run_rate_without_repeat_customers(spark):
    from basketlens.plans import value

    # Made-up lines: every customer buys on a single day, so no repeat buyers.
    rows = [(f"{100 + i}", "A", None, 2, dt.datetime(2023, 1, 1 + i, 10, 0), Decimal("5.00"), i + 1, "United Kingdom")
            for i in range(6)]
    tx = cleaning.clean_transactions(spark.createDataFrame(rows, LINE_SCHEMA))
    table, method = value.clv_table(tx)
    got = table.collect()
    assert method == "run_rate"
    assert len(got) == 6 and {r["clv_method"] for r in got} == {"run_rate"}
    assert all(r["predicted_purchases"] is None and r["frequency"] is None for r in got)
    assert table.columns == value.CLV_EXPORT_COLUMNS
