"""Run-rate lifetime value, the purchase summary and value reports against DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same, duck

from basketlens.operators import clv
from basketlens.plans import value
from basketlens.plans.transactions import clean_lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_tier_summary_order(spark, folder):
    assert_same(value.tier_summary(spark, folder), duck(folder), value.TIER_SUMMARY_SQL, ordered=True)


def test_tier_summary_dense_has_four_rows(spark, folder):
    rows = value.tier_summary(spark, folder, dense=True).collect()
    assert [r["clv_tier"] for r in rows] == ["Platinum", "Gold", "Silver", "Bronze"]


def test_purchase_summary_laws(spark, folder):
    rows = value.purchase_summary(spark, folder).collect()
    for r in rows:
        assert 0 <= r["recency"] <= r["age"]
        if r["frequency"] == 0:
            assert r["recency"] == 0 and r["monetary_value"] == 0


def test_approx_clv_tiers_within_bounds(spark, folder):
    exact = {r["customer_id"]: r for r in value.run_rate_clv(spark, folder).collect()}
    got = value.approx_clv_tiers(spark, folder).collect()
    order = ["Bronze", "Silver", "Gold", "Platinum"]
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["customer_id"]]
        assert r["predicted_clv"] == e["predicted_clv"]
        assert abs(order.index(r["clv_tier"]) - order.index(e["clv_tier"])) <= 1


def test_holdout_comparison(spark, folder):
    got = value.clv_holdout_validation(spark, folder)
    assert_same(got.drop("predicted_purchases", "model_value"), duck(folder), value.CLV_HOLDOUT_ACTUALS_SQL)
    rows = got.collect()
    assert rows and all(r.predicted_purchases > 0 for r in rows)
    # Over all customers the purchase model comes near what happened.
    assert 0.5 < sum(r.predicted_purchases for r in rows) / sum(r.actual_purchases for r in rows) < 2


def test_holdout_without_models(spark, folder):
    lines = clean_lines(spark, folder)
    rows = clv.holdout_comparison(lines, lines.limit(0), None).collect()
    assert rows
    assert all(r.model_value is None and r.predicted_purchases is None and r.actual_purchases == 0 and r.actual_value == 0 for r in rows)
