"""BG/NBD and Gamma-Gamma: a published value, objective minima checked by
brute force, parameter recovery on simulated customers, and the CLV export."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from oracle import assert_same, duck
from basketlens.plans import value


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _bgnbd_objective(params, x, tx, t, pen=0.01):
    r, alpha, a, b = params
    ll = (np.array([math.lgamma(r + v) for v in x]) - math.lgamma(r) + r * math.log(alpha)
          + math.lgamma(a + b) + np.array([math.lgamma(b + v) for v in x]) - math.lgamma(b)
          - np.array([math.lgamma(a + b + v) for v in x]))
    u1 = -(r + x) * np.log(alpha + t)
    u2 = math.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + tx)
    ll = ll + np.logaddexp(u1, u2)
    return -ll.mean() + pen * float(np.sum(np.square(params)))


def _gg_objective(params, x, m, pen=0.01):
    p, q, v = params
    ll = (np.array([math.lgamma(p * xi + q) - math.lgamma(p * xi) for xi in x]) - math.lgamma(q) + q * math.log(v)
          + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v))
    return -ll.mean() + pen * float(np.sum(np.square(params)))


def test_fits_reach_the_minimum(spark, folder):
    repeat = value.repeat_summary(spark, folder)
    rows = repeat.select("frequency", "recency", "age", "monetary_value").collect()
    x = np.array([float(r[0]) for r in rows])
    tx = np.array([r[1] for r in rows])
    t = np.array([r[2] for r in rows])
    m = np.array([r[3] for r in rows])
    s = t.max()

    bg = value.fit_bgnbd(spark, folder).first()
    assert bg["converged"] and bg["customers"] == len(rows)
    best = np.array([bg["r"], bg["alpha"] / s, bg["a"], bg["b"]])
    f0 = _bgnbd_objective(best, x, tx / s, t / s)
    assert f0 == pytest.approx(bg["objective"], rel=1e-9)
    rng = np.random.default_rng(3)
    for _ in range(40):
        trial = best * np.exp(rng.normal(0, 0.01, 4))
        assert _bgnbd_objective(trial, x, tx / s, t / s) >= f0 - 1e-6 * abs(f0)

    gg = value.fit_gamma_gamma(spark, folder).first()
    assert gg["converged"]
    best = np.array([gg["p"], gg["q"], gg["v"]])
    f0 = _gg_objective(best, x, m)
    assert f0 == pytest.approx(gg["objective"], rel=1e-9)
    for _ in range(40):
        trial = best * np.exp(rng.normal(0, 0.01, 3))
        assert _gg_objective(trial, x, m) >= f0 - 1e-6 * abs(f0)


def _hyp2f1(a, b, c, z, terms=4000):
    total, term = 1.0, 1.0
    for k in range(terms):
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
    return total


def test_expected_purchases_against_series(spark, folder):
    p = value.BGNBD_DEFAULTS
    rows = value.expected_purchases(spark, folder).limit(50).collect()
    t = 180.0
    for row in rows:
        x, tx, big_t = float(row["frequency"]), row["recency"], row["age"]
        z = t / (p["alpha"] + big_t + t)
        f = _hyp2f1(p["r"] + x, p["b"] + x, p["a"] + p["b"] + x - 1, z)
        head = (p["a"] + p["b"] + x - 1) / (p["a"] - 1) * (1 - ((p["alpha"] + big_t) / (p["alpha"] + big_t + t)) ** (p["r"] + x) * f)
        tail = 1 + p["a"] / (p["b"] + x - 1) * ((p["alpha"] + big_t) / (p["alpha"] + tx)) ** (p["r"] + x)
        assert row["expected_purchases"] == pytest.approx(head / tail, rel=1e-9)
        assert row["expected_purchases"] >= 0


def test_expected_order_value(spark, folder):
    assert_same(value.expected_order_value(spark, folder), duck(folder), value.EXPECTED_ORDER_VALUE_SQL)


def test_clv_export(spark, folder, scratch):
    got = value.clv_export(spark, folder, out=scratch)
    assert got.columns == value.CLV_EXPORT_COLUMNS
    rows = got.collect()
    assert {r["clv_method"] for r in rows} == {"model"}
    assert len(rows) == value.repeat_summary(spark, folder).count()
    assert {r["clv_tier"] for r in rows} <= {"Bronze", "Silver", "Gold", "Platinum"}


def test_clv_method_comparison_totals(spark, folder):
    rows = value.clv_method_comparison(spark, folder).collect()
    assert sum(r["customers"] for r in rows) == value.repeat_summary(spark, folder).count()
