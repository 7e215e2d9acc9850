"""Sales and cohort reports against DuckDB, and approximate reports within their bounds."""

from __future__ import annotations

import math
import os

import pytest
from oracle import assert_same, duck

from basketlens.plans import sales
from basketlens.plans.transactions import CLEAN_LINES_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize(
    "name",
    [
        "sales_kpis",
        "order_frequency_distribution",
        "new_vs_returning",
        "order_value_distribution",
        "cohort_activity",
    ],
)
def test_unordered_reports(spark, folder, name):
    assert_same(getattr(sales, name)(spark, folder), duck(folder), getattr(sales, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["monthly_revenue", "weekday_revenue", "cohort_retention", "revenue_concentration"])
def test_ordered_reports(spark, folder, name):
    got = getattr(sales, name)(spark, folder)
    if name == "revenue_concentration":
        got = got.orderBy("rank")
    assert_same(got, duck(folder), getattr(sales, f"{name.upper()}_SQL"), ordered=True)


def test_approx_distinct_customers_monthly(spark, folder):
    got = {r["year_month"]: r["customers_estimate"] for r in sales.approx_distinct_customers_monthly(spark, folder).collect()}
    exact = dict(
        duck(folder).execute(
            f"WITH {CLEAN_LINES_SQL} SELECT year_month, count(DISTINCT customer_id) FROM clean GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_invoice_value_quantiles(spark, folder):
    rows = sales.approx_invoice_value_quantiles(spark, folder).orderBy("p").collect()
    totals = sorted(
        float(r[0])
        for r in duck(folder).execute(f"WITH {CLEAN_LINES_SQL} SELECT sum(revenue) FROM clean GROUP BY invoice").fetchall()
    )
    n = len(totals)
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99]
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        assert r["invoices"] == n
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, t in enumerate(totals) if abs(t - r["value"]) < 1e-9]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.001 * n + 1
