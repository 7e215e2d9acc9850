"""Activity jobs and the sales cube against DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same, duck

from basketlens.plans import activity, sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", ["rolling_active_customers", "repeat_purchase_survival", "gateway_products"])
def test_jobs(spark, folder, name):
    assert_same(getattr(activity, name)(spark, folder), duck(folder), getattr(activity, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("days", [1, 7])
def test_other_periods_of_activity(spark, folder, days):
    assert_same(activity.rolling_active_customers(spark, folder, days), duck(folder), activity.rolling_active_customers_sql(days))


def test_sales_cube(spark, folder):
    assert_same(sales.sales_cube(spark, folder), duck(folder), sales.SALES_CUBE_SQL)
