"""Cleaning, its report, quarantine, return rates and country sales against DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same, duck

from basketlens.plans import transactions as tr


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param) if request.param != "odd" else os.path.join(
        os.path.dirname(data_root.rstrip("/")) if not os.path.isdir(os.path.join(data_root, "odd")) else data_root,
        "odd",
    )
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_clean_transactions(spark, folder, scratch):
    got = tr.clean_transactions(spark, folder, out=os.path.join(scratch, "tx"))
    assert_same(got, duck(folder), tr.CLEAN_TRANSACTIONS_SQL)


def test_cleaning_report(spark, folder):
    assert_same(tr.cleaning_report(spark, folder), duck(folder), tr.CLEANING_REPORT_SQL)


def test_rejected_lines(spark, folder, scratch):
    got = tr.rejected_lines(spark, folder, out=os.path.join(scratch, "q"))
    assert_same(got, duck(folder), tr.REJECTED_LINES_SQL)


def test_cancellation_rates(spark, folder):
    assert_same(tr.cancellation_rates(spark, folder), duck(folder), tr.CANCELLATION_RATES_SQL)


def test_sales_by_country(spark, folder):
    assert_same(tr.sales_by_country(spark, folder), duck(folder), tr.SALES_BY_COUNTRY_SQL)


def test_filter_dates_bounds(spark, folder):
    got = tr.filter_dates(spark, folder, "2023-03-01", "2023-03-31")
    sql = tr.CLEAN_TRANSACTIONS_SQL + " WHERE CAST(invoice_ts AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'"
    assert_same(got, duck(folder), sql)
