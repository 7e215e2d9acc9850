"""RFM segment table and its reports against DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same, duck

from basketlens.plans import segments as sg


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_rfm_segment_export(spark, folder, scratch):
    got = sg.rfm_segment_export(spark, folder, out=scratch)
    assert_same(got, duck(folder), sg.RFM_SEGMENT_EXPORT_SQL)
    header = None
    csv_dir = os.path.join(scratch, "csv")
    for name in sorted(os.listdir(csv_dir)):
        if name.endswith(".csv"):
            with open(os.path.join(csv_dir, name)) as fh:
                header = fh.readline().strip()
            break
    assert header == ",".join(got.columns)


@pytest.mark.parametrize(
    "name",
    ["rfm_kpis", "segment_revenue", "segment_profile", "campaign_playbook", "rfm_by_country"],
)
def test_reports(spark, folder, name):
    got = getattr(sg, name)(spark, folder)
    assert_same(got, duck(folder), getattr(sg, f"{name.upper()}_SQL"))


def test_segment_sizes_order(spark, folder):
    got = sg.segment_sizes(spark, folder)
    assert_same(got, duck(folder), sg.SEGMENT_SIZES_SQL, ordered=True)


def test_customer_playbook_actions(spark, folder, scratch):
    got = sg.customer_playbook_actions(spark, folder, out=scratch + "/a")
    assert_same(got, duck(folder), sg.CUSTOMER_PLAYBOOK_ACTIONS_SQL)


def test_approx_rfm_scores_within_bounds(spark, folder):
    exact = {r["customer_id"]: r for r in sg.rfm_table(spark, folder).collect()}
    approx = sg.approx_rfm_scores(spark, folder).collect()
    assert len(approx) == len(exact)
    n = len(exact)
    from collections import Counter

    for metric in ("recency", "frequency", "monetary"):
        values = [r[metric] for r in exact.values()]
        counts = Counter(values)
        ordered = sorted(counts)
        below, acc = {}, 0
        for v in ordered:
            below[v] = acc
            acc += counts[v]
        for r in approx:
            e = exact[r["customer_id"]]
            assert r[metric] == e[metric]
            got, want = r[f"{metric}_score"], e[f"{metric}_score"]
            if got != want:
                v = e[metric]
                q = (below[v] + (counts[v] + 1) / 2) / n
                assert min(abs(q - c) for c in (0.25, 0.5, 0.75)) <= 0.001, (metric, v, q, got, want)
                assert abs(got - want) == 1


def test_segment_migration(spark, folder):
    assert_same(sg.segment_migration(spark, folder), duck(folder), sg.SEGMENT_MIGRATION_SQL)
