"""The consolidated sales and the segment refresh against DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import assert_same, duck

from basketlens.functions.dates import ntz_literal
from basketlens.operators.consolidation import changed_segments
from basketlens.plans import consolidation, segments
from basketlens.sources import csv_extracts, tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def duck_with_extract(spark, folder, scratch):
    """DuckDB with the typed extract lines, which tests of the CSV parser cover, as view ``extract``."""
    lines = csv_extracts.valid_lines(csv_extracts.parse_csv_lines(tables.invoice_csv(spark, folder)))
    lines.write.parquet(f"{scratch}/extract")
    con = duck(folder)
    con.execute(f"CREATE VIEW extract AS SELECT * FROM read_parquet('{scratch}/extract/*.parquet')")
    return con


def test_consolidated_transactions(spark, folder, scratch):
    got = consolidation.consolidated_transactions(spark, folder, f"{scratch}/out")
    assert_same(got, duck_with_extract(spark, folder, scratch), f"WITH {consolidation.consolidated_sql('extract')} SELECT * FROM consolidated")


def test_segment_refresh(spark, folder, scratch):
    got = consolidation.crm_segment_refresh(spark, folder, f"{scratch}/out")
    assert_same(got, duck_with_extract(spark, folder, scratch), consolidation.crm_segment_refresh_sql("extract"))
    # The delivered changes bring the old segments up to date.
    new = {r.customer_id: r.segment for r in segments.rfm_table(spark, folder).collect()}
    new.update({r.customer_id: r.new_segment for r in got.collect()})
    assert new == {r.customer_id: r.segment for r in spark.read.parquet(f"{scratch}/out/segments").collect()}


def test_only_new_segments_are_delivered(spark):
    table = lambda rows: spark.createDataFrame(
        [(c, s, score, 1, 1, 1) for c, s, score in rows], "customer_id long, segment string, rfm_score string, recency long, frequency long, monetary long"
    )
    before = table([(1, "Lost", "111"), (2, "Lost", "111"), (3, None, "111")])
    after = table([(1, "Lost", "112"), (2, "At Risk", "233"), (3, "Lost", "111"), (4, "Lost", "111")])
    assert sorted(r[:3] for r in changed_segments(before, after).collect()) == [(2, "Lost", "At Risk"), (3, None, "Lost"), (4, None, "Lost")]
