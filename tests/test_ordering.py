"""Positions, running sums, previous values and exact quantiles against a
brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators.ordering import value_counts_running, with_previous, with_running
from basketlens.operators.quantiles import exact_percentiles, quartile_cuts, quartile_score


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holding a third of the rows, many small ones.
        g = 0 if rng.random() < 0.34 else rng.randint(1, 60)
        out.append((i, g, rng.choice([1.0, 2.0, 2.0, 3.5, rng.random() * 100]), rng.randint(0, 10**6)))
    return out


def test_with_running(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g long, v double, t long")
    got = with_running(df, [F.col("v").desc(), F.col("id").asc()], by=["g"], sums={"cum": F.col("v")},
                       position="pos").collect()
    want = {}
    for g in {r[1] for r in rows}:
        grp = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        acc = 0.0
        for pos, r in enumerate(grp, start=1):
            acc += r[2]
            want[r[0]] = (pos, acc)
    assert len(got) == len(rows)
    for r in got:
        assert r["pos"] == want[r["id"]][0]
        assert r["cum"] == pytest.approx(want[r["id"]][1])


def test_global_running(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, "id long, g long, v double, t long")
    got = {r["id"]: r["position"] for r in with_running(df, [F.col("t").asc(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_with_previous(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "id long, g long, v double, t long").dropDuplicates(["g", "t"])
    data = df.collect()
    got = {(r["g"], r["t"]): r["prev"] for r in with_previous(df, "t", ["g"], name="prev").collect()}
    for g in {r["g"] for r in data}:
        ts = sorted(r["t"] for r in data if r["g"] == g)
        for i, t in enumerate(ts):
            assert got[(g, t)] == (ts[i - 1] if i else None)


def test_value_counts_and_quantiles(spark):
    rows = _rows(seed=4)
    df = spark.createDataFrame(rows, "id long, g long, v double, t long")
    vals = [r[2] for r in rows]
    vc = {r["v"]: (r["n"], r["below"]) for r in value_counts_running(df, "v").collect()}
    for v in set(vals):
        assert vc[v] == (vals.count(v), sum(1 for x in vals if x < v))
    q = exact_percentiles(df, "v", [0.1, 0.4, 0.7, 0.9], ["a", "b", "c", "d"]).first()
    for name, p in zip("abcd", [0.1, 0.4, 0.7, 0.9]):
        assert q[name] == pytest.approx(float(np.quantile(vals, p)))
    cuts = quartile_cuts(df, "v", "_c")
    scored = df.crossJoin(cuts).select("v", quartile_score("v", "_c").alias("s")).collect()
    n = len(vals)
    for r in scored:
        lo, ties = sum(1 for x in vals if x < r["v"]), vals.count(r["v"])
        assert r["s"] == -(-(4 * lo + 2 * ties + 2) // n)


def test_quartile_scores_of_the_fixed_examples(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 2, 3, 3, 4, 9])], "id long, v double")
    cuts = quartile_cuts(df, "v", "_c")
    got = [r["s"] for r in df.crossJoin(cuts).select("id", quartile_score("v", "_c").alias("s")).orderBy("id").collect()]
    assert got == [1, 1, 1, 2, 3, 3, 4, 4]
    same = spark.createDataFrame([(i, 5.0) for i in range(8)], "id long, v double")
    cuts = quartile_cuts(same, "v", "_c")
    assert {r["s"] for r in same.crossJoin(cuts).select(quartile_score("v", "_c").alias("s")).collect()} == {3}
