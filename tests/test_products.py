"""Product jobs against DuckDB, and with rows cut into many small parts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations, product

import pytest
from oracle import assert_same, duck

from basketlens.operators.ordering import join_latest
from basketlens.operators.products import frequent_pairs, purchase_sequences
from basketlens.plans import products


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", ["product_affinity", "cross_sell_recommendations", "returns_traced_to_sales", "price_periods"])
def test_jobs(spark, folder, name):
    assert_same(getattr(products, name)(spark, folder), duck(folder), getattr(products, f"{name.upper()}_SQL"))


def test_large_baskets_are_paired_in_blocks(spark):
    draw = random.Random(1)
    baskets = {f"i{i}": draw.sample(range(40), draw.choice([1, 3, 35])) for i in range(20)}
    rows = spark.createDataFrame([(i, p) for i, held in baskets.items() for p in held], "invoice string, product int")
    want = Counter(pair for held in baskets.values() for pair in combinations(sorted(held), 2))
    got = {(r[0], r[1]): r[2] for r in frequent_pairs(rows, block=4).collect()}
    assert got == want


def test_latest_row_is_found_across_slices(spark):
    draw = random.Random(2)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    group = lambda: draw.choice(["a"] * 8 + ["b", "c", None])  # most rows share one key
    history = [(group(), day(draw.randrange(300)), draw.randrange(5)) for _ in range(200)]
    events = [(i, group(), day(draw.randrange(300))) for i in range(300)]
    found = join_latest(
        spark.createDataFrame(events, "id int, k string, day date"),
        spark.createDataFrame(history, "k string, day date, v int"),
        ["k"], "day", "last", slices=16,
    )
    want = {i: max(((d, v) for k2, d, v in history if k2 == k and k and d <= at), default=None) for i, k, at in events}
    assert {r.id: r.last and tuple(r.last) for r in found.collect()} == want


def follows(days: list[set], sequence: tuple) -> bool:
    """Whether the products of a sequence were bought in its order, each on a later day."""
    rest = iter(days)
    return all(any(p in day for day in rest) for p in sequence)


@pytest.mark.parametrize("min_support", [0.25, 0.5])
def test_sequences_equal_a_full_search(spark, min_support):
    draw = random.Random(3)
    codes = ["10", "20", "30", "40x"]
    # Up to five days for each customer, some with several products; one customer bought everything every day.
    histories = {c: [set(draw.sample(codes, draw.choice([1, 1, 2]))) for _ in range(draw.randrange(1, 6))] for c in range(15)}
    histories[15] = [set(codes)] * 6
    lines = [(c, p, dt.datetime(2024, 1, 1 + d, h)) for c, days in histories.items() for d, held in enumerate(days) for p in held for h in (9, 17)]
    lines += [(99, "SHIP", dt.datetime(2024, 1, 1))]  # no product, so this customer doesn't count
    want = {}
    for length in range(2, 7):
        for sequence in product(codes, repeat=length):
            n = sum(follows(days, sequence) for days in histories.values())
            if n >= min_support * 16:
                want[sequence] = (n, n / 16)
    got = purchase_sequences(spark.createDataFrame(lines, "customer_id long, stock_code string, invoice_ts timestamp_ntz"), min_support)
    assert {tuple(r.products): (r.customers, r.support) for r in got.collect()} == want
    assert min_support > 0.25 or any(len(s) > 2 for s in want)


def test_no_lines_no_sequences(spark):
    assert purchase_sequences(spark.createDataFrame([], "customer_id long, stock_code string, invoice_ts timestamp_ntz")).isEmpty()
