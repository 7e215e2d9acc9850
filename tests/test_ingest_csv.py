"""CSV extract parsing against an independent line-by-line parser, and
idempotent ingestion."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from basketlens.plans import ingest
from basketlens.sources import csv_extracts

HEADER = csv_extracts.CSV_HEADER


def split_strict(text: str):
    """Split one CSV line; None when quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            if '"' in text[i:j]:
                return None
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def expected_row(line: str):
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    if text.strip() == "" or text == HEADER:
        return "skip"
    f = split_strict(text)
    if f is None or len(f) != 8:
        return None
    if not re.fullmatch(r"-?\d+", f[3]) or not -(2**31) <= int(f[3]) < 2**31:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f[4]):
        return None
    try:
        ts = dt.datetime.strptime(f[4], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if not re.fullmatch(r"-?\d+(\.\d{1,4})?", f[5]) or len(f[5].lstrip("-").split(".")[0]) > 14:
        return None
    if f[6] and (not re.fullmatch(r"\d+(\.0+)?", f[6]) or int(f[6].split(".")[0]) >= 2**63):
        return None
    cust = int(f[6].split(".")[0]) if f[6] else None
    return (f[0], f[1], f[2] or None, int(f[3]), ts, Decimal(f[5]), cust, f[7])


def _check(spark, raw_rows, got_rows):
    want = {}
    for fname, no, line in raw_rows:
        row = expected_row(line)
        if row not in ("skip", None):
            want[(fname, no)] = row
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in csv_extracts.LINE_COLUMNS) for r in got_rows}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, (k, got[k], v)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_matches_line_parser(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    raw = spark.read.parquet(os.path.join(folder, "invoice_csv.parquet")).collect()
    lines = ingest.ingest_invoice_csv(spark, folder, out=scratch)
    _check(spark, [(r["file_name"], r["line_no"], r["line"]) for r in raw], lines.collect())
    first = spark.read.parquet(os.path.join(scratch, "lines")).count()
    held = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    again = ingest.ingest_invoice_csv(spark, folder, out=scratch)
    assert again.count() == first
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == held


def test_odd_lines(spark):
    # Made-up extract lines covering quoting, blanks, headers and bad fields.
    lines = [
        "﻿" + HEADER,
        '1,A,"Mug, large",2,2023-01-02 10:00:00,1.50,123.0,United Kingdom\r',
        '2,B,"6"" frame",1,2023-01-02 10:00:00,2.125,,France',
        "",
        "   ",
        HEADER,
        "3,C,x,1,2023-02-30 10:00:00,1.00,1.0,UK",
        "4,D,x,one,2023-01-02 10:00:00,1.00,1.0,UK",
        "5,E,x,1,2023-01-02 10:00:00,1.00001,1.0,UK",
        "6,F,x,1,2023-01-02 10:00:00,1.00,1.5,UK",
        '7,G,"open,1,2023-01-02 10:00:00,1.00,1.0,UK',
        "8,H,x,1,2023-01-02 10:00:00,1.00,1.0",
        "9,I,x,1,2023-01-02 10:00:00,1.00,1.0,UK,extra",
        "10,J,,-3,2023-01-02 10:00:00,-1.00,,  Spaced  ",
        "11,K,x,99999999999,2023-01-02 10:00:00,1.00,1.0,UK",
    ]
    raw = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(raw, "file_name string, line_no long, line string")
    parsed = csv_extracts.parse_csv_lines(df)
    _check(spark, raw, csv_extracts.valid_lines(parsed).collect())
    reasons = {r["line_no"]: r["reason"] for r in csv_extracts.quarantined_lines(parsed).collect()}
    assert reasons == {7: "bad_date", 8: "bad_quantity", 9: "bad_price", 10: "bad_customer_id",
                       11: "malformed_quotes", 12: "field_count", 13: "field_count", 15: "bad_quantity"}


def test_lines_at_the_edge_of_the_rules(spark, scratch):
    # Made-up extract lines with the rows they must give, written by hand.
    lines = [",A,x,1,2023-01-02 10:10:59,1.00,1.0,UK", "2,B,x,1,2023-01-02 10:10:60,1.00,1.0,UK", "3,C,x,1,2023-01-02 10:10:10,1.00,1.0,UK\r\r"]
    raw = spark.createDataFrame([("f.csv", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in csv_extracts.parse_csv_lines(raw).collect()}
    assert (rows[0]["reason"], rows[0]["invoice"], rows[0]["stock_code"]) == (None, "", "A")
    assert rows[0]["invoice_ts"] == dt.datetime(2023, 1, 2, 10, 10, 59)
    assert (rows[1]["reason"], rows[2]["reason"], rows[2]["country"]) == ("bad_date", None, "UK\r")
    spark.createDataFrame([(HEADER,), ("1,A,x,1,N/A,1.00,1.0,UK",)], "value string").coalesce(1).write.text(scratch + "/csv")
    (row,) = csv_extracts.read_transactions(spark, scratch + "/csv").collect()
    assert (row["invoice"], row["invoice_ts"], row["customer_id"]) == ("1", None, 1)


def test_quarantine_summary_totals(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    rows = ingest.csv_quarantine_summary(spark, folder, out=scratch).collect()
    raw = spark.read.parquet(os.path.join(folder, "invoice_csv.parquet")).collect()
    bad = sum(1 for r in raw if expected_row(r["line"]) is None)
    assert sum(r["lines"] for r in rows) == bad
