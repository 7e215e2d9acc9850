"""Ingestion jobs: store CSV extracts into a typed line table with a
quarantine, and the till feed into a line store keyed by invoice and line."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root
from basketlens.sources import csv_extracts, tables
from basketlens.sources.sinks import input_fingerprint, table_exists

log = logging.getLogger(__name__)


def _append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> int:
    """Append the rows of ``df`` whose keys are not yet in the table at ``path``."""
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        df = df.join(existing, keys, "left_anti")
    staged = df.cache()
    try:
        n = staged.count()
        if n or not table_exists(spark, path):
            staged.write.mode("append").parquet(path)
    finally:
        staged.unpersist()
    return n


def ingest_invoice_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the raw extract lines, quarantine invalid data lines, append
    valid lines to the typed line table, and return the table.

    Lines are keyed by (file_name, line_no): a second run over the same
    files appends nothing to either table.
    """
    base = out or ingest_folder(spark, folder)
    parsed = csv_extracts.parse_csv_lines(tables.invoice_csv(spark, folder))
    keys = ["file_name", "line_no"]
    added = _append_new(spark, csv_extracts.valid_lines(parsed), f"{base}/lines", keys)
    held = _append_new(spark, csv_extracts.quarantined_lines(parsed), f"{base}/quarantine", keys)
    log.info("invoice CSV: %d lines added, %d quarantined", added, held)
    return spark.read.parquet(f"{base}/lines")


def ingest_folder(spark: SparkSession, folder: str) -> str:
    return (
        f"{checkpoint_root(spark)}/basketlens/invoice_csv/"
        f"{input_fingerprint(spark, [tables.table_path(folder, 'invoice_csv')])}"
    )


def csv_quarantine_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the store extracts (if not done yet) and count quarantined
    lines per reason, for the data owners of the stores."""
    base = out or ingest_folder(spark, folder)
    ingest_invoice_csv(spark, folder, out=base)
    return spark.read.parquet(f"{base}/quarantine").groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
