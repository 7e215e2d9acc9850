"""Whole jobs over a folder of corpus tables, taking ``(spark, folder)``.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    chat_repair,
    decontamination,
    fingerprints,
    lexical_search,
    packing,
    quality,
    secret_formats,
    token_files,
    url_rules,
    warc,
)
from basketlens.llm import near_duplicates as copies
from basketlens.llm import repeated_text as repeats
from basketlens.session import work_folder
from basketlens.sources.tables import table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents", "doc_id", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document ten-word windows of benchmark items cover."""
    return decontamination.contamination_report(
        _documents(spark, folder), _table(spark, folder, "benchmark", "item_id", "text")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    archives = work_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages", "page_id", "url", "html"), archives)
    records = warc.read_archives(spark, archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, folder), ids=False).drop("ids")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations with repaired roles, rendered for training."""
    return chat_repair.format_conversations(_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, by a classifier trained on four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = _table(spark, folder, "labels", "doc_id", "quality")
    out = quality.held_out(F.col("doc_id"))
    model = quality.fit_quality(docs, labels.where(~out))
    return quality.score_quality(docs, model).select("doc_id", out.alias("held_out"), "score", "predicted")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to segment files and list the documents read back."""
    files = work_folder(spark, "tokens")
    token_files.write_token_files(_documents(spark, folder), files)
    return token_files.read_token_files(spark, files, ids=False).drop("ids")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages", "page_id", "url"), url_rules.rule_table(spark, URL_RULES))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 percent of their word pairs."""
    found = copies.near_duplicates(_documents(spark, folder), size=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice."""
    cut = repeats.remove_repeats(_documents(spark, folder))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return cut.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold secrets, by the fixed rules and by formats learned from what these find."""
    docs = _documents(spark, folder)
    found = secret_formats.find_secrets(docs, secret_formats.learn_formats(secret_formats.labelled_credentials(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: ~s["learned"])
    counts = [F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_formats.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(_documents(spark, folder), _table(spark, folder, "benchmark", "item_id", "text"))
