"""Allowing and blocking URLs by host and path rules.

Each URL is expanded into the expressions that a rule could name: a suffix
of its host followed by a prefix of its path.  Expressions meet the rules in
an equi-join on the first bytes of their digests; the full digest then
confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL.

    The host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``.
    Both are empty for NULL and for texts without ``://``.
    """
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key_digits: int = 8) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``) with ``host``,
    ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  The
    longest rule wins, then the longer host, then the verdict that sorts
    last (``block`` over ``allow``).  URLs that no rule fits, NULL ones
    included, get ``default`` and a NULL rule.  Repeated pages are judged one
    by one; rules with a NULL host or path are ignored; other columns of
    ``pages`` are dropped.

    Only expressions with as many host labels and path characters as some
    rule has are made.  Those two lists reach the driver; host names and
    paths bound them, whatever the number of rules.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    shape = rules.agg(
        F.collect_set(F.size(F.split("host", r"\.", -1))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()

    def numbers(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in sorted(values)]).cast("array<int>")

    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict"
    ).withColumn("rule_digest", F.sha2("rule", 256))
    known = known.withColumn("short", F.substring("rule_digest", 1, key_digits))

    host, path = url_parts(F.col("url"))
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url").select(
        "row", "page_id", host.alias("host"), path.alias("path")
    )
    suffixes = F.transform(
        F.filter(numbers(shape["labels"]), lambda n: n <= F.size(F.split("host", r"\.", -1))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(numbers(shape["lengths"]), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    made = parts.withColumn(
        "expression",
        F.explode_outer(F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))),
    ).withColumn("url_digest", F.sha2("expression", 256))
    met = made.join(known, F.substring("url_digest", 1, key_digits) == F.col("short"), "left")
    # Equal short prefixes are only candidates; the full digests confirm them.
    best = F.max(
        F.when(
            F.col("url_digest") == F.col("rule_digest"), F.struct(F.length("rule").alias("size"), "host_length", "verdict", "rule")
        )
    ).alias("best")
    return (
        met.groupBy("row")
        .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules written down as (host, path, verdict) tuples."""
    return spark.createDataFrame(rules, RULE_SCHEMA)
