"""Store CSV extracts: parsing raw lines into typed invoice lines, and
reading CSV files with the export header directly.

Raw lines arrive as rows (file_name, line_no, line).  Parsing is a chain of
JVM-side string functions: strip one trailing carriage return and a leading
byte-order mark, drop blank and header lines, check that the line is
well-formed CSV (comma separated, double-quote quoting with doubled quotes
inside), split it into fields, unquote them, and validate each typed field.
Lines that fail keep their raw text and the first reason in a quarantine
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import LINE_COLUMNS, LINE_SCHEMA

# The header line of the store extracts, and the mapping of its column
# names to the line schema.
CSV_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# One CSV field: quoted (doubled quotes inside) or unquoted without quotes or
# commas.  Written as an unrolled loop with possessive quantifiers so that
# long fields do not recurse once per character in the regex engine.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Fields of a line with a comma put in front, so that an empty first field counts.
_FIELDS = rf",({_FIELD})"

QUARANTINE_REASONS = ["malformed_quotes", "field_count", "bad_quantity", "bad_date", "bad_price", "bad_customer_id"]


def parse_csv_lines(raw: DataFrame) -> DataFrame:
    """Parse raw extract lines.

    Returns every data line (blank and header lines removed) with
    ``file_name``, ``line_no``, the cleaned ``text``, the typed line columns
    and ``reason`` (NULL for a valid line).
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), "^﻿", "")
    lines = raw.select("file_name", "line_no", "line", text.alias("text")).where(
        (F.trim(F.col("text")) != "") & (F.col("text") != CSV_HEADER)
    )
    well_formed = F.col("text").rlike(_LINE)
    fields = F.when(well_formed, F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_FIELDS), 1))
    # Quoted fields lose their outer quotes and have doubled quotes undone.
    def unquote(v: Column) -> Column:
        return F.when(v.startswith('"'), F.regexp_replace(F.regexp_replace(v, r'^"|"\z', ""), '""', '"')).otherwise(v)

    parsed = lines.withColumn("_f", F.transform(fields, unquote))
    f = [F.col("_f")[i] for i in range(8)]
    qty_ok = f[3].rlike(r"^-?[0-9]+\z") & F.expr("try_cast(_f[3] AS INT)").isNotNull()
    date_ok = f[4].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z")
    ts = F.try_make_timestamp_ntz(
        F.substring(f[4], 1, 4).cast("int"),
        F.substring(f[4], 6, 2).cast("int"),
        F.substring(f[4], 9, 2).cast("int"),
        F.substring(f[4], 12, 2).cast("int"),
        F.substring(f[4], 15, 2).cast("int"),
        F.substring(f[4], 18, 2).cast("decimal(8,6)"),
    )
    price_ok = f[5].rlike(r"^-?[0-9]+(\.[0-9]{1,4})?\z") & F.expr("try_cast(_f[5] AS DECIMAL(18,4))").isNotNull()
    cust_digits = F.regexp_extract(f[6], r"^([0-9]+)(\.0+)?\z", 1)
    cust_ok = (f[6] == "") | (f[6].rlike(r"^[0-9]+(\.0+)?\z") & F.expr("try_cast(regexp_extract(_f[6], '^([0-9]+)', 1) AS BIGINT)").isNotNull())
    reason = (
        F.when(~well_formed, "malformed_quotes")
        .when(F.size("_f") != 8, "field_count")
        .when(~qty_ok, "bad_quantity")
        .when(~date_ok | ts.isNull(), "bad_date")
        .when(~price_ok, "bad_price")
        .when(~cust_ok, "bad_customer_id")
    )
    valid = reason.isNull()
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.when(valid, f[0]).alias("invoice"),
        F.when(valid, f[1]).alias("stock_code"),
        F.when(valid, F.nullif(f[2], F.lit(""))).alias("description"),
        F.when(valid, F.expr("try_cast(_f[3] AS INT)")).alias("quantity"),
        F.when(valid, ts).alias("invoice_ts"),
        F.when(valid, F.expr("try_cast(_f[5] AS DECIMAL(18,4))")).alias("price"),
        F.when(valid & (f[6] != ""), cust_digits.cast("bigint")).alias("customer_id"),
        F.when(valid, f[7]).alias("country"),
        reason.alias("reason"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the valid rows, with file_name and line_no."""
    return parsed.where(F.col("reason").isNull()).select(*LINE_COLUMNS, "file_name", "line_no")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid data lines with their raw text and the first failing rule."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_transactions(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header into the line schema.

    Every field is read as text and cast by name; customer numbers written
    as decimals (``13085.0``) go through a decimal cast so they are kept.
    ``columns`` maps header names to schema names (the store export header
    by default); other columns are ignored.
    """
    mapping = columns or HEADER_COLUMNS
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    out = []
    types = {f.name: f.dataType for f in LINE_SCHEMA.fields}
    for src, dst in mapping.items():
        if dst == "customer_id":
            out.append(F.expr(f"try_cast(try_cast(`{src}` AS DECIMAL(38,4)) AS BIGINT)").alias(dst))
        elif dst == "invoice_ts":
            out.append(F.expr(f"try_cast(`{src}` AS TIMESTAMP_NTZ)").alias(dst))
        else:
            out.append(F.expr(f"try_cast(`{src}` AS {types[dst].simpleString()})").alias(dst))
    return df.select(*out).select(*LINE_COLUMNS)
