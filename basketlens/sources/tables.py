"""Readers of the input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
select the declared columns with their declared types, so Catalyst prunes
every other column at the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw invoice line schema, one row per invoice line.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# The till feed: one row per delivery of an invoice line.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *LINE_SCHEMA.fields,
        T.StructField("line_no", T.IntegerType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

PLAYBOOK_SCHEMA = T.StructType(
    [
        T.StructField("playbook_id", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("action", T.StringType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("acquisition_cost", T.DecimalType(10, 4)),
        T.StructField("intervention_cost", T.DecimalType(10, 4)),
        T.StructField("save_rate", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, name)), schema)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch history of invoice lines, in the raw line schema."""
    return read_table(spark, folder, "invoice_lines", LINE_SCHEMA)


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Till-feed deliveries read as a batch table."""
    return read_table(spark, folder, "line_feed", FEED_SCHEMA)


def invoice_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw physical lines of the store CSV extracts."""
    return read_table(spark, folder, "invoice_csv", CSV_LINE_SCHEMA)


def playbook(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed lookup of marketing actions per segment and risk band."""
    return read_table(spark, folder, "playbook", PLAYBOOK_SCHEMA)


def cost_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed what-if grid of acquisition cost, contact cost, save rate, threshold."""
    return read_table(spark, folder, "cost_scenarios", SCENARIO_SCHEMA)
