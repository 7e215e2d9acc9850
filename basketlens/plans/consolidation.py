"""Jobs over all sales: batch history, store extracts and the till feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import churn_models, feed, rfm
from basketlens.operators.consolidation import changed_segments, consolidate
from basketlens.plans.feed import current_lines_sql
from basketlens.plans.segments import rfm_sql, rfm_table
from basketlens.plans.transactions import CLEAN_LINES_SQL
from basketlens.session import work_folder
from basketlens.sources import csv_extracts, tables
from basketlens.sources.sinks import write_table


def all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of every source (lazy), the feed's in their current version."""
    return consolidate(
        {
            "history": tables.invoice_lines(spark, folder),
            "extract": csv_extracts.valid_lines(csv_extracts.parse_csv_lines(tables.invoice_csv(spark, folder))),
            "feed": feed.latest_per_line(tables.line_feed(spark, folder)),
        }
    )


def consolidated_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one clean transaction table over all sources, so that analyses can cover all sales."""
    return write_table(all_sales(spark, folder), out or work_folder(spark, "consolidated_transactions"))


def crm_segment_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the segments of all customers over all sales, and return those that
    changed since the batch history, for the CRM."""
    base = out or work_folder(spark, "crm_segment_refresh")
    sales = consolidated_transactions(spark, folder, f"{base}/transactions")
    refreshed = write_table(rfm.compute_rfm(sales), f"{base}/segments")
    return changed_segments(rfm_table(spark, folder), refreshed)


def churn_outlook(spark: SparkSession, folder: str, out: str | None = None, trees: int = 200) -> DataFrame:
    """Churn risk over the coming 90 days for every customer active today, over all sales."""
    return churn_models.churn_outlook(consolidated_transactions(spark, folder, out), trees=trees)


def consolidated_sql(extract: str) -> str:
    """All clean lines in DuckDB; ``extract`` names a view of the typed store extract lines."""
    return f"""{CLEAN_LINES_SQL}, {current_lines_sql()},
consolidated AS (
  SELECT *, 'history' AS source FROM clean
  UNION ALL
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, false AS is_cancel,
         quantity * price AS revenue, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
         strftime(invoice_ts, '%A') AS day_of_week, strftime(invoice_ts, '%Y-%m') AS year_month, source
  FROM (SELECT * EXCLUDE (feed_offset, arrived_at, line_no, revenue), 'feed' AS source FROM cur_clean
        UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no), 'extract' AS source FROM {extract})
  WHERE customer_id IS NOT NULL AND country = 'United Kingdom' AND NOT starts_with(invoice, 'C')
    AND quantity > 0 AND quantity <= 1000 AND price > 0 AND price <= 500)"""


def crm_segment_refresh_sql(extract: str) -> str:
    """The changed customers in DuckDB."""
    return f"""WITH {consolidated_sql(extract)},
before AS (SELECT * FROM (WITH {rfm_sql("clean")} SELECT * FROM rfm)),
after AS (SELECT * FROM (WITH {rfm_sql("consolidated")} SELECT * FROM rfm))
SELECT customer_id, b.segment AS old_segment, a.segment AS new_segment, a.rfm_score, a.recency, a.frequency, a.monetary
FROM after a LEFT JOIN before b USING (customer_id) WHERE a.segment IS DISTINCT FROM b.segment"""
