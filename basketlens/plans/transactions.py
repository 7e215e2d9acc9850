"""Jobs over the raw invoice lines: cleaning, its report and quarantine,
return rates and the date filter.

Each job takes the folder holding the input tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the input
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.session import work_folder
from basketlens.sources import tables
from basketlens.sources.sinks import write_table


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean transaction table of ``folder``'s invoice lines (lazy)."""
    return cleaning.clean_transactions(tables.invoice_lines(spark, folder))


def clean_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the invoice lines and write the cleaned line table.

    Returns the written table, so readers start from the files.
    """
    path = out or work_folder(spark, "clean_transactions")
    return write_table(clean_lines(spark, folder), path)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of what cleaning removed and what the clean lines cover."""
    return cleaning.cleaning_report(tables.invoice_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every removed line with its first failing rule to a quarantine
    table, and return lines and revenue per reason."""
    path = out or work_folder(spark, "rejected_lines")
    quarantine = write_table(cleaning.rejected_lines(tables.invoice_lines(spark, folder)), path)
    return cleaning.rejected_summary(quarantine)


def filter_dates(
    spark: SparkSession, folder: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Clean lines whose calendar date lies in [start_date, end_date]."""
    return cleaning.filter_dates(clean_lines(spark, folder), start_date, end_date)


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each identified home-market customer's invoices that are returns."""
    return cleaning.cancellation_rates(tables.invoice_lines(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, customers, invoices and revenue per country as written, over
    identified valid lines of every country."""
    lines = cleaning.clean_transactions(tables.invoice_lines(spark, folder), country=None)
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )


# Clean lines in DuckDB: the common start of the reference SQL below.
CLEAN_LINES_SQL = """
clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         starts_with(invoice, 'C') AS is_cancel,
         quantity * price AS revenue,
         CAST(year(invoice_ts) AS INTEGER) AS year,
         CAST(month(invoice_ts) AS INTEGER) AS month,
         strftime(invoice_ts, '%A') AS day_of_week,
         strftime(invoice_ts, '%Y-%m') AS year_month
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND country = 'United Kingdom' AND NOT starts_with(invoice, 'C')
    AND quantity > 0 AND quantity <= 1000 AND price > 0 AND price <= 500
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_SQL} SELECT * FROM clean"

FILTER_DATES_SQL = CLEAN_TRANSACTIONS_SQL

CLEANING_REPORT_SQL = f"""
WITH {CLEAN_LINES_SQL},
raw AS (SELECT count(*) AS raw_records FROM invoice_lines),
c AS (SELECT count(*) AS clean_records, count(DISTINCT customer_id) AS unique_customers,
             count(DISTINCT invoice) AS unique_invoices, min(invoice_ts) AS date_min,
             max(invoice_ts) AS date_max, sum(revenue) AS revenue FROM clean)
SELECT raw_records, clean_records, raw_records - clean_records AS records_removed,
       round_even(100.0 * (raw_records - clean_records) / raw_records, 1) AS pct_removed,
       unique_customers, unique_invoices, date_min, date_max,
       CAST(round_even(revenue, 2) AS DECIMAL(38,2)) AS total_revenue
FROM raw, c
"""

REJECTED_LINES_SQL = """
WITH r AS (
  SELECT CASE WHEN customer_id IS NULL THEN 'no_customer'
              WHEN country IS DISTINCT FROM 'United Kingdom' THEN 'other_country'
              WHEN starts_with(invoice, 'C') THEN 'cancelled'
              WHEN NOT coalesce(quantity > 0 AND quantity <= 1000, false) THEN 'bad_quantity'
              WHEN NOT coalesce(price > 0 AND price <= 500, false) THEN 'bad_price' END AS reason,
         quantity * price AS revenue
  FROM invoice_lines)
SELECT reason, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

CANCELLATION_RATES_SQL = """
SELECT customer_id, count(DISTINCT invoice) AS invoices,
       count(DISTINCT CASE WHEN starts_with(invoice, 'C') THEN invoice END) AS cancelled_invoices,
       coalesce(count(DISTINCT CASE WHEN starts_with(invoice, 'C') THEN invoice END)::DOUBLE
                / nullif(count(DISTINCT invoice), 0), 0.0) AS cancel_rate
FROM invoice_lines
WHERE customer_id IS NOT NULL AND country = 'United Kingdom'
GROUP BY customer_id
"""

SALES_BY_COUNTRY_SQL = """
SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice) AS invoices, CAST(sum(quantity * price) AS DECIMAL(38,4)) AS revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT starts_with(invoice, 'C')
  AND quantity > 0 AND quantity <= 1000 AND price > 0 AND price <= 500
GROUP BY country
"""
