"""Sales, order and cohort report jobs over the clean lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import cleaning, sales
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines
from basketlens.sources import tables


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_kpis(clean_lines(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue(clean_lines(spark, folder))


def order_frequency_distribution(spark: SparkSession, folder: str, cap: int = 20) -> DataFrame:
    return sales.order_frequency_distribution(clean_lines(spark, folder), cap)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_concentration(clean_lines(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_revenue(clean_lines(spark, folder))


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return sales.new_vs_returning(clean_lines(spark, folder))


def order_value_distribution(spark: SparkSession, folder: str, cap: float = 500.0, bins: int = 50) -> DataFrame:
    return sales.order_value_distribution(clean_lines(spark, folder), cap, bins)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cohort_activity(clean_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str, cohorts: int = 12, periods: int = 12) -> DataFrame:
    return sales.cohort_retention(clean_lines(spark, folder), cohorts, periods)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_customers_monthly(clean_lines(spark, folder))


def approx_invoice_value_quantiles(
    spark: SparkSession, folder: str, probs: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    return sales.approx_invoice_value_quantiles(clean_lines(spark, folder), probs)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of all countries by month, country and weekday with every subtotal, to drill down in."""
    return sales.sales_cube(cleaning.clean_transactions(tables.invoice_lines(spark, folder), country=None))


SALES_KPIS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT count(*) AS total_lines, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, count(DISTINCT invoice) AS unique_invoices,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT invoice), 0) AS avg_invoice_value
FROM clean"""

MONTHLY_REVENUE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue FROM clean GROUP BY year_month ORDER BY year_month"""

ORDER_FREQUENCY_DISTRIBUTION_SQL = f"""WITH {CLEAN_LINES_SQL},
o AS (SELECT customer_id, least(count(DISTINCT invoice), 20) AS orders FROM clean GROUP BY customer_id)
SELECT CAST(orders AS BIGINT) AS orders, count(*) AS customers FROM o GROUP BY orders"""

REVENUE_CONCENTRATION_SQL = f"""WITH {CLEAN_LINES_SQL},
c AS (SELECT customer_id, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue FROM clean GROUP BY customer_id)
SELECT customer_id, revenue,
       row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank,
       100.0 * (sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING))::DOUBLE
         / (sum(revenue) OVER ())::DOUBLE AS cum_revenue_pct,
       100.0 * row_number() OVER (ORDER BY revenue DESC, customer_id) / count(*) OVER () AS cum_customer_pct
FROM c"""

WEEKDAY_REVENUE_SQL = f"""WITH {CLEAN_LINES_SQL},
d AS (SELECT CAST(i AS INTEGER) AS day_index,
             strftime(DATE '2024-01-01' + CAST(i - 1 AS INTEGER), '%A') AS day_of_week
      FROM range(1, 8) t(i)),
r AS (SELECT isodow(invoice_ts) AS day_index, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
      FROM clean GROUP BY 1)
SELECT d.day_index, d.day_of_week, r.revenue FROM d LEFT JOIN r USING (day_index) ORDER BY d.day_index"""

_ACTIVE_MONTHS_SQL = """
months AS (SELECT DISTINCT customer_id, year_month FROM clean),
cm AS (SELECT customer_id, year_month, min(year_month) OVER (PARTITION BY customer_id) AS cohort FROM months)"""

NEW_VS_RETURNING_SQL = f"""WITH {CLEAN_LINES_SQL},{_ACTIVE_MONTHS_SQL}
SELECT year_month, CASE WHEN year_month = cohort THEN 'New' ELSE 'Returning' END AS customer_type,
       count(*) AS customers
FROM cm GROUP BY 1, 2"""

ORDER_VALUE_DISTRIBUTION_SQL = f"""WITH {CLEAN_LINES_SQL},
t AS (SELECT invoice, least(sum(revenue)::DOUBLE, 500.0) AS x FROM clean GROUP BY invoice),
b AS (SELECT CAST(CASE WHEN x >= 500.0 THEN 50 ELSE floor(x / 10.0) + 1 END AS INTEGER) AS bin FROM t)
SELECT bin, (bin - 1) * 10.0 AS bin_low, bin * 10.0 AS bin_high, count(*) AS invoices FROM b GROUP BY bin"""

COHORT_ACTIVITY_SQL = f"""WITH {CLEAN_LINES_SQL},{_ACTIVE_MONTHS_SQL}
SELECT cohort, CAST((CAST(left(year_month, 4) AS INTEGER) * 12 + CAST(right(year_month, 2) AS INTEGER))
                   - (CAST(left(cohort, 4) AS INTEGER) * 12 + CAST(right(cohort, 2) AS INTEGER)) AS INTEGER)
         AS month_offset,
       count(*) AS customers
FROM cm GROUP BY 1, 2"""

COHORT_RETENTION_SQL = f"""WITH a AS ({COHORT_ACTIVITY_SQL}),
first AS (SELECT DISTINCT cohort FROM a ORDER BY cohort LIMIT 12)
SELECT cohort, CAST(max(CASE WHEN month_offset = 0 THEN customers END) AS BIGINT) AS cohort_size,
""" + ",\n".join(
    f"       100.0 * max(CASE WHEN month_offset = {k} THEN customers END)"
    f" / max(CASE WHEN month_offset = 0 THEN customers END) AS m{k}"
    for k in range(12)
) + """
FROM a WHERE cohort IN (SELECT cohort FROM first) GROUP BY cohort ORDER BY cohort"""

SALES_CUBE_SQL = """SELECT strftime(invoice_ts, '%Y-%m') AS year_month, country, strftime(invoice_ts, '%A') AS day_of_week,
       count(*) AS lines, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity * price) AS DECIMAL(38,4)) AS revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT starts_with(invoice, 'C')
  AND quantity > 0 AND quantity <= 1000 AND price > 0 AND price <= 500
GROUP BY CUBE (strftime(invoice_ts, '%Y-%m'), country, strftime(invoice_ts, '%A'))"""
