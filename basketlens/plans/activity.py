"""Jobs on customer activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import activity
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines


def rolling_active_customers(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Distinct customers in the 30 days up to each date, to see whether the active base grows."""
    return activity.rolling_active_customers(clean_lines(spark, folder), days)


def repeat_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still without a second purchase n days after the first, to time the second-order offer."""
    return activity.repeat_purchase_survival(clean_lines(spark, folder))


def gateway_products(spark: SparkSession, folder: str, window: int = 90) -> DataFrame:
    """Which products in a first purchase lead to further ones, to choose what acquisition campaigns offer."""
    return activity.gateway_products(clean_lines(spark, folder), window)


def rolling_active_customers_sql(days: int = 30) -> str:
    return f"""WITH {CLEAN_LINES_SQL},
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(min(invoice_ts) AS DATE), CAST(max(invoice_ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM clean),
bought AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM clean)
SELECT date, count(DISTINCT customer_id) AS active_customers
FROM calendar LEFT JOIN bought ON day BETWEEN date - INTERVAL {days - 1} DAY AND date GROUP BY date"""


ROLLING_ACTIVE_CUSTOMERS_SQL = rolling_active_customers_sql()

REPEAT_PURCHASE_SURVIVAL_SQL = f"""WITH {CLEAN_LINES_SQL},
bought AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM clean),
per AS (SELECT customer_id, list_sort(list(day)) AS days FROM bought GROUP BY 1),
waited AS (
  SELECT coalesce(days[2], (SELECT max(day) FROM bought)) - days[1] AS days, days[2] IS NOT NULL AS back FROM per),
counts AS (SELECT days, count(*) FILTER (back) AS returned, count(*) FILTER (NOT back) AS censored FROM waited GROUP BY 1),
risk AS (SELECT *, CAST(sum(returned + censored) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts)
SELECT days, at_risk, returned, censored, product(1 - returned / at_risk) OVER (ORDER BY days) AS survival FROM risk"""

GATEWAY_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_SQL},
dated AS (SELECT *, CAST(invoice_ts AS DATE) AS day FROM clean),
taken AS (
  SELECT customer_id, min(day) AS first FROM dated GROUP BY 1 HAVING (SELECT max(day) FROM dated) - min(day) >= 90),
later AS (
  SELECT t.customer_id, t.first, count(d.day) > 0 AS back, coalesce(sum(d.revenue), 0) AS revenue
  FROM taken t LEFT JOIN dated d ON d.customer_id = t.customer_id AND d.day > first AND d.day - first <= 90 GROUP BY 1, 2),
began AS (
  SELECT DISTINCT l.customer_id, stock_code, back, l.revenue FROM later l JOIN dated d ON d.customer_id = l.customer_id AND day = first
  WHERE substr(stock_code, 1, 1) BETWEEN '0' AND '9')
SELECT stock_code, count(*) AS customers, count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS return_rate,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_later_revenue,
       (SELECT count(*) FILTER (back) / count(*) FROM later) AS overall_return_rate
FROM began GROUP BY 1"""
