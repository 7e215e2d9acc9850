"""Product jobs: affinity, recommendations, purchase sequences, traced returns and price periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import feed, products
from basketlens.plans.feed import current_lines_sql
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines
from basketlens.session import work_folder
from basketlens.sources import tables
from basketlens.sources.sinks import write_table


def product_affinity(spark: SparkSession, folder: str, min_support: float = products.MIN_SUPPORT) -> DataFrame:
    """Pairs of products that appear on the same invoices, for bundles and cross-selling."""
    return products.product_affinity(clean_lines(spark, folder), min_support)


def cross_sell_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The products to recommend to each customer, with the bought product that speaks for each."""
    tx = clean_lines(spark, folder)
    return products.cross_sell(tx, products.product_affinity(tx), n)


def purchase_sequences(spark: SparkSession, folder: str, min_support: float = products.MIN_SEQUENCE_SUPPORT) -> DataFrame:
    """Orders in which many customers buy products over several days, to time follow-up offers."""
    return products.purchase_sequences(clean_lines(spark, folder), min_support)


def returns_traced_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned line with the purchase it most likely undoes, to see what comes back and how soon."""
    return products.trace_returns(tables.invoice_lines(spark, folder))


def price_periods(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every product's price periods, and return how far each till line departs from the price of its period."""
    periods = write_table(products.price_periods(tables.invoice_lines(spark, folder)), out or work_folder(spark, "price_periods"))
    return products.price_deviations(feed.latest_per_line(tables.line_feed(spark, folder)), periods)


_AFFINITY_SQL = f"""{CLEAN_LINES_SQL},
baskets AS (SELECT DISTINCT invoice, stock_code FROM clean WHERE substr(stock_code, 1, 1) BETWEEN '0' AND '9'),
total AS (SELECT count(DISTINCT invoice) AS baskets FROM baskets),
per AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices_together
  FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY 1, 2),
affinity AS (
  SELECT product_a, product_b, invoices_together, pa.n AS invoices_a, pb.n AS invoices_b,
         invoices_together / baskets AS support, invoices_together / pa.n AS confidence_ab,
         invoices_together / pb.n AS confidence_ba, invoices_together * baskets / (pa.n * pb.n) AS lift
  FROM pairs JOIN per pa ON pa.stock_code = product_a JOIN per pb ON pb.stock_code = product_b, total
  WHERE invoices_together / baskets >= 0.001)"""

PRODUCT_AFFINITY_SQL = f"WITH {_AFFINITY_SQL} SELECT * FROM affinity"

CROSS_SELL_RECOMMENDATIONS_SQL = f"""WITH {_AFFINITY_SQL},
directed AS (
  SELECT product_a AS p, product_b AS c, confidence_ab AS score FROM affinity
  UNION ALL SELECT product_b, product_a, confidence_ba FROM affinity),
bought AS (SELECT DISTINCT customer_id, stock_code FROM clean),
best AS (
  SELECT b.customer_id, d.c AS stock_code, d.score, d.p AS because FROM bought b JOIN directed d ON d.p = b.stock_code
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = d.c)
  QUALIFY row_number() OVER (PARTITION BY b.customer_id, d.c ORDER BY d.score DESC, d.p) = 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score, because
FROM best QUALIFY rank <= 10"""

RETURNS_TRACED_TO_SALES_SQL = """
WITH home AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND country = 'United Kingdom'),
returned AS (SELECT *, row_number() OVER () AS id FROM home WHERE starts_with(invoice, 'C') AND quantity < 0),
sold AS (SELECT * FROM home WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0)
SELECT r.customer_id, r.invoice, r.stock_code, r.invoice_ts, r.quantity, CAST(r.quantity * r.price AS DECIMAL(38,4)) AS value,
       s.invoice AS sale_invoice, s.invoice_ts AS sale_ts,
       CAST(date_diff('second', s.invoice_ts, r.invoice_ts) // 86400 AS BIGINT) AS days_to_return
FROM returned r LEFT JOIN sold s
  ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_ts <= r.invoice_ts
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_ts DESC NULLS LAST, s.invoice DESC) = 1"""

PRICE_PERIODS_SQL = f"""WITH {current_lines_sql()},
daily AS (
  SELECT stock_code, CAST(invoice_ts AS DATE) AS day, price FROM invoice_lines
  WHERE substr(stock_code, 1, 1) BETWEEN '0' AND '9' AND NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0
  GROUP BY stock_code, CAST(invoice_ts AS DATE), price
  QUALIFY row_number() OVER (PARTITION BY stock_code, CAST(invoice_ts AS DATE) ORDER BY count(*) DESC, price DESC) = 1),
changes AS (
  SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY stock_code ORDER BY day)),
periods AS (
  SELECT stock_code, day AS period_from, price AS period_price,
         CAST(lead(day) OVER (PARTITION BY stock_code ORDER BY day) - INTERVAL 1 DAY AS DATE) AS period_to
  FROM changes)
SELECT c.invoice, c.line_no, c.stock_code, c.invoice_ts, c.quantity, c.price, period_from, period_to, period_price,
       c.price - period_price AS deviation, CAST(c.quantity * (c.price - period_price) AS DECIMAL(38,4)) AS revenue_effect
FROM cur c LEFT JOIN periods p
  ON p.stock_code = c.stock_code AND CAST(c.invoice_ts AS DATE) BETWEEN period_from AND coalesce(period_to, DATE '9999-12-31')
WHERE substr(c.stock_code, 1, 1) BETWEEN '0' AND '9' AND NOT starts_with(c.invoice, 'C') AND c.quantity > 0 AND c.price > 0"""
