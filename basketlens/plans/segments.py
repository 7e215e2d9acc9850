"""RFM segmentation jobs: the segment table, its export and the reports
over it, the playbook joins and the per-country variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import approx, cleaning, rfm
from basketlens.plans.transactions import CLEAN_LINES_SQL, clean_lines
from basketlens.session import work_folder
from basketlens.sources import tables
from basketlens.sources.sinks import export_csv, write_table


def rfm_table(spark: SparkSession, folder: str, segments: Sequence[str] | None = None,
              visits: DataFrame | None = None) -> DataFrame:
    """Score every clean customer and name a segment (lazy).

    ``visits`` is the visit table of the clean lines, if it is at hand.
    """
    sales = clean_lines(spark, folder) if visits is None else visits
    return rfm.filter_segments(rfm.compute_rfm(sales), segments)


def rfm_segment_export(
    spark: SparkSession, folder: str, out: str | None = None, segments: Sequence[str] | None = None
) -> DataFrame:
    """Build the segment table, write it as a Parquet table and as CSV with a
    header row, and return the table."""
    base = out or work_folder(spark, "rfm_segment_export")
    table = write_table(rfm_table(spark, folder, segments), f"{base}/table")
    export_csv(table, f"{base}/csv")
    return table


def rfm_kpis(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    return rfm.rfm_kpis(rfm_table(spark, folder, segments))


def segment_sizes(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    return rfm.segment_sizes(rfm_table(spark, folder, segments))


def segment_revenue(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    return rfm.segment_revenue(rfm_table(spark, folder, segments))


def segment_profile(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    return rfm.segment_profile(rfm_table(spark, folder, segments))


def campaign_playbook(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    return rfm.campaign_playbook(rfm_table(spark, folder, segments), tables.playbook(spark, folder))


def customer_playbook_actions(
    spark: SparkSession, folder: str, out: str | None = None, segments: Sequence[str] | None = None
) -> DataFrame:
    """Per customer, the segment and its ordered campaign actions, written
    as a table for a CRM load."""
    actions = rfm.customer_playbook_actions(rfm_table(spark, folder, segments), tables.playbook(spark, folder))
    return write_table(actions, out or work_folder(spark, "customer_playbook_actions"))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores and segments from sketched percent ranks, for customer
    counts too large to rank exactly."""
    metrics = rfm.rfm_metrics(clean_lines(spark, folder))
    return approx.approx_rfm_scores(metrics).select(*rfm.RFM_COLUMNS)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-month movement of customers between RFM segments."""
    return rfm.segment_migration(clean_lines(spark, folder))


def rfm_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores and segments computed within each country as written,
    over identified valid lines of every country."""
    lines = cleaning.clean_transactions(tables.invoice_lines(spark, folder), country=None)
    return rfm.compute_rfm(lines, by=["country"])


# RFM in DuckDB over ``source``, ranked within groups of ``by`` when given.
def rfm_sql(source: str, by: str = "", as_of_per_group: bool = False) -> str:
    sel = f"{by}, " if by else ""
    ref_key = f" GROUP BY {by}" if as_of_per_group else ""
    ref_sel = f"{by}, " if as_of_per_group else ""
    ref_join = f"base JOIN ref USING ({by})" if as_of_per_group else "base, ref"
    whole = f"PARTITION BY {by}" if by else ""

    def score(col: str) -> str:
        lo = f"(rank() OVER ({whole} ORDER BY {col}) - 1)"
        ties = f"count(*) OVER (PARTITION BY {sel}{col})"
        n = f"count(*) OVER ({whole})"
        return f"CAST((4 * {lo} + 2 * {ties} + 2 + {n} - 1) // {n} AS INTEGER)"

    return f"""
base AS (
  SELECT {sel}customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS frequency,
         CAST(round_even(sum(revenue), 2) AS DECIMAL(38,2)) AS monetary
  FROM {source} GROUP BY {sel}customer_id),
ref AS (SELECT {ref_sel}max(last_ts) + INTERVAL 1 DAY AS as_of FROM base{ref_key}),
m AS (
  SELECT {sel}customer_id, CAST(date_diff('second', last_ts, as_of) // 86400 AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency, monetary
  FROM {ref_join}),
s AS (
  SELECT *, 5 - {score("recency")} AS recency_score, {score("frequency")} AS frequency_score,
         {score("monetary")} AS monetary_score
  FROM m),
rfm AS (
  SELECT {sel}customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
         CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR)
           AS rfm_score,
         CASE WHEN recency_score = 4 AND frequency_score = 4 AND monetary_score = 4 THEN 'Champions'
              WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Loyal Customers'
              WHEN recency_score >= 3 AND frequency_score <= 2 THEN 'Potential Loyalists'
              WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
              WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score >= 3 THEN 'About to Sleep'
              WHEN recency_score = 1 AND frequency_score = 1 AND monetary_score = 1 THEN 'Lost'
              ELSE 'Hibernating' END AS segment
  FROM s)"""


# The RFM table over clean lines, as the named CTE ``rfm``.
RFM_CTE_SQL = f"{CLEAN_LINES_SQL},{rfm_sql('clean')}"

RFM_SEGMENT_EXPORT_SQL = f"WITH {RFM_CTE_SQL} SELECT * FROM rfm"

RFM_KPIS_SQL = f"""WITH {RFM_CTE_SQL}
SELECT count(*) AS customers, avg(recency)::DOUBLE AS avg_recency, avg(frequency)::DOUBLE AS avg_frequency,
       avg(monetary)::DOUBLE AS avg_monetary FROM rfm"""

SEGMENT_SIZES_SQL = f"""WITH {RFM_CTE_SQL}
SELECT segment, count(*) AS customers FROM rfm GROUP BY segment ORDER BY customers DESC, segment"""

SEGMENT_REVENUE_SQL = f"""WITH {RFM_CTE_SQL}
SELECT segment, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,
       100.0 * sum(monetary)::DOUBLE / sum(sum(monetary)) OVER ()::DOUBLE AS share_pct
FROM rfm GROUP BY segment"""

SEGMENT_PROFILE_SQL = f"""WITH {RFM_CTE_SQL}
SELECT segment, 'recency' AS metric, avg(recency)::DOUBLE AS value FROM rfm GROUP BY segment
UNION ALL SELECT segment, 'frequency', avg(frequency)::DOUBLE FROM rfm GROUP BY segment
UNION ALL SELECT segment, 'monetary', avg(monetary)::DOUBLE FROM rfm GROUP BY segment"""

CAMPAIGN_PLAYBOOK_SQL = f"""WITH {RFM_CTE_SQL},
sizes AS (SELECT segment, count(*) AS customers FROM rfm GROUP BY segment)
SELECT s.segment, p.position, p.action, s.customers
FROM sizes s JOIN playbook p ON p.scope = 'segment' AND p.label = s.segment"""

CUSTOMER_PLAYBOOK_ACTIONS_SQL = f"""WITH {RFM_CTE_SQL},
lists AS (SELECT label AS segment, list(action ORDER BY position) AS actions
          FROM playbook WHERE scope = 'segment' GROUP BY label)
SELECT r.customer_id, r.segment, r.rfm_score, coalesce(l.actions, []::VARCHAR[]) AS actions
FROM rfm r LEFT JOIN lists l ON l.segment = r.segment"""

RFM_BY_COUNTRY_SQL = """WITH valid AS (
  SELECT *, quantity * price AS revenue FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT starts_with(invoice, 'C')
    AND quantity > 0 AND quantity <= 1000 AND price > 0 AND price <= 500),""" + rfm_sql(
    "valid", "country"
) + " SELECT * FROM rfm"

SEGMENT_MIGRATION_SQL = f"""WITH {CLEAN_LINES_SQL},
months AS (SELECT DISTINCT year_month AS snap FROM clean),
snap_lines AS (SELECT m.snap, c.* FROM months m JOIN clean c ON c.year_month <= m.snap),""" + rfm_sql(
    "snap_lines", "snap", as_of_per_group=True
) + """,
ordered AS (SELECT snap, lag(snap) OVER (ORDER BY snap) AS prev FROM months)
SELECT o.snap AS year_month, coalesce(p.segment, 'New') AS from_segment, c.segment AS to_segment,
       count(*) AS customers
FROM rfm c JOIN ordered o ON o.snap = c.snap AND o.prev IS NOT NULL
LEFT JOIN rfm p ON p.snap = o.prev AND p.customer_id = c.customer_id
GROUP BY 1, 2, 3"""
