"""The partner channel: typing its text exports, quarantining bad rows, and
running the dashboard and scoring job over the typed lines.

``partner_feed_ingest`` is a real ingest job. It writes the typed lines and
the quarantined rows to two Parquet tables in a fresh folder under the shared
checkpoint folder, reports how many rows were read, kept and quarantined, and
returns the typed table it wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, shift_calendar
from tillroll.operators import cleaning
from tillroll.plans import jobs, report_sql
from tillroll.session import scratch_path
from tillroll.sources import csv_io, partner_feed
from tillroll.sources.tables import read_feed_text, read_invoice_lines

log = logging.getLogger(__name__)

#: Types of the exported customer table, in the order of ``jobs.SCORING_CUSTOMER_COLUMNS``.
SCORED = (
    "customer_id long, recency long, frequency long, monetary double, r_score int, f_score int, m_score int, value_tier string, status string"
)


def partner_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the partner export, write typed and quarantine tables, and return the typed table."""
    text = read_feed_text(spark, tables_dir)
    base = scratch_path(spark, "partner-ingest")
    report = partner_feed.ingest(text, f"{base}/typed", f"{base}/quarantine")
    log.info("partner feed: read %d, kept %d, quarantined %d", report.read, report.kept, report.quarantined)
    return spark.read.parquet(f"{base}/typed")


def partner_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the partner export that fail parsing, with the first failing field and its raw text."""
    return partner_feed.quarantine(read_feed_text(spark, tables_dir))


def partner_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed partner lines (rows that parse), as a lazy plan."""
    return partner_feed.typed_lines(read_feed_text(spark, tables_dir))


def channel_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, orders and customers of the direct feed and the partner feed side by side."""
    cols = ["invoice_no", "quantity", "invoice_ts", "unit_price", "customer_id"]
    direct = read_invoice_lines(spark, tables_dir).select(*cols).withColumn("channel", F.lit("direct"))
    partner = partner_lines(spark, tables_dir).select(*cols).withColumn("channel", F.lit("partner"))
    lines = cleaning.clean_strict(direct.unionByName(partner)).withColumn("invoice_ts", shift_calendar("invoice_ts"))
    return lines.groupBy("channel", month_start("invoice_ts").alias("month")).agg(
        F.sum("sales").alias("sales"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def scoring_job_feed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the strict scoring job over the partner channel, as the job wrote them."""
    out = scratch_path(spark, "partner-scoring")
    run_partner_scoring_job(spark, tables_dir, out)
    return csv_io.read_export(spark, f"{csv_io.latest_run(spark, out)}/customers", SCORED)


def run_partner_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str) -> partner_feed.IngestReport:
    """Ingest the partner export, score its customers and write both outputs as CSV with headers.

    Rows that do not parse go to the run's ``quarantine`` table.
    """
    text = read_feed_text(spark, tables_dir)
    run = csv_io.new_run_folder(out_dir)
    typed_path, bad_path = f"{run}/typed", f"{run}/quarantine"
    report = partner_feed.ingest(text, typed_path, bad_path)
    cust, lines = jobs.scoring_job(spark.read.parquet(typed_path))
    csv_io.export_customers(cust, f"{run}/customers", csv_io.SCORING_HEADERS)
    csv_io.export_transactions(lines, f"{run}/lines", csv_io.SCORING_HEADERS)
    return report


_PARTNER_TYPED = partner_feed.PARTNER_FEED_PARSED_SQL.rstrip() + """,
p_lines AS (
  SELECT invoice_no, stock_code, description, q_v AS quantity, CAST(d_v AS TIMESTAMP) AS invoice_ts,
         p_v AS unit_price, c_v AS customer_id, country
  FROM checked WHERE failed_field IS NULL
)"""

CHANNEL_MONTHLY_SALES_SQL = _PARTNER_TYPED + """,
both_lines AS (
  SELECT 'direct' AS channel, invoice_no, quantity, invoice_ts, unit_price, customer_id FROM invoice_lines
  UNION ALL
  SELECT 'partner', invoice_no, quantity, invoice_ts, unit_price, customer_id FROM p_lines
)
SELECT channel, CAST(date_trunc('month', invoice_ts + INTERVAL 157 MONTH) AS DATE) AS month,
       sum(quantity * unit_price) AS sales, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers
FROM both_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
GROUP BY 1, 2
"""

SCORING_JOB_FEED_CUSTOMERS_SQL = _PARTNER_TYPED + "," + report_sql.rfm_ctes(
    """SELECT invoice_no, invoice_ts + INTERVAL 157 MONTH AS invoice_ts, customer_id, quantity * unit_price AS sales
FROM p_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)"""
) + "," + report_sql.SCORES_CTES + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, value_tier, status FROM scored
"""
