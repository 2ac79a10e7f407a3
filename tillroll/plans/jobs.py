"""The two customer jobs, as lazy plans and as runnable exports.

*Value job* (lenient cleaning, no date shift): recency, frequency, monetary,
lifetime value, average order value, churn flag and a top-20% segment per
customer, plus every clean line labelled with its customer's segment and churn
flag.

*Scoring job* (strict cleaning, sale times moved 13 years and 1 month later):
RFM, quintile R/F/M scores, value tier and churn status per customer, plus
every clean line with its customer's tier and status. Repeated recency or
monetary quintile edges fail the job.

``value_job``/``scoring_job`` return ``(customers, lines)`` DataFrames;
``run_value_job``/``run_scoring_job`` write both as CSV with a header into a
new run folder (the newest run replaces earlier ones as the current output;
nothing is deleted) and report line counts before and after cleaning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from tillroll.functions.columns import shift_calendar
from tillroll.operators import cleaning, labels, rfm
from tillroll.operators.joins import attach_segment, attach_status
from tillroll.session import materialize
from tillroll.sources import csv_io
from tillroll.sources.tables import read_invoice_lines

log = logging.getLogger(__name__)

VALUE_CUSTOMER_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "customer_ltv", "avg_order_value", "is_churned", "segment",
]
SCORING_CUSTOMER_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "value_tier", "status",
]


def customer_facts(clean: DataFrame) -> DataFrame:
    """RFM per customer from clean lines, with the per-customer totals computed once.

    The snapshot, the quantile edges, the rank and the labels all read the
    customer totals; writing them once as a reliable checkpoint means the
    line table is scanned and shuffled once, not once per consumer.
    """
    return rfm.with_recency(materialize(rfm.customer_totals(clean)))


def value_customers(clean: DataFrame) -> DataFrame:
    """Customer table of the value job from lenient clean lines (keeps ``lines`` for joins)."""
    cust = customer_facts(clean)
    cust = rfm.with_lifetime_value(cust)
    cust = rfm.with_avg_order_value(cust)
    cust = rfm.with_churn_flag(cust)
    return labels.with_segment(cust)


def _labelled_lines(clean: DataFrame, cust: DataFrame, attach: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Clean lines with their customers' labels from ``attach``.

    The join shuffles every line. Sales follow from quantity and price, so they
    are left out of it and worked out again afterwards.
    """
    lines = cleaning.with_sales(attach(clean.drop("sales"), cust))
    return lines.select(*clean.columns, *[c for c in lines.columns if c not in clean.columns])


def value_job(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lenient value job: (customers, labelled lines)."""
    clean = cleaning.clean_lenient(raw)
    # the labelled customers feed both outputs: compute them once
    cust = materialize(value_customers(clean))
    lines = _labelled_lines(clean, cust, attach_segment)
    return cust.select(*VALUE_CUSTOMER_COLUMNS), lines


def shifted_strict_lines(raw: DataFrame) -> DataFrame:
    """Strict clean lines with sale times moved 157 months later, with sales."""
    return cleaning.clean_strict(raw).withColumn("invoice_ts", shift_calendar("invoice_ts"))


def labelled_customers(clean: DataFrame) -> DataFrame:
    """RFM with value tier and status, without scores: never fails on tied edges."""
    cust = customer_facts(clean)
    return rfm.with_status(labels.with_value_tier(cust))


def scoring_customers(clean: DataFrame, duplicates: str = "raise") -> DataFrame:
    """Customer table of the scoring job from shifted strict lines (keeps last_ts and lines)."""
    cust = customer_facts(clean)
    cust = labels.with_scores(cust, duplicates=duplicates)
    return rfm.with_status(cust)


def scoring_job(raw: DataFrame, duplicates: str = "raise") -> tuple[DataFrame, DataFrame]:
    """Strict scoring job: (customers, labelled lines)."""
    clean = shifted_strict_lines(raw)
    # the scored customers feed both outputs: compute them once (this also
    # fails here, before any output, when quintile edges repeat)
    cust = materialize(scoring_customers(clean, duplicates))
    lines = _labelled_lines(clean, cust, attach_status)
    return cust.select(*SCORING_CUSTOMER_COLUMNS), lines


@dataclass
class JobReport:
    raw_lines: int
    clean_lines: int
    customers: int
    customers_path: str
    lines_path: str


def _run(counts: Row | dict[str, int], customers: DataFrame, lines: DataFrame, strict: bool,
         out_dir: str, headers: dict[str, str]) -> JobReport:
    run = csv_io.new_run_folder(out_dir)
    cust_path = f"{run}/customers"
    lines_path = f"{run}/lines"
    csv_io.export_customers(customers, cust_path, headers)
    csv_io.export_transactions(lines, lines_path, headers)
    return JobReport(
        raw_lines=counts["raw_lines"],
        clean_lines=counts["strict_lines"] if strict else counts["lenient_lines"],
        customers=customers.count(),
        customers_path=cust_path,
        lines_path=lines_path,
    )


def exported(raw: DataFrame, table: DataFrame, name: str, strict: bool, out_dir: str, headers: dict[str, str]) -> DataFrame:
    """Write one output of a job as CSV in a new run folder of ``out_dir``, log line counts, and return what was written."""
    spark = raw.sparkSession
    path = f"{csv_io.new_run_folder(out_dir)}/{name}"
    (csv_io.export_customers if name == "customers" else csv_io.export_transactions)(table, path, headers)
    counts = cleaning.cleaning_counts(raw).first()
    log.info("%s: %d raw lines, %d clean lines", path, counts["raw_lines"], counts["strict_lines" if strict else "lenient_lines"])
    return csv_io.read_export(spark, path, table.schema)


def run_value_job(spark: SparkSession, tables_dir: str, out_dir: str) -> JobReport:
    """Run the value job over ``tables_dir``; write customers and lines as CSV in a new run folder of ``out_dir``."""
    raw = read_invoice_lines(spark, tables_dir)
    cust, lines = value_job(raw)
    return _run(cleaning.cleaning_counts(raw).first(), cust, lines, False, out_dir, csv_io.VALUE_HEADERS)


def run_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str) -> JobReport:
    """Run the scoring job over ``tables_dir``; write customers and lines as CSV in a new run folder of ``out_dir``."""
    raw = read_invoice_lines(spark, tables_dir)
    cust, lines = scoring_job(raw)
    return _run(cleaning.cleaning_counts(raw).first(), cust, lines, True, out_dir, csv_io.SCORING_HEADERS)


def run_raw_file_job(spark: SparkSession, csv_path: str, out_dir: str, multiline: bool = False) -> DataFrame:
    """Run the scoring job on a delivered raw invoice file and return the labelled lines that it wrote.

    Columns are found by their headers, in any order, and those that the job
    does not know stay in the lines. An unreadable date, a missing column that
    the job needs or repeated quintile edges fail it before anything is
    written. ``multiline`` allows line breaks inside quoted fields, for which
    each file is read by one task. The file is read twice, for the customers
    and for their lines, rather than stored again in between; the first reading
    checks and counts every line.
    """
    counts = Observation()
    raw = csv_io.read_transactions_csv(spark, csv_path, multiline=multiline).observe(counts, *cleaning.rule_counts())
    cust, lines = scoring_job(raw)
    # Spark reports no counts from a plan that it found to give no rows
    counted = cleaning.cleaning_counts(raw).first() if cust.isEmpty() else counts.get
    report = _run(counted, cust, lines, True, out_dir, csv_io.SCORING_HEADERS)
    log.info("%s: %d raw lines, %d clean lines, %d customers", report.lines_path, report.raw_lines, report.clean_lines, report.customers)
    return csv_io.read_export(spark, report.lines_path, lines.schema)


__all__ = [
    "value_job", "scoring_job", "exported", "run_value_job", "run_scoring_job", "run_raw_file_job",
    "value_customers", "scoring_customers", "labelled_customers", "shifted_strict_lines",
]
