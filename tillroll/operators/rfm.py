"""Recency, frequency and monetary value (RFM) per customer.

The input is a cleaned line table (``cleaning.clean_lenient`` or
``clean_strict``), optionally with shifted sale times. Aggregation runs in two
steps, first per (customer, invoice) and then per customer. The first step
spreads a customer who holds a large share of all lines over many tasks and
shrinks it to one row per invoice before the second shuffle. The exact
distinct invoice count falls out of it without ``count(DISTINCT)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import CHURN_DAYS, plus_days, whole_days


def per_invoice(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): latest and earliest time, sales, lines and units."""
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.min("invoice_ts").alias("first_ts"),
        F.sum("sales").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """One row per customer: last and first purchase, frequency, monetary, line count.

    frequency counts distinct invoice numbers as exact text; monetary is the
    sum of non-null line sales, 0 when every price is missing.
    """
    return per_invoice(lines).groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.min("first_ts").alias("first_ts"),
        F.count("invoice_no").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("monetary"),
        F.sum("lines").alias("lines"),
    )


def snapshot_of(customers: DataFrame) -> Column:
    """The snapshot as a scalar: latest clean purchase plus exactly 24 hours.

    Computed once as a scalar subquery and used in every row; the time of day
    is kept. It is the maximum of the per-customer maxima, so it needs no
    second pass over the lines.
    """
    return customers.agg(plus_days(F.max("last_ts"), 1).alias("snapshot")).scalar()


def snapshot_date(lines: DataFrame) -> DataFrame:
    """One row: the latest ``invoice_ts`` of the given lines plus 24 hours (null when empty)."""
    return lines.agg(plus_days(F.max("invoice_ts"), 1).alias("snapshot"))


def with_recency(cust: DataFrame) -> DataFrame:
    """Add recency to a ``customer_totals`` table and keep the RFM columns.

    recency is the whole number of 24-hour periods from the customer's latest
    purchase to the snapshot, so at least 1.
    """
    snap = snapshot_of(cust)
    return cust.withColumn("recency", whole_days(snap, F.col("last_ts"))).select(
        "customer_id", "recency", "frequency", "monetary", "last_ts", "first_ts", "lines"
    )


def rfm(lines: DataFrame) -> DataFrame:
    """customer_id, recency, frequency, monetary, plus last_ts, first_ts and lines for later steps."""
    return with_recency(customer_totals(lines))


def churned(recency: str | Column = "recency", days: int = CHURN_DAYS) -> Column:
    """Recency strictly above ``days`` is churn; recency equal to it is still active."""
    r = F.col(recency) if isinstance(recency, str) else recency
    return r > F.lit(days)


def with_churn_flag(cust: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """is_churned = 1 when recency > days, else 0."""
    return cust.withColumn("is_churned", F.when(churned(days=days), 1).otherwise(0).cast("int"))


def with_status(cust: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """status = 'Churned' when recency > days, else 'Active'."""
    return cust.withColumn("status", F.when(churned(days=days), "Churned").otherwise("Active"))


def with_lifetime_value(cust: DataFrame) -> DataFrame:
    """Historical lifetime value: equal to monetary; there is no forecast."""
    return cust.withColumn("customer_ltv", F.col("monetary"))


def with_avg_order_value(cust: DataFrame) -> DataFrame:
    """monetary / frequency as a double; null (never infinity) when frequency is 0."""
    return cust.withColumn(
        "avg_order_value", F.try_divide(F.col("monetary").cast("double"), F.col("frequency").cast("double"))
    )


# DuckDB SQL of the RFM facts; {where} is the cleaning rule and {ts} the sale time.
RFM_SQL_TEMPLATE = """
WITH clean AS (
  SELECT customer_id, invoice_no, {ts} AS ts,
         quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS sales
  FROM invoice_lines WHERE {where}
), snap AS (SELECT max(ts) + INTERVAL 1 DAY AS s FROM clean)
SELECT customer_id,
       CAST(date_sub('day', max(ts), (SELECT s FROM snap)) AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       coalesce(sum(sales), 0.0) AS monetary
FROM clean GROUP BY customer_id
"""

LENIENT_WHERE = "customer_id IS NOT NULL AND quantity > 0"
STRICT_WHERE = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)"
SHIFTED_TS = "invoice_ts + INTERVAL 157 MONTH"

RFM_LENIENT_SQL = RFM_SQL_TEMPLATE.format(where=LENIENT_WHERE, ts="invoice_ts")
RFM_STRICT_SQL = RFM_SQL_TEMPLATE.format(where=STRICT_WHERE, ts="invoice_ts")
