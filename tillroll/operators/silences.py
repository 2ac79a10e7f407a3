"""How often customers come back after a silence of any length, to choose when they count as churned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import plus_days, whole_days


def returns_after_silence(lines: DataFrame) -> DataFrame:
    """Per number of days: silences that lasted longer, those that a purchase ended, and customers who had one.

    A silence lies between neighbouring purchases of a customer, or between
    the latest one and 24 hours after the latest of all. Only silences of two
    whole days or more can show up, and those never start and end on one
    date. So lines shrink to one row for each customer and date before any
    customer's purchases are put in order.
    """
    dates = lines.groupBy("customer_id", F.to_date("invoice_ts").alias("date")).agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
    end = lines.agg(plus_days(F.max("invoice_ts"), 1)).scalar()
    in_order, customer = Window.partitionBy("customer_id").orderBy("date"), Window.partitionBy("customer_id")
    silences = dates.select("customer_id", "date", "last", F.lead("first").over(in_order).alias("next"), F.row_number().over(in_order).alias("k")).withColumn("_end", end)
    silences = silences.withColumn("length", whole_days(F.coalesce("next", "_end"), "last")).withColumn("longest", F.max("length").over(customer))
    # a customer counts once, with their longest silence
    row = lambda length, silence, returned, customers: F.struct(length.alias("length"), silence.alias("silences"), returned.alias("returned"), customers.alias("customers"))
    one, none = F.lit(1), F.lit(0)
    parts = silences.select(F.explode(F.array(
        row(F.col("length"), one, F.col("next").isNotNull().cast("int"), none), row(F.col("longest"), none, none, (F.col("k") == 1).cast("int")),
    )).alias("r")).select("r.*")
    by_length = parts.where("length >= 2").groupBy("length").agg(*(F.sum(c).alias(c) for c in ("silences", "returned", "customers")))

    # one row for each length in days: all silences at least as long, for the days since the next shorter length
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = F.lead("length", 1, 1).over(Window.orderBy(F.desc("length")))
    summed = by_length.select("length", shorter.alias("_from"), *(F.sum(c).over(longer).alias(c) for c in ("silences", "returned", "customers")))
    return summed.select(F.explode(F.sequence(F.col("_from").cast("int"), (F.col("length") - 1).cast("int"))).alias("days"), "silences", "returned", "customers",
                         (F.col("returned") / F.col("silences")).alias("return_share"))


CHURN_RULE_CHECK_SQL = """
WITH l AS (
  SELECT DISTINCT customer_id, invoice_ts FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), n AS (SELECT customer_id, invoice_ts, lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS next FROM l),
s AS (
  SELECT customer_id, next IS NOT NULL AS back,
         date_sub('day', invoice_ts, coalesce(next, (SELECT max(invoice_ts) + INTERVAL 24 HOUR FROM l))) AS length
  FROM n
), d AS (SELECT CAST(unnest(generate_series(1, (SELECT max(length) - 1 FROM s))) AS INTEGER) AS days)
SELECT days, count(*) AS silences, count(*) FILTER (WHERE back) AS returned, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE back) / count(*) AS return_share
FROM d JOIN s ON s.length > d.days GROUP BY days
"""
