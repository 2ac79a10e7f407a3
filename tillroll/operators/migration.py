"""Customers moving between value tier and status from one month-end snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import CHURN_DAYS, month_start, plus_days, whole_days
from tillroll.operators.labels import HIGH_VALUE, STANDARD, TOP_SHARE_QUANTILE
from tillroll.operators.quantiles import exact_quantiles
from tillroll.session import materialize

#: A customer this share below the threshold still counts as high-value, since sums of doubles depend on their order.
TOLERANCE = 1e-9


def segment_migration(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per month: customers by the labels of the snapshot before (null for new ones) and of this one.

    The snapshot of a month covers all lines before the next month, and every
    month from the first to the last has one, without lines too. The lines are
    read once, into totals of customers and months. Each customer then has one
    row a month, with what they had spent until then, and one grouped quantile
    gives the thresholds of all months.
    """
    monthly = materialize(lines.groupBy("customer_id", month_start("invoice_ts").alias("month")).agg(F.sum("sales").alias("sales"), F.max("invoice_ts").alias("last_ts")))
    last_month = monthly.agg(F.max("month")).scalar()
    next_month = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    until_now = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.withColumns({"monetary": F.sum("sales").over(until_now), "_next": next_month}).withColumn("_last", last_month)
    until = F.coalesce(F.add_months("_next", -1), F.col("_last"))
    states = materialize(states.select("customer_id", "monetary", "last_ts", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month")))

    # a month without lines keeps the latest time of those before; one row for each calendar month
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = states.groupBy("month").agg(F.max("last_ts").alias("latest")).select("month", plus_days(F.max("latest").over(so_far), 1).alias("snapshot"))
    edges = exact_quantiles(states, "monetary", [TOP_SHARE_QUANTILE], ["threshold"], by=["month"]).join(latest, "month")
    high = F.col("monetary") >= F.col("threshold") * (1 - TOLERANCE)
    labelled = states.join(F.broadcast(edges), "month").select(
        "customer_id", "month", F.when(high, HIGH_VALUE).otherwise(STANDARD).alias("to_tier"),
        F.when(whole_days("snapshot", "last_ts") > days, "Churned").otherwise("Active").alias("to_status"))
    before = Window.partitionBy("customer_id").orderBy("month")
    moved = labelled.withColumns({"from_tier": F.lag("to_tier").over(before), "from_status": F.lag("to_status").over(before)})
    return moved.groupBy("month", "from_tier", "from_status", "to_tier", "to_status").agg(F.count("*").alias("customers"))


SEGMENT_MIGRATION_SQL = """
WITH l AS (
  SELECT customer_id, invoice_ts + INTERVAL 157 MONTH AS ts, quantity * unit_price AS sales FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS DATE) AS month FROM l
), c AS (
  SELECT month, customer_id, sum(sales) AS monetary, max(ts) AS last_ts FROM months JOIN l ON l.ts < month + INTERVAL 1 MONTH GROUP BY ALL
), s AS (SELECT month, max(last_ts) + INTERVAL 24 HOUR AS snapshot, quantile_cont(monetary, 0.8) AS threshold FROM c GROUP BY month),
labels AS (
  SELECT month, customer_id, CASE WHEN monetary >= threshold * (1 - 1e-9) THEN 'High-Value' ELSE 'Standard' END AS tier,
         CASE WHEN date_sub('day', last_ts, snapshot) > 180 THEN 'Churned' ELSE 'Active' END AS status
  FROM c JOIN s USING (month)
)
SELECT t.month, f.tier AS from_tier, f.status AS from_status, t.tier AS to_tier, t.status AS to_status, count(*) AS customers
FROM labels t LEFT JOIN labels f ON f.customer_id = t.customer_id AND f.month = t.month - INTERVAL 1 MONTH
GROUP BY ALL
"""
