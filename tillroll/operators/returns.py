"""Returns linked to the purchases that they reverse.

An as-of join: each return looks for the latest earlier purchase of the same
product by the same customer. One pair of customer and product can hold a
large share of all lines, so times are compared day by day, and a day without
an earlier purchase takes the latest one of the days before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import whole_days
from tillroll.operators.cleaning import known_customer, positive_quantity

PAIR = ["customer_id", "stock_code"]


def matched_returns(tx: DataFrame) -> DataFrame:
    """Each returned line of a known customer, with the purchase it reverses.

    That is the customer's latest purchase of the same stock code at or before
    the return; of several at one time the smallest invoice number counts.
    Quantities need not agree and returns may share a purchase. Without one,
    its columns are null. Repeated return lines stay.
    """
    known = tx.where(known_customer())
    returns = known.where(~positive_quantity())
    wanted = returns.select(*PAIR).distinct()
    bought = known.where(positive_quantity()).select(*PAIR, "invoice_ts", "invoice_no").join(wanted, PAIR, "left_semi")
    # one row for each time at which the pair was bought or returned; a return alone leaves the invoice null
    times = bought.union(returns.select(*PAIR, "invoice_ts", F.lit(None).cast("string"))).groupBy(*PAIR, "invoice_ts").agg(F.min("invoice_no").alias("_invoice"))
    times = times.withColumn("_day", F.to_date("invoice_ts")).withColumn("_bought", F.when(F.col("_invoice").isNotNull(), F.struct("invoice_ts", "_invoice")))

    so_far = Window.partitionBy(*PAIR, "_day").orderBy("invoice_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy(*PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy(*PAIR, "_day").agg(F.max("_bought").alias("_last")).withColumn("_last", F.max("_last").over(days_before))
    found = times.withColumn("_same_day", F.max("_bought").over(so_far)).join(days, [*PAIR, "_day"]).select(
        *PAIR, "invoice_ts", F.coalesce("_same_day", "_last").alias("_purchase"))
    bought_at = F.col("_purchase.invoice_ts")
    return returns.join(found, [*PAIR, "invoice_ts"], "left").select(
        "invoice_no", "stock_code", "customer_id", "quantity", "invoice_ts", F.col("_purchase._invoice").alias("purchase_invoice_no"),
        bought_at.alias("purchased_at"), whole_days("invoice_ts", bought_at).alias("days_to_return"),
    )


MATCHED_RETURNS_SQL = """
WITH p AS (
  SELECT customer_id, stock_code, invoice_ts, min(invoice_no) AS invoice_no FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL
), r AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity <= 0)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.invoice_ts, p.invoice_no AS purchase_invoice_no,
       p.invoice_ts AS purchased_at, date_sub('day', p.invoice_ts, r.invoice_ts) AS days_to_return
FROM r ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.invoice_ts >= p.invoice_ts
"""
