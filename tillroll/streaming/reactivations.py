"""Churned customers who buy again, reported while lines stream in.

Time is divided into stretches as long as the churn rule's silence. Purchases
within one stretch are too close for a return between them, so only the first
and the last one of each stretch are kept, a few numbers for each customer
however much they buy. A late line can move these ends or fall into a stretch
of its own, so the customer's row is written anew and replaces the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import CHURN_DAYS, MICROS_PER_DAY, ntz_epoch_micros
from tillroll.session import scratch_path
from tillroll.streaming.jobs import AVAILABLE_NOW, replay_lines, strict_lines
from tillroll.streaming.sinks import UpdateLog


def purchase_ends(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """First and last purchase, in microseconds, of each customer in each stretch of ``days`` + 1 calendar days."""
    day = F.unix_date(F.to_date("invoice_ts")).cast("long")
    stretch = (day - F.pmod(day, F.lit(days + 1))) * F.lit(MICROS_PER_DAY)
    ends = lines.groupBy("customer_id", stretch.alias("stretch")).agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
    return ends.select("customer_id", "stretch", ntz_epoch_micros("first").alias("first"), ntz_epoch_micros("last").alias("last"))


def customer_ends(ends: DataFrame, known: DataFrame | None = None, days: int = CHURN_DAYS) -> DataFrame:
    """All ends of each customer in ``ends``, in order of time, with those ``known`` from before."""
    ends = ends.withColumn("new", F.lit(True))
    if known is not None:
        end = F.explode(F.arrays_zip(F.col("firsts").alias("first"), F.col("lasts").alias("last"))).alias("end")
        stretch = F.col("end.first") - F.pmod("end.first", F.lit((days + 1) * MICROS_PER_DAY))
        ends = ends.unionByName(known.select("customer_id", end).select("customer_id", stretch.alias("stretch"), "end.first", "end.last", F.lit(False).alias("new")))
    merged = ends.groupBy("customer_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("new").alias("new"))
    found = merged.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ends"), F.max("new").alias("new"))
    return found.where("new").select("customer_id", F.col("ends.first").alias("firsts"), F.col("ends.last").alias("lasts"))


def start_reactivations(stream: DataFrame, sink: UpdateLog, checkpoint: str, days: int = CHURN_DAYS, trigger=None) -> StreamingQuery:
    """Keep the purchase ends of all customers current in ``sink``; each batch writes only those of customers with new lines."""

    def write(df: DataFrame, batch_id: int) -> None:
        sink.write(customer_ends(purchase_ends(df, days), sink.before(df.sparkSession, batch_id), days), batch_id)

    return (
        strict_lines(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def reactivations(ends: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """One row for each silence of more than ``days`` whole days: the purchases before and after it, and its length."""
    time = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))
    gaps = ends.select("customer_id", F.explode(F.arrays_zip(F.slice("lasts", 1, F.size("lasts") - 1).alias("before"), F.slice("firsts", 2, F.size("firsts")).alias("after"))).alias("gap"))
    before, after = F.col("gap.before"), F.col("gap.after")
    silences = gaps.select("customer_id", time(before).alias("last_purchase"), time(after).alias("returned_at"), F.floor((after - before) / MICROS_PER_DAY).alias("gap_days"))
    return silences.where(F.col("gap_days") > days)


def stream_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines and return each customer's silences of more than 180 days that ended with a purchase."""
    base = scratch_path(spark, "stream-reactivations")
    sink = UpdateLog(f"{base}/runs", "customer_id")
    replay_lines(spark, tables_dir, base, lambda lines: start_reactivations(lines, sink, f"{base}/checkpoint"))
    return reactivations(sink.read(spark))


REACTIVATIONS_SQL = """
WITH t AS (
  SELECT DISTINCT customer_id, invoice_ts FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), g AS (SELECT customer_id, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS last_purchase, invoice_ts AS returned_at FROM t)
SELECT *, date_sub('day', last_purchase, returned_at) AS gap_days FROM g WHERE date_sub('day', last_purchase, returned_at) > 180
"""
