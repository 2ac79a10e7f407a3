"""Structured Streaming jobs over arriving invoice lines and partner files.

Each job has two parts: a ``start_*`` function that takes any streaming
DataFrame of lines (a file stream, a Kafka topic parsed into the line schema)
and starts a query with its sink and checkpoint, and a report function of
(spark, tables_dir) that replays the stored table in arrival order, runs
the job to completion and returns the sink's contents.

Progress and state live in the checkpoint folder, so a stopped query
restarts where it left off. Sinks are exactly-once: the Parquet file sink
commits files through its own log, and ``foreachBatch`` sinks overwrite one
version (or one batch partition) per batch id, so a batch replayed after a
failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import ntz_epoch_micros, utc_date
from tillroll.operators import cleaning
from tillroll.operators.quality import LINE_KEY
from tillroll.session import scratch_path
from tillroll.sources import partner_feed
from tillroll.sources.tables import FEED_TEXT_SCHEMA, INVOICE_LINES_SCHEMA, LINE_COLUMNS, read_feed_text, read_invoice_lines
from tillroll.streaming.replay import read_landing, replay
from tillroll.streaming.sinks import BatchPartitionedTable, UpdateLog, VersionedTable

AVAILABLE_NOW = {"availableNow": True}
REPLAY_CHUNK_DAYS = 90


# ---------------------------------------------------------------- transformations


def strict_lines(stream: DataFrame) -> DataFrame:
    """Strict clean lines with sales (stateless, so any output mode works)."""
    return cleaning.clean_strict(stream).select(*LINE_COLUMNS, "sales")


def lenient_lines(stream: DataFrame) -> DataFrame:
    return cleaning.clean_lenient(stream).select(*LINE_COLUMNS, "sales")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Running sales and lines per sale date; late lines update their day whenever they arrive."""
    return lines.groupBy(F.to_date("invoice_ts").alias("day")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    )


def daily_orders(lines: DataFrame) -> DataFrame:
    """Distinct invoices per sale date: a streaming dedup of (day, invoice) and a count per day.

    Streaming has no ``count(DISTINCT)``; a per-day set of invoice numbers
    would put a whole day's invoices in one state row. Deduplicating the
    pairs keeps one small state row per pair, spread over tasks.
    """
    pairs = lines.select(F.to_date("invoice_ts").alias("day"), "invoice_no").dropDuplicates(["day", "invoice_no"])
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))


def _hourly(lines: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Per one-hour window of ``time_col`` (watermarked upstream): (sales and lines, distinct invoices)."""
    w = F.window(time_col, "1 hour").alias("w")
    totals = lines.groupBy(w).agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
    pairs = lines.select(F.window(time_col, "1 hour").alias("w"), "invoice_no")
    # one state row per (hour, invoice), dropped once the watermark passes
    pairs = pairs.dropDuplicatesWithinWatermark(["w", "invoice_no"])
    orders = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("orders"))
    return totals, orders


def arrival_kpis(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per UTC hour of arrival: (sales and lines, orders); each hour is final once it has passed."""
    totals, orders = _hourly(lines.withWatermark("received_at", "0 seconds"), "received_at")
    return (
        totals.select(F.col("w.start").alias("window_start"), "sales", "lines"),
        orders.select(F.col("w.start").alias("window_start"), "orders"),
    )


def on_time(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Lines received at most ``lateness`` after their sale, with the sale's instant as ``sale_time``.

    Sale times are wall-clock values with no zone; they are read as UTC,
    whatever the session zone. A line dated after its own receipt is left out
    too: its date would close hours that are still open.
    """
    timed = lines.withColumn("sale_time", F.timestamp_micros(ntz_epoch_micros("invoice_ts")))
    latest = F.col("sale_time") + F.expr(f"INTERVAL {lateness}")
    return timed.where((F.col("received_at") >= F.col("sale_time")) & (F.col("received_at") <= latest))


def sale_hour_sales(lines: DataFrame, lateness: str = "2 hours") -> tuple[DataFrame, DataFrame]:
    """Per hour of sale time: (sales and lines, orders) of the lines that are on time.

    Whether a line is late follows from its own two times, so the result does
    not depend on how arrivals are cut into files and batches. The watermark
    only closes hours that no line on time can reach any more.
    """
    totals, orders = _hourly(on_time(lines, lateness).withWatermark("sale_time", lateness), "sale_time")
    return (
        totals.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "lines"),
        orders.select(F.col("w.start").alias("window_start"), "orders"),
    )


def customer_spend(lines: DataFrame) -> DataFrame:
    """Per customer: spend, first and last purchase. State is a few numbers per customer."""
    return lines.groupBy("customer_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("monetary"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, counted from a deduplicated (customer, invoice) stream.

    The dedup state is keyed by the pair, so it spreads over tasks even for a
    customer with a huge number of invoices; the count per customer is one
    number of state.
    """
    pairs = lines.select("customer_id", "invoice_no").dropDuplicates(["customer_id", "invoice_no"])
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency"))


def first_arrivals(lines: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Each line (all columns but received_at) that ``seen`` does not hold, with its earliest arrival.

    A repeated line has the same sale time, so of the lines seen only those
    sold on the same days as ``lines`` are compared. The days are a short list.
    """
    arrivals = lines.select(*LINE_COLUMNS, F.lit(False).alias("_seen"))
    if seen is not None:
        day = F.to_date("invoice_ts")
        days = sorted((r["day"] for r in lines.select(day.alias("day")).distinct().collect()), key=str)
        if days and None not in days:
            # the first condition lets whole files of older lines be skipped
            seen = seen.where(F.col("invoice_ts") >= F.lit(days[0]).cast("timestamp_ntz")).where(day.isin(days))
        arrivals = arrivals.unionByName(seen.select(*LINE_COLUMNS, F.lit(True).alias("_seen")))
    found = arrivals.groupBy(*LINE_KEY).agg(F.min("received_at").alias("received_at"), F.max("_seen").alias("_seen"))
    return found.where(~F.col("_seen")).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- queries


def start_clean_lines_sink(stream: DataFrame, sink_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append strict clean lines with sales to a Parquet table, exactly once."""
    return (
        strict_lines(stream).writeStream.format("parquet").outputMode("append")
        .option("path", sink_dir).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def _append_parquet(df: DataFrame, sink_dir: str, checkpoint: str, trigger) -> StreamingQuery:
    return (
        df.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def start_daily_sales(stream: DataFrame, totals: VersionedTable, orders: VersionedTable, checkpoint: str,
                      trigger=None) -> list[StreamingQuery]:
    """Per-day totals and per-day distinct invoices, each rewritten whole (a day-sized table) per batch."""
    lines = strict_lines(stream)
    return [
        daily_sales(lines).writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: totals.write(df, batch_id))
        .option("checkpointLocation", f"{checkpoint}/totals").trigger(**(trigger or AVAILABLE_NOW)).start(),
        daily_orders(lines).writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: orders.write(df, batch_id))
        .option("checkpointLocation", f"{checkpoint}/orders").trigger(**(trigger or AVAILABLE_NOW)).start(),
    ]


def start_arrival_kpis(stream: DataFrame, sink_dir: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Emit each arrival hour once, after it has closed: totals and orders to two Parquet tables."""
    totals, orders = arrival_kpis(strict_lines(stream))
    return [
        _append_parquet(totals, f"{sink_dir}/totals", f"{checkpoint}/totals", trigger),
        _append_parquet(orders, f"{sink_dir}/orders", f"{checkpoint}/orders", trigger),
    ]


def start_sale_hour_sales(stream: DataFrame, sink_dir: str, checkpoint: str, lateness: str = "2 hours",
                          trigger=None) -> list[StreamingQuery]:
    totals, orders = sale_hour_sales(strict_lines(stream), lateness)
    return [
        _append_parquet(totals, f"{sink_dir}/totals", f"{checkpoint}/totals", trigger),
        _append_parquet(orders, f"{sink_dir}/orders", f"{checkpoint}/orders", trigger),
    ]


def start_customer_totals(stream: DataFrame, spend: UpdateLog, orders: UpdateLog, checkpoint: str,
                          trigger=None) -> list[StreamingQuery]:
    """Two queries over the same lenient lines: spend and dates, and distinct invoices.

    Both run in update mode, so each batch writes only the customers it changed.
    """
    lines = lenient_lines(stream)
    q1 = (
        customer_spend(lines).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: spend.write(df, batch_id))
        .option("checkpointLocation", f"{checkpoint}/spend").trigger(**(trigger or AVAILABLE_NOW)).start()
    )
    q2 = (
        customer_orders(lines).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: orders.write(df, batch_id))
        .option("checkpointLocation", f"{checkpoint}/orders").trigger(**(trigger or AVAILABLE_NOW)).start()
    )
    return [q1, q2]


def start_dedup_lines(stream: DataFrame, sink: BatchPartitionedTable, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each line's first arrival once; repeats and re-sent copies are dropped.

    The lines seen so far are those in the sink.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        sink.write(first_arrivals(df, sink.before(df.sparkSession, batch_id)), batch_id)

    return (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def start_partner_feed_ingest(stream: DataFrame, typed: BatchPartitionedTable, quarantine: BatchPartitionedTable,
                              checkpoint: str, trigger=None) -> StreamingQuery:
    """Type each landed partner file once; bad rows go to quarantine with file, line, field and text."""

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = partner_feed.with_parse_result(df).persist()
        typed.write(partner_feed.typed_from_parsed(parsed), batch_id)
        quarantine.write(partner_feed.quarantine_from_parsed(parsed), batch_id)
        parsed.unpersist()

    return (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


# ---------------------------------------------------------------- reports


def replay_lines(spark: SparkSession, tables_dir: str, base: str, start) -> None:
    """Land the invoice lines under ``base`` in arrival order and run the job of ``start`` after each period."""
    replay(read_invoice_lines(spark, tables_dir), f"{base}/landing", utc_date("received_at"), start, REPLAY_CHUNK_DAYS)


def stream_clean_lines_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines, append strict clean lines to a Parquet sink, return the sink."""
    base = scratch_path(spark, "stream-clean-lines")
    replay_lines(spark, tables_dir, base, lambda lines: start_clean_lines_sink(lines, f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sink")


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines and keep running totals per sale date; return the latest totals."""
    base = scratch_path(spark, "stream-daily-sales")
    totals, orders = VersionedTable(f"{base}/totals"), VersionedTable(f"{base}/orders")
    replay_lines(spark, tables_dir, base, lambda lines: start_daily_sales(lines, totals, orders, f"{base}/checkpoint"))
    return totals.read(spark).join(orders.read(spark), "day").select("day", "sales", "orders", "lines")


def stream_arrival_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines, emit closed arrival hours, and flush the last open hour at the end of input."""
    base = scratch_path(spark, "stream-arrival-kpis")
    replay_lines(spark, tables_dir, base, lambda lines: start_arrival_kpis(lines, f"{base}/sink", f"{base}/checkpoint"))
    hours = spark.read.parquet(f"{base}/sink/totals").join(spark.read.parquet(f"{base}/sink/orders"), "window_start")
    landed = strict_lines(spark.read.schema(INVOICE_LINES_SCHEMA).parquet(f"{base}/landing"))
    hours = hours.unionByName(_open_hours(landed, "received_at", hours).drop("window_end"))
    return hours.select("window_start", "sales", "orders", "lines", (F.col("sales") / F.col("orders")).alias("avg_order_value"))


def _open_hours(lines: DataFrame, time_col: str, emitted: DataFrame) -> DataFrame:
    """Hours of ``time_col`` after the last emitted one: the input has ended, so they are final too."""
    closed_until = emitted.agg(F.max("window_start") + F.expr("INTERVAL 1 HOUR")).scalar()
    tail = lines.where(closed_until.isNull() | (F.col(time_col) >= closed_until))
    return tail.groupBy(F.window(time_col, "1 hour").alias("w")).agg(
        F.sum("sales").alias("sales"), F.count_distinct("invoice_no").alias("orders"), F.count(F.lit(1)).alias("lines")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "orders", "lines")


def stream_sale_hour_sales_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines, emit hourly sales by sale time without lines over 2 hours late, and flush the last open hours."""
    base = scratch_path(spark, "stream-sale-hour")
    replay_lines(spark, tables_dir, base, lambda lines: start_sale_hour_sales(lines, f"{base}/sink", f"{base}/checkpoint"))
    hours = spark.read.parquet(f"{base}/sink/totals").join(spark.read.parquet(f"{base}/sink/orders"), "window_start")
    landed = on_time(strict_lines(spark.read.schema(INVOICE_LINES_SCHEMA).parquet(f"{base}/landing")))
    return hours.select("window_start", "window_end", "sales", "orders", "lines").unionByName(_open_hours(landed, "sale_time", hours))


def stream_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines and keep per-customer totals in streaming state; return the current totals."""
    base = scratch_path(spark, "stream-customer-totals")
    spend, orders = UpdateLog(f"{base}/spend", "customer_id"), UpdateLog(f"{base}/orders", "customer_id")
    replay_lines(spark, tables_dir, base, lambda lines: start_customer_totals(lines, spend, orders, f"{base}/checkpoint"))
    return orders.read(spark).join(spend.read(spark), "customer_id").select(
        "customer_id", "frequency", "monetary", "first_purchase", "last_purchase"
    )


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the lines and keep each line's first arrival; return the deduplicated table."""
    base = scratch_path(spark, "stream-dedup")
    sink = BatchPartitionedTable(f"{base}/sink")
    replay_lines(spark, tables_dir, base, lambda lines: start_dedup_lines(lines, sink, f"{base}/checkpoint"))
    return sink.read(spark).select(*LINE_COLUMNS)


def stream_partner_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the partner export one source file per landing file, ingest it as a stream, return typed rows."""
    base = scratch_path(spark, "stream-partner")
    landing = f"{base}/landing"
    text = read_feed_text(spark, tables_dir)
    # every record of a source file lands in the same file, so each source file is loaded in one batch
    text.repartition("source_file").write.parquet(landing)
    stream = read_landing(spark, landing, FEED_TEXT_SCHEMA)
    typed, bad = BatchPartitionedTable(f"{base}/typed"), BatchPartitionedTable(f"{base}/quarantine")
    start_partner_feed_ingest(stream, typed, bad, f"{base}/checkpoint").awaitTermination()
    return typed.read(spark).select(*partner_feed.TYPED_COLUMNS)


DAILY_SALES_SQL = """
SELECT CAST(invoice_ts AS DATE) AS day, sum(quantity * unit_price) AS sales,
       count(DISTINCT invoice_no) AS orders, count(*) AS lines
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
GROUP BY 1
"""

ARRIVAL_KPIS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, sum(quantity * unit_price) AS sales,
       count(DISTINCT invoice_no) AS orders, count(*) AS lines,
       sum(quantity * unit_price) / count(DISTINCT invoice_no) AS avg_order_value
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
GROUP BY 1
"""

SALE_HOUR_SALES_SQL = """
SELECT date_trunc('hour', invoice_ts) AS window_start, date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS window_end,
       sum(quantity * unit_price) AS sales, count(DISTINCT invoice_no) AS orders, count(*) AS lines
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
  AND CAST(received_at AS TIMESTAMP) BETWEEN invoice_ts AND invoice_ts + INTERVAL 2 HOUR
GROUP BY 1
"""

CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(DISTINCT invoice_no) AS frequency,
       coalesce(sum(quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END), 0.0) AS monetary,
       min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase
FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id
"""

DEDUP_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       min(received_at) AS received_at
FROM invoice_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
"""
