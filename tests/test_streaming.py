"""Streaming jobs reach the batch answers, and a restart neither loses nor repeats rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tillroll.functions.columns import utc_date
from tillroll.operators import cleaning
from tillroll.session import scratch_path
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_lines
from tillroll.streaming import jobs
from tillroll.streaming.replay import land_in_arrival_order, read_landing
from tillroll.sources import partner_feed


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_clean_lines_sink_survives_a_restart(spark, tables):
    base = scratch_path(spark, "test-restart")
    raw = read_invoice_lines(spark, tables)
    day = utc_date("received_at")
    middle = raw.select(day.alias("d")).distinct().orderBy("d").collect()
    cut = middle[len(middle) // 2]["d"]
    # the first half arrives, the job runs and stops; the rest arrives and the job restarts
    land_in_arrival_order(raw.where(day < F.lit(cut)), f"{base}/landing", day, 30)
    jobs.start_clean_lines_sink(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), f"{base}/sink",
                                f"{base}/ck").awaitTermination()
    first = spark.read.parquet(f"{base}/sink").count()
    land_in_arrival_order(raw.where(day >= F.lit(cut)), f"{base}/landing", day, 30)
    jobs.start_clean_lines_sink(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), f"{base}/sink",
                                f"{base}/ck").awaitTermination()
    # running again with nothing new adds nothing
    jobs.start_clean_lines_sink(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), f"{base}/sink",
                                f"{base}/ck").awaitTermination()
    sink = spark.read.parquet(f"{base}/sink")
    expected = cleaning.clean_strict(raw).select(*sink.columns)
    assert 0 < first < sink.count()
    assert sink.exceptAll(expected).count() == 0 and expected.exceptAll(sink).count() == 0


@pytest.mark.parametrize("name,sql", [
    ("stream_daily_sales", jobs.DAILY_SALES_SQL),
    ("stream_arrival_kpis", jobs.ARRIVAL_KPIS_SQL),
    ("stream_sale_hour_sales_cutoff", jobs.SALE_HOUR_SALES_SQL),
    ("stream_customer_totals", jobs.CUSTOMER_TOTALS_SQL),
    ("stream_dedup_lines", jobs.DEDUP_LINES_SQL),
    ("stream_partner_feed_ingest", partner_feed.PARTNER_FEED_INGEST_SQL),
])
def test_stream_reaches_the_batch_answer(spark, tables, name, sql):
    compare(getattr(jobs, name)(spark, tables), sql, tables)


def test_arrival_order_holds_when_a_period_has_many_files(spark, tables):
    path = scratch_path(spark, "test-many-files")
    read_invoice_lines(spark, tables).repartition(40).write.parquet(f"{path}/invoice_lines.parquet")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # each file is read, and landed, by a task of its own
    try:
        compare(jobs.stream_arrival_kpis(spark, path), jobs.ARRIVAL_KPIS_SQL, tables)
        compare(jobs.stream_dedup_lines(spark, path), jobs.DEDUP_LINES_SQL, tables)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)


@pytest.mark.parametrize("files", [1, 5])
def test_sale_hours_keep_lines_an_hour_late_and_drop_those_three_hours_late(spark, files):
    sold = dt.datetime(2011, 3, 1, 10, 30)

    def line(invoice, days, late, price):  # lines made up for this test
        at = sold + dt.timedelta(days=days)
        return (invoice, "A1", "mug", 2, at, price, 7, "France", (at + dt.timedelta(hours=late)).replace(tzinfo=dt.timezone.utc))

    rows = [line("1", 0, 0, 1.0), line("1", 0, 1, 2.0), line("2", 0, 3, 50.0), line("3", 200, 1, 4.0), line("4", 200, 3, 50.0),
            line("5", 201, -1, 50.0)]
    path = scratch_path(spark, "test-late-lines")
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).repartition(files).write.parquet(f"{path}/invoice_lines.parquet")
    got = jobs.stream_sale_hour_sales_cutoff(spark, path).orderBy("window_start")
    assert [(r["sales"], r["orders"], r["lines"]) for r in got.collect()] == [(6.0, 1, 2), (8.0, 1, 1)]


def test_dedup_stream_survives_a_restart(spark, tables):
    from tillroll.streaming.sinks import BatchPartitionedTable

    base = scratch_path(spark, "test-dedup-restart")
    raw = read_invoice_lines(spark, tables)
    day = utc_date("received_at")
    days = raw.select(day.alias("d")).distinct().orderBy("d").collect()
    cut = days[len(days) // 3]["d"]
    sink = BatchPartitionedTable(f"{base}/sink")
    land_in_arrival_order(raw.where(day < F.lit(cut)), f"{base}/landing", day, 30)
    jobs.start_dedup_lines(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), sink, f"{base}/ck").awaitTermination()
    land_in_arrival_order(raw.where(day >= F.lit(cut)), f"{base}/landing", day, 30)
    jobs.start_dedup_lines(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), sink, f"{base}/ck").awaitTermination()
    # every line once, with its first arrival, across the stop and restart
    compare(sink.read(spark), jobs.DEDUP_LINES_SQL, tables)


def test_seen_lines_are_kept_in_the_sink_and_not_in_memory(spark):
    from tillroll.streaming.sinks import BatchPartitionedTable

    base = scratch_path(spark, "test-dedup-state")
    sink = BatchPartitionedTable(f"{base}/sink")

    def arrive(*lines):
        """Lines made up for this test (invoice, day of sale, price, day of arrival) land and are taken in."""
        sold, received = dt.datetime(2011, 3, 1, 10), dt.datetime(2011, 3, 1, 12, tzinfo=dt.timezone.utc)
        rows = [(i, "A1", None, 2, sold + dt.timedelta(days=s), price, None, "France", received + dt.timedelta(days=r)) for i, s, price, r in lines]
        spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.mode("append").parquet(f"{base}/landing")
        query = jobs.start_dedup_lines(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), sink, f"{base}/checkpoint")
        query.awaitTermination()
        assert [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]] == [[]]
        return sorted((r["invoice_no"], r["received_at"].day) for r in sink.read(spark).collect())

    nan = float("nan")
    assert arrive(("1", 0, 1.0, 1), ("1", 0, 1.0, 0), ("2", 5, nan, 5), ("3", 9, None, 9)) == [("1", 1), ("2", 6), ("3", 10)]
    assert arrive(("2", 5, nan, 15), ("3", 9, None, 15), ("4", 15, 1.0, 15)) == [("1", 1), ("2", 6), ("3", 10), ("4", 16)]
    assert arrive(("1", 0, 1.0, 20), ("1", 0, 2.0, 20), ("4", 15, 1.0, 20)) == [("1", 1), ("1", 21), ("2", 6), ("3", 10), ("4", 16)]
