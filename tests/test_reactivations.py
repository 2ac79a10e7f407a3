"""Returning customers as lines stream in: late lines, restarts and the batch answer."""

import datetime as dt
import os

import pytest

from oracle import compare
from tillroll.session import scratch_path
from tillroll.sources.tables import INVOICE_LINES_SCHEMA
from tillroll.streaming.reactivations import REACTIVATIONS_SQL, reactivations, start_reactivations, stream_reactivations
from tillroll.streaming.replay import read_landing
from tillroll.streaming.sinks import UpdateLog


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_reaches_the_batch_answer(spark, sf):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    compare(stream_reactivations(spark, tables), REACTIVATIONS_SQL, tables)


def test_late_lines_split_reported_silences_after_a_restart(spark):
    base, start = scratch_path(spark, "test-reactivations"), dt.datetime(2020, 1, 1, 12)
    sink = UpdateLog(f"{base}/runs", "customer_id")

    def arrive(*purchases):
        """Purchases (customer, days after the start) land, and the job starts, takes them in and stops."""
        received = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
        rows = [("1", "A", None, 1, start + dt.timedelta(days=d), 1.0, c, None, received) for c, d in purchases]
        spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        start_reactivations(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), sink, f"{base}/checkpoint").awaitTermination()
        return {(r["customer_id"], (r["last_purchase"] - start).days, (r["returned_at"] - start).days, r["gap_days"]) for r in reactivations(sink.read(spark)).collect()}

    other = (2, 0, 181, 181)
    assert arrive((1, 600), (1, 0), (1, 0), (2, 0), (2, 181), (3, 0), (3, 180.99)) == {(1, 0, 600, 600), other}
    assert arrive((1, 400)) == {(1, 0, 400, 400), (1, 400, 600, 200), other}  # both parts are still long enough
    assert arrive((1, 100)) == {(1, 100, 400, 300), (1, 400, 600, 200), other}
    assert arrive((1, 250), (1, 500)) == {other}  # every silence is now short
    assert arrive((1, 1000), (1, 250)) == {(1, 600, 1000, 400), other}


def test_customers_are_kept_in_the_sink_and_not_in_memory(spark):
    base, rows = scratch_path(spark, "test-reactivations-state"), []
    for c in range(50):  # purchases made up for this test
        for day in (0, 200):
            rows.append(("1", "A", None, 1, dt.datetime(2020, 1, 1) + dt.timedelta(days=day), 1.0, c, None, dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)))
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.parquet(f"{base}/landing")
    sink = UpdateLog(f"{base}/runs", "customer_id")
    query = start_reactivations(read_landing(spark, f"{base}/landing", INVOICE_LINES_SCHEMA), sink, f"{base}/checkpoint")
    query.awaitTermination()
    assert [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]] == [[]]
    assert reactivations(sink.read(spark)).count() == 50
