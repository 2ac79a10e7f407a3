"""Job runs that write files, the incremental refresh, the churn model and plan shapes."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tillroll.operators import kpis, rfm
from tillroll.plans import churn_model, incremental, jobs, report_sql, reports
from tillroll.session import scratch_path
from tillroll.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scoring_job_writes_both_csv_files(spark, tables):
    out = tempfile.mkdtemp(prefix="tillroll-job-")
    report = jobs.run_scoring_job(spark, tables, out)
    cust = spark.read.option("header", True).option("escape", '"').csv(report.customers_path)
    lines = spark.read.option("header", True).option("escape", '"').csv(report.lines_path)
    assert cust.columns == ["CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score",
                            "Is_Top_20", "Status"]
    assert cust.count() == report.customers
    assert lines.count() == report.clean_lines < report.raw_lines
    assert lines.columns[-3:] == ["Sales", "Is_Top_20", "Status"]
    # a second run becomes the current output; the first stays where it was
    second = jobs.run_scoring_job(spark, tables, out)
    from tillroll.sources.csv_io import latest_run

    assert latest_run(spark, out) == second.customers_path.rsplit("/", 1)[0]
    assert spark.read.option("header", True).csv(second.customers_path).count() == report.customers
    assert spark.read.option("header", True).csv(report.customers_path).count() == report.customers


def test_value_job_writes_both_csv_files(spark, tables):
    out = tempfile.mkdtemp(prefix="tillroll-job-")
    report = jobs.run_value_job(spark, tables, out)
    cust = spark.read.option("header", True).csv(report.customers_path)
    assert cust.columns[-2:] == ["Is_Churned", "Segment"]
    assert spark.read.option("header", True).csv(report.lines_path).count() == report.clean_lines


def test_incremental_refresh_restarts_and_matches_the_batch_job(spark, tables):
    raw = read_invoice_lines(spark, tables)
    state = scratch_path(spark, "test-refresh")
    first = incremental.CustomerTableRefresh(spark, state)
    assert first.run(raw, batches_per_merge=1, max_merges=4) == 4
    after_four = first.committed()
    assert len(after_four) == 4
    # a new process picks up after the last committed batch
    again = incremental.CustomerTableRefresh(spark, state)
    again.run(raw, batches_per_merge=40)
    assert again.committed()[:4] == after_four
    compare(again.current(), report_sql.VALUE_JOB_CUSTOMERS_SQL, tables)
    # nothing pending: a rerun changes nothing
    assert again.run(raw) == 0


def test_incremental_refresh_waits_for_the_end_of_a_day(spark, tables):
    raw = read_invoice_lines(spark, tables)
    days = [r["d"] for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    refresh = incremental.CustomerTableRefresh(spark, scratch_path(spark, "test-midday"))
    midday = raw.where(F.col("received_at") < F.lit(days[2]).cast("timestamp") + F.expr("INTERVAL 12 HOURS"))
    refresh.run(midday, batches_per_merge=2, today=days[2])
    assert refresh.committed() == days[:2]
    refresh.run(raw.where(F.to_date("received_at") <= days[3]), today=days[3])
    # a new process reads every committed date from the log
    assert incremental.CustomerTableRefresh(spark, refresh.state).committed() == days[:3]
    known = raw.where(F.to_date("received_at") <= days[2])
    want = jobs.value_customers(jobs.cleaning.clean_lenient(known)).select(*jobs.VALUE_CUSTOMER_COLUMNS)
    got = {r["customer_id"]: r for r in refresh.current().collect()}
    assert len(got) == want.count()
    for r in want.collect():
        assert (r["recency"], r["frequency"], r["segment"]) == tuple(got[r["customer_id"]][c] for c in ("recency", "frequency", "segment"))
        assert r["monetary"] == pytest.approx(got[r["customer_id"]]["monetary"])


def test_churn_model_backtest_and_scores(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    row = churn_model.churn_model_backtest(spark, tables).first()
    assert row["train_customers"] > 0 and row["test_customers"] > 0
    assert row["test_auc"] >= 0.70
    scores = churn_model.churn_risk_scores(spark, tables)
    stats = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("recency") > 180, F.col("churn_probability"))).alias("gone"),
        F.avg(F.when(F.col("recency") <= 30, F.col("churn_probability"))).alias("recent"),
        F.min("churn_probability").alias("lo"), F.max("churn_probability").alias("hi"),
    ).first()
    assert stats["n"] == reports.rfm_strict(spark, tables).count()
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    assert stats["gone"] > stats["recent"]


def _physical(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["rfm_scores", "describe_numeric", "monthly_churn_series", "top_products", "market_customer_health"])
def test_plans_stay_in_the_jvm(spark, tables, name):
    plan = _physical(getattr(reports, name)(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_job_plans_stay_in_the_jvm(spark, tables):
    raw = read_invoice_lines(spark, tables)
    for table in (jobs.value_job(raw)[1], jobs.scoring_customers(jobs.shifted_strict_lines(raw))):
        plan = _physical(table)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [jobs.value_job, jobs.scoring_job])
def test_lines_are_shuffled_without_their_sales(spark, tables, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many customers
    try:
        plan = _physical(job(read_invoice_lines(spark, tables))[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan) if "description" in columns]
    assert shuffled and not any("sales" in columns for columns in shuffled)


def test_sales_by_label_does_not_read_descriptions(spark, tables):
    # the report stores this step before it joins any label, and reads the lines nowhere else
    plan = _physical(kpis.orders_by_month(reports._dashboard_lines(spark, tables)))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and not any("description" in line for line in scans)


def test_the_last_of_two_exports_is_current(spark, tables):
    raw, out = read_invoice_lines(spark, tables), tempfile.mkdtemp(prefix="tillroll-job-")
    for n in (3, 2):
        table = spark.createDataFrame([(k, 1.5 * k) for k in range(n)], "customer_id long, monetary double")
        got = jobs.exported(raw, table, "customers", True, out, jobs.csv_io.SCORING_HEADERS)
        assert sorted(map(tuple, got.collect())) == [(k, 1.5 * k) for k in range(n)]
    current = jobs.csv_io.latest_run(spark, out, last="customers")
    assert spark.read.option("header", True).csv(f"{current}/customers").count() == 2


def test_cleaning_filters_reach_the_scan(spark, tables):
    plan = _physical(reports.clean_lines_strict(spark, tables))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    for f in ["IsNotNull(customer_id)", "IsNotNull(quantity)", "GreaterThan(quantity,0)"]:
        assert f in pushed


def test_rfm_scan_reads_only_needed_columns(spark, tables):
    # the report stores the customer totals, and reads the lines nowhere else
    plan = _physical(rfm.customer_totals(reports._strict(spark, tables)))
    assert "ReadSchema: struct<invoice_no:string,quantity:bigint,invoice_ts:timestamp_ntz,unit_price:double,customer_id:bigint>" in plan


def test_kpi_card_fails_when_the_scoring_edges_repeat(spark):
    import datetime as dt

    from tillroll.operators import kpis
    from tillroll.sources.tables import INVOICE_LINES_SCHEMA

    received = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # six customers spending exactly the same: every monetary edge is equal
    rows = [(f"{900 + i}", "A", None, 1, dt.datetime(2024, 1, 1 + i), 10.0, i, "UK", received) for i in range(6)]
    raw = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    lines = jobs.shifted_strict_lines(raw)
    with pytest.raises(Exception, match="repeated"):
        kpis.kpi_card(lines, jobs.scoring_customers(lines)).collect()
    scored = jobs.scoring_customers(lines)
    for ask in (scored.count, scored.select("customer_id").collect, scored.select("status").collect):
        with pytest.raises(Exception, match="repeated"):
            ask()
