"""The profile as one table, and the scoring job that starts from a raw file."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.jobs import run_raw_file_job
from tillroll.plans.reports import profile_job
from tillroll.session import scratch_path
from tillroll.sources.tables import LINE_COLUMNS


def test_profile_keeps_column_names_and_whole_preview_rows(spark, sf0001):
    rows = {(r["section"], r["item"]): r for r in profile_job(spark, sf0001).collect()}
    assert [rows["columns", f"{k}.name"]["text"] for k in range(1, 10)] == LINE_COLUMNS
    assert {item.split(".", 1)[1] for section, item in rows if section == "preview"} >= set(LINE_COLUMNS)
    first = spark.read.parquet(os.path.join(sf0001, "invoice_lines.parquet")).agg(F.min("received_at").cast("string")).first()[0]
    assert rows["preview", "1.received_at"]["text"] == first and rows["preview", "1.received_at"]["value"] is None


def test_job_from_a_raw_file_keeps_unknown_columns(spark):
    base = scratch_path(spark, "test-raw-file")
    # made-up invoices: seven customers who spend more and bought later the higher their number
    rows = [f'{"note, " if k == 7 else ""}x,{k},{k}.5,{k},2011-{k:02d}-01 10:00:00,A,A{k}{j}' for k in range(1, 8) for j in range(k)]
    rows = [r if not r.startswith("note") else '"note, x"' + r[7:] for r in rows] + ["x,NA,1,1,2011-01-01 10:00:00,A,B1", "x,1,0,1,2011-01-01 10:00:00,A,B2"]
    header = "Remark,CustomerID,UnitPrice,Quantity,InvoiceDate,StockCode,InvoiceNo"
    spark.createDataFrame([("\n".join([header, *rows]),)], "value string").coalesce(1).write.text(f"{base}/in")
    got = run_raw_file_job(spark, f"{base}/in", f"{base}/out").collect()
    assert len(got) == 28 and {r["Remark"] for r in got} == {"x", "note, x"}
    assert {r["invoice_ts"].year for r in got} == {2024} and {r["value_tier"] for r in got if r["customer_id"] == 7} == {"High-Value"}
    spark.createDataFrame([(f"{header}\n{rows[0].replace('2011-01-01', 'soon')}",)], "value string").write.text(f"{base}/bad")
    with pytest.raises(Exception, match="(?i)soon|date|cannot be parsed|cast"):
        run_raw_file_job(spark, f"{base}/bad", f"{base}/out")


@pytest.mark.parametrize("customers", [7, 0])
def test_job_from_a_raw_file_counts_its_lines_and_stores_no_copy_of_them(spark, monkeypatch, caplog, customers):
    base = scratch_path(spark, "test-raw-file-counts")
    # made-up invoices: two sales of each customer, one return and one line without a customer
    sales = [f"A{k}{j},{k},2011-{k:02d}-01 10:00:00,1.5,{k}" for k in range(1, customers + 1) for j in range(2)]
    rows = ["InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID", *sales, "C1,-1,2011-01-01 10:00:00,1.5,1", "B1,1,2011-01-01 10:00:00,1.5,NA"]
    spark.createDataFrame([("\n".join(rows),)], "value string").coalesce(1).write.text(f"{base}/in")
    stored, store = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: stored.append(df.columns) or store(df))
    with caplog.at_level("INFO", logger=jobs.log.name):
        assert run_raw_file_job(spark, f"{base}/in", f"{base}/out").count() == len(sales)
    assert f"{len(sales) + 2} raw lines, {len(sales)} clean lines, {customers} customers" in caplog.text
    assert stored and not any("invoice_no" in columns for columns in stored)
