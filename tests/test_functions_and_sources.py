"""Scalar rules, partner-feed parsing, CSV round trips and the salted join."""

import bisect
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import shift_calendar, utc_date, whole_days
from tillroll.functions.search import with_count_below
from tillroll.operators.history import monthly_churn_series
from tillroll.operators.joins import attach_by_key
from tillroll.sources import csv_io, partner_feed
from tillroll.sources.tables import FEED_TEXT_SCHEMA


def test_calendar_shift_clamps_and_keeps_time(spark):
    cases = [
        (dt.datetime(2011, 1, 31, 10, 30), dt.datetime(2024, 2, 29, 10, 30)),
        (dt.datetime(2012, 2, 29, 10, 30), dt.datetime(2025, 3, 29, 10, 30)),
        (dt.datetime(2010, 12, 31, 0, 0), dt.datetime(2024, 1, 31, 0, 0)),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], T.StructType([T.StructField("ts", T.TimestampNTZType())]))
    got = [r[0] for r in df.select(shift_calendar("ts")).collect()]
    assert got == [b for _, b in cases]


def test_whole_days_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 3, 0))],
            T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.TimestampNTZType())]),
        )
        assert df.select(whole_days("b", "a")).first()[0] == 1
        inst = spark.createDataFrame([(dt.datetime(2024, 3, 10, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert inst.select(utc_date("t")).first()[0] == dt.date(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_binary_search_matches_bisect(spark):
    arr = sorted([1.0, 2.0, 2.0, 5.0, 8.0, 8.0, 8.0, 13.0])
    probes = [-1.0, 1.0, 1.5, 2.0, 3.0, 8.0, 9.0, 13.0, 20.0]
    df = spark.createDataFrame([(p,) for p in probes], "v double").withColumn("a", F.array(*[F.lit(x) for x in arr]))
    got = [r["c"] for r in with_count_below(df, "c", "a", F.col("v"), len(arr)).orderBy("v").collect()]
    assert got == [bisect.bisect_left(arr, p) for p in sorted(probes)]


# Partner export text made up for the test, including deliberately broken fields.
FEED_ROWS = [
    ("f1.csv", 2, "9001", "A1", "MUG", "12", "12/1/2010 8:26", "2.55", "17850.0", "UK"),
    ("f1.csv", 3, "9001", "A2", 'CAFÉ 7" FRAME, £', " 3 ", "2011-01-05 10:00:00", "NaN", " 17850.0 ", "UK"),
    ("f1.csv", 4, "9002", "A3", "X", "twelve", "12/1/2010 8:26", "£3.99", "NA", "UK"),
    ("f1.csv", 5, "9002", "A3", "X", "1", "31/12/2011 10:00", "£3.99", "NA", "UK"),
    ("f1.csv", 6, "9002", "A3", "X", "1", "2011-13-01 09:00:00", "1", "", "UK"),
    ("f1.csv", 7, "9003", "A3", "X", "1", "2/3/2011 9:05", "£3.99", "", "UK"),
    ("f1.csv", 8, "9003", "A3", "X", "-2", "2/3/2011 9:05", "", "17850.5", "UK"),
    ("f1.csv", 9, "9003", "A3", "X", "-2", "2/30/2011 9:05", "1.0", None, "UK"),
    ("f2.csv", 2, "9004", "A4", None, "", None, None, None, None),
]


def test_partner_feed_parsing_rules(spark):
    text = spark.createDataFrame(FEED_ROWS, FEED_TEXT_SCHEMA)
    typed = {r["line_no"] if r["source_file"] == "f1.csv" else -r["line_no"]: r for r in partner_feed.typed_lines(text).collect()}
    bad = {(r["source_file"], r["line_no"]): (r["failed_field"], r["raw_value"]) for r in partner_feed.quarantine(text).collect()}
    assert set(typed) == {2, 3}
    assert typed[2]["invoice_ts"] == dt.datetime(2010, 12, 1, 8, 26) and typed[2]["customer_id"] == 17850
    assert typed[3]["quantity"] == 3 and typed[3]["unit_price"] is None and typed[3]["description"] == 'CAFÉ 7" FRAME, £'
    assert bad == {
        ("f1.csv", 4): ("quantity", "twelve"),
        ("f1.csv", 5): ("invoice_date", "31/12/2011 10:00"),
        ("f1.csv", 6): ("invoice_date", "2011-13-01 09:00:00"),
        ("f1.csv", 7): ("unit_price", "£3.99"),
        ("f1.csv", 8): ("customer_id", "17850.5"),
        ("f1.csv", 9): ("invoice_date", "2/30/2011 9:05"),
        ("f2.csv", 2): ("quantity", ""),
    }


def test_csv_read_binds_by_header_and_types_fields(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "export.csv")
    # a Latin-1 export made up for the test: quoted comma, doubled quote, pound sign, NA and empty ids
    text = (
        "Country,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,StockCode\n"
        'UK,536365,"CAFÉ 7"" FRAME, £",6,12/1/2010 8:26,2.55,17850.0,85123A\n'
        "UK,536366,MUG,2,12/1/2010 8:28,1.85,NA,71053\n"
        "UK,536367,JAR,3,12/1/2010 8:34,4.25,,84406B\n"
    )
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    df = csv_io.read_transactions_csv(spark, path)
    rows = {r["invoice_no"]: r for r in df.collect()}
    assert rows["536365"]["description"] == 'CAFÉ 7" FRAME, £'
    assert rows["536365"]["customer_id"] == 17850
    assert rows["536366"]["customer_id"] is None and rows["536367"]["customer_id"] is None
    assert rows["536365"]["invoice_ts"] == dt.datetime(2010, 12, 1, 8, 26)
    assert rows["536365"]["stock_code"] == "85123A"


def _raw_csv(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "export.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write(text)
    return path


def test_csv_read_knows_missing_texts_and_keeps_extra_columns(spark):
    # lines made up for the test
    head = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID,till.no\n"
    df = csv_io.read_transactions_csv(spark, _raw_csv(head + "NULL,NA,n/a,nan,#N/A,None\n1,-2,2011-01-31 10:30:00.000005,1.0E-3,7.0, x \n"))
    assert df.columns == ["invoice_no", "quantity", "invoice_ts", "unit_price", "customer_id", "till.no"]
    assert [tuple(r) for r in df.collect()] == [
        (None,) * 6, ("1", -2, dt.datetime(2011, 1, 31, 10, 30, 0, 5), 0.001, 7, " x ")]


def test_csv_read_fails_on_unreadable_dates_and_missing_columns(spark):
    head = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
    df = csv_io.read_transactions_csv(spark, _raw_csv(head + "1,2,31/31/2011 10:30,1.5,7\n"))
    for use in (df.count, df.select("invoice_no").collect):
        with pytest.raises(Exception, match="unreadable invoice_date"):
            use()
    with pytest.raises(ValueError, match="CustomerID"):
        csv_io.read_transactions_csv(spark, _raw_csv("InvoiceNo,Quantity,InvoiceDate,UnitPrice\n"))


def test_exports_round_trip(spark):
    out = tempfile.mkdtemp(prefix="tillroll-export-")
    df = spark.createDataFrame(
        [(1, 'CAFÉ 7" FRAME, £', dt.datetime(2024, 1, 2, 3, 4, 5, 6), 1.5)],
        T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("description", T.StringType()),
                      T.StructField("invoice_ts", T.TimestampNTZType()), T.StructField("monetary", T.DoubleType())]),
    )
    csv_io.export_customers(df, out + "/c", csv_io.VALUE_HEADERS)
    back = spark.read.option("header", True).option("escape", '"').csv(out + "/c").first()
    assert back["CustomerID"] == "1" and back["Description"] == 'CAFÉ 7" FRAME, £'
    assert back["InvoiceDate"] == "2024-01-02 03:04:05.000006" and back["Monetary"] == "1.5"


def test_exported_texts_read_back_unchanged(spark):
    texts = ["  outer spaces ", "two\nlines", "carriage\r\nreturn", 'a "quoted" word', "back\\slash\\", "a,b", "", None, "NA", "#1", "'"]
    df = spark.createDataFrame(list(enumerate(texts)), "customer_id long, description string")
    out = tempfile.mkdtemp(prefix="tillroll-export-") + "/lines"
    csv_io.export_transactions(df, out, csv_io.VALUE_HEADERS)
    assert [r["description"] for r in csv_io.read_export(spark, out, df.schema).orderBy("customer_id").collect()] == texts


def test_exported_lines_are_compressed_in_files_of_limited_length(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "LINES_PER_FILE", 400)
    df = spark.range(1000).selectExpr("id as customer_id", "'two\nlines' as description").coalesce(1)
    out = tempfile.mkdtemp(prefix="tillroll-export-") + "/lines"
    csv_io.export_transactions(df, out, csv_io.VALUE_HEADERS)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 3 and sum(os.path.getsize(f"{out}/{f}") for f in files) < 6000  # 15 bytes or more a line as plain text
    assert sorted(csv_io.read_export(spark, out, df.schema).collect()) == sorted(df.collect())


def test_salted_join_equals_plain_join(spark):
    facts = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(99001)).otherwise(F.col("id") % 50).alias("customer_id"),
        F.col("id").alias("line"),
    )
    dims = facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines")).withColumn("label", F.col("customer_id") * 2)
    salted = attach_by_key(facts, dims, "customer_id", "lines", rows_per_task=500)
    plain = facts.join(dims.drop("lines"), "customer_id", "left").select("customer_id", "line", "label")
    assert salted.count() == 20000
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_cluster_conf_scales_shuffle_with_input():
    from tillroll.session import cluster_conf

    small = cluster_conf(10 << 30, executor_cores_total=64)
    large = cluster_conf(100 << 40, executor_cores_total=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_partner_fields_refuse_a_trailing_line_break(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "17\n", "1/2/2011 3:04\n")], "q string, p string, c string, d string")
    got = row.select(partner_feed.parse_quantity(F.col("q")), partner_feed.parse_price(F.col("p")),
                     partner_feed.parse_customer_id(F.col("c")), partner_feed.parse_invoice_ts(F.col("d"))).first()
    assert list(got) == [None] * 4


def test_churn_series_over_many_centuries(spark):
    rows = [(1, dt.datetime(1100, 1, 5)), (2, dt.datetime(1100, 2, 5)), (3, dt.datetime(2024, 1, 5))]
    last = monthly_churn_series(spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz")).orderBy(F.desc("month")).first()
    assert (last["customers"], last["churned"]) == (3, 2)
