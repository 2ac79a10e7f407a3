"""A hand-built table whose every figure can be worked out by hand.

It has a duplicate line, an invoice shared by two customers, both sides of
the churn boundary, a free item, a zero quantity, and a return and an
anonymous sale later than every clean line.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, kpis, labels, profile, rfm
from tillroll.plans import jobs
from tillroll.sources.tables import INVOICE_LINES_SCHEMA

T = dt.datetime
RECEIVED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)

GOLDEN = [
    ("1001", "A", None, 2, T(2024, 12, 31, 12, 0), 10.0, 1, "UK"),
    ("1001", "B", None, 1, T(2024, 12, 31, 12, 0), 5.0, 1, "UK"),
    ("1002", "A", None, 3, T(2024, 6, 1, 9, 0), 10.0, 1, "UK"),
    ("1003", "B", None, 8, T(2024, 12, 29, 13, 0), 5.0, 2, "UK"),
    ("1003", "B", None, 8, T(2024, 12, 29, 13, 0), 5.0, 2, "UK"),
    ("1004", "A", None, 3, T(2024, 7, 4, 12, 1), 10.0, 3, "FR"),
    ("1004", "C", None, 1, T(2024, 7, 4, 12, 0), 20.0, 4, "FR"),
    ("1005", "C", None, 5, T(2024, 1, 31, 9, 0), 20.0, 5, "DE"),
    ("1006", "A", None, 1, T(2024, 10, 15, 8, 0), 10.0, 6, "DE"),
    ("1007", "D", None, 4, T(2024, 11, 1, 8, 0), 0.0, 7, "DE"),
    ("C1008", "A", None, -2, T(2025, 1, 5, 10, 0), 10.0, 1, "UK"),
    ("1009", "B", None, 0, T(2024, 8, 1, 10, 0), 5.0, 8, "UK"),
    ("1010", "A", None, 9, T(2025, 1, 6, 10, 0), 10.0, None, "UK"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r + (RECEIVED,) for r in GOLDEN]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def test_strict_rfm_scores_and_labels(raw):
    clean = cleaning.clean_strict(raw)
    assert clean.count() == 9
    cust = rfm.rfm(clean)
    assert cust.agg(F.max("last_ts")).first()[0] + dt.timedelta(days=1) == T(2025, 1, 1, 12, 0)
    scored = rfm.with_status(labels.with_scores(cust))
    got = {r["customer_id"]: tuple(r[c] for c in ["recency", "frequency", "monetary", "r_score", "f_score",
                                                   "m_score", "value_tier", "status"]) for r in scored.collect()}
    assert got == {
        1: (1, 2, 55.0, 5, 5, 3, "Standard", "Active"),
        2: (2, 1, 80.0, 5, 1, 4, "High-Value", "Active"),
        3: (180, 1, 30.0, 3, 1, 2, "Standard", "Active"),
        4: (181, 1, 20.0, 2, 2, 1, "Standard", "Churned"),
        5: (336, 1, 100.0, 1, 3, 5, "High-Value", "Churned"),
        6: (78, 1, 10.0, 4, 4, 1, "Standard", "Active"),
    }
    assert labels.value_threshold(cust).first()["threshold"] == pytest.approx(80.0)


def test_strict_kpis(raw):
    lines = cleaning.clean_strict(raw)
    card = kpis.overall_avg_order_value(lines).first()
    assert card["total_sales"] == pytest.approx(295.0)
    assert card["total_orders"] == 6
    assert card["avg_order_value"] == pytest.approx(49.1667, abs=1e-4)
    cust = rfm.with_status(labels.with_value_tier(rfm.rfm(lines)))
    assert kpis.churn_rate(cust).first()["churn_rate_pct"] == pytest.approx(100 / 3)
    share = {r["value_tier"]: r["revenue_share_pct"] for r in kpis.tier_revenue_share(cust).collect()}
    assert share["High-Value"] == pytest.approx(61.0169, abs=1e-4)


def test_months_and_growth(raw):
    monthly = kpis.monthly_sales(cleaning.clean_strict(raw))
    sales = {r["month"]: r["sales"] for r in monthly.collect()}
    assert sales == {dt.date(2024, 1, 1): 100.0, dt.date(2024, 6, 1): 30.0, dt.date(2024, 7, 1): 50.0,
                     dt.date(2024, 10, 1): 10.0, dt.date(2024, 12, 1): 105.0}
    growth = {r["month"]: (r["growth_pct"], r["direction"]) for r in kpis.sales_growth(monthly).collect()}
    assert growth[dt.date(2024, 7, 1)][0] == pytest.approx(200 / 3)
    assert growth[dt.date(2024, 7, 1)][1] == "up"
    assert all(g == (None, None) for m, g in growth.items() if m != dt.date(2024, 7, 1))


def test_rankings(raw):
    lines = cleaning.clean_strict(raw)
    top = kpis.top_products(lines).collect()
    units = [(r["stock_code"], r["units"]) for r in top if r["ranking"] == "units"]
    revenue = [(r["stock_code"], r["revenue"]) for r in top if r["ranking"] == "revenue"]
    assert units == [("B", 17), ("A", 9), ("C", 6)]
    assert revenue == [("C", 120.0), ("A", 90.0), ("B", 85.0)]
    markets = [(r["country"], r["revenue"]) for r in kpis.top_markets(lines).orderBy("position").collect()]
    assert markets == [("UK", 135.0), ("DE", 110.0), ("FR", 50.0)]


def test_lenient_value_job(raw):
    cust, lines = jobs.value_job(raw)
    assert lines.count() == 10
    got = {r["customer_id"]: r for r in cust.collect()}
    assert (got[7]["recency"], got[7]["frequency"], got[7]["monetary"]) == (61, 1, 0.0)
    assert {c for c, r in got.items() if r["segment"] == "Top 20% High-Value"} == {2, 5}
    totals = rfm.customer_totals(cleaning.clean_lenient(raw))
    assert labels.value_threshold(totals).first()["threshold"] == pytest.approx(75.0)
    assert [r["customer_id"] for r in profile.top_customers(totals).orderBy("position").collect()] == [5, 2, 1, 3, 4]


def test_profile_of_raw_lines(raw):
    assert profile.table_shape(raw).first()["row_count"] == 13
    share = profile.missing_share(raw).first()
    assert (share["missing"], share["missing_pct"]) == (1, pytest.approx(100 / 13))
    assert profile.returned_line_count(raw).first()["returned_lines"] == 2
    q = {r["column_name"]: r for r in profile.describe(raw).collect()}["quantity"]
    assert q["mean"] == pytest.approx(3.3077, abs=1e-4)
    assert q["stddev"] == pytest.approx(3.3760, abs=1e-4)
    assert (q["p25"], q["p50"], q["p75"]) == (1.0, 3.0, 5.0)
    box = profile.box_stats(raw).first()
    assert (box["lower_whisker"], box["upper_whisker"], box["outliers"]) == (-2, 9, 0)


def test_scoring_lines_keep_every_clean_line(raw):
    cust, lines = jobs.scoring_job(raw)
    assert lines.count() == 9
    assert lines.where(F.col("value_tier").isNull() | F.col("status").isNull()).count() == 0
    assert cust.count() == 6


def test_sales_trend_of_one_segment(raw):
    _, lines = jobs.value_job(raw)
    trend = kpis.sales_for_segment(lines, "segment", "Top 20% High-Value")
    got = {r["month"]: r["sales"] for r in trend.collect()}
    # customers 2 (two equal lines in December) and 5 (one line in January) are the top segment
    assert got == {dt.date(2024, 12, 1): 80.0, dt.date(2024, 1, 1): 100.0}


def test_profile_report_sections(raw):
    from tillroll.plans.reports import profile_report

    report = profile_report(raw)
    assert set(report) == {"shape", "preview", "null_counts", "missing_customer", "describe", "quantity_box",
                           "returns", "top_customers"}
    assert report["preview"].count() == 5
    assert [r["customer_id"] for r in report["top_customers"].orderBy("position").collect()] == [5, 2, 1, 3, 4]
    assert {r["column_name"]: r["missing"] for r in report["null_counts"].collect()}["customer_id"] == 1
