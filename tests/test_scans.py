"""Reports that use the lines for several figures read them once."""

import pytest

from tillroll.plans import reports
from tillroll.sources.tables import read_invoice_lines

ONCE = [
    "describe_numeric", "quantity_box_stats", "rfm_lenient", "rfm_strict", "value_threshold", "frequency_rank", "churn_rate", "status_mix",
    "tier_revenue_share", "monthly_sales_growth", "monthly_sales_by_label", "dashboard_kpi_card", "dashboard_cube", "monthly_active_customers",
    "cohort_retention", "monthly_churn_series", "approx_value_threshold",
]


@pytest.mark.parametrize("name", ONCE)
def test_lines_are_read_once(spark, sf0001, monkeypatch, name):
    reads = spark.sparkContext.accumulator(0)

    def counted(session, tables):
        lines = read_invoice_lines(session, tables)

        def pass_on(batches):
            reads.add(1)
            yield from batches

        # one partition, and a step that runs again whenever the lines are read again
        return lines.coalesce(1).mapInArrow(pass_on, lines.schema)

    monkeypatch.setattr(reports, "read_invoice_lines", counted)
    assert getattr(reports, name)(spark, sf0001).collect()
    assert reads.value == 1
