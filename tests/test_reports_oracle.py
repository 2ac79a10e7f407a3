"""Every report with reference SQL matches DuckDB on the sf0.01 tables and on the
small table with nulls, repeated rows and repeated keys."""

import os

import pytest

from oracle import compare
from tillroll.operators import cleaning, cube, history, profile, quality, rfm
from tillroll.plans import partner, report_sql, reports
from tillroll.sources import partner_feed

CASES = {
    "high_value_churn_entry": (reports.high_value_churn_entry, report_sql.HIGH_VALUE_CHURN_ENTRY_SQL),
    "clean_lines_lenient": (reports.clean_lines_lenient, cleaning.CLEAN_LINES_LENIENT_SQL),
    "clean_lines_strict": (reports.clean_lines_strict, cleaning.CLEAN_LINES_STRICT_SQL),
    "returned_lines": (reports.returned_lines, cleaning.RETURNED_LINES_SQL),
    "cleaning_counts": (reports.cleaning_counts, cleaning.CLEANING_COUNTS_SQL),
    "snapshot_dates": (reports.snapshot_dates, report_sql.SNAPSHOT_DATES_SQL),
    "shifted_lines": (reports.shifted_lines, report_sql.SHIFTED_LINES_SQL),
    "rfm_lenient": (reports.rfm_lenient, rfm.RFM_LENIENT_SQL),
    "rfm_strict": (reports.rfm_strict, rfm.RFM_STRICT_SQL),
    "customer_order_values": (reports.customer_order_values, report_sql.CUSTOMER_ORDER_VALUES_SQL),
    "value_threshold": (reports.value_threshold, report_sql.VALUE_THRESHOLD_SQL),
    "frequency_rank": (reports.frequency_rank, report_sql.FREQUENCY_RANK_SQL),
    "top_customers": (reports.top_customers, report_sql.TOP_CUSTOMERS_SQL),
    "value_job_customers": (reports.value_job_customers, report_sql.VALUE_JOB_CUSTOMERS_SQL),
    "value_job_lines": (reports.value_job_lines, report_sql.VALUE_JOB_LINES_SQL),
    "scoring_job_customers": (reports.scoring_job_customers, report_sql.SCORING_JOB_CUSTOMERS_SQL),
    "scoring_job_lines": (reports.scoring_job_lines, report_sql.SCORING_JOB_LINES_SQL),
    "rfm_scores": (reports.rfm_scores, report_sql.RFM_SCORES_SQL),
    "rfm_scores_keep_ties": (reports.rfm_scores_keep_ties, report_sql.RFM_SCORES_SQL),
    "rfm_score_grid": (reports.rfm_score_grid, report_sql.RFM_SCORE_GRID_SQL),
    "winback_targets": (reports.winback_targets, report_sql.WINBACK_TARGETS_SQL),
    "total_sales": (reports.total_sales, report_sql.TOTAL_SALES_SQL),
    "total_orders": (reports.total_orders, report_sql.TOTAL_ORDERS_SQL),
    "overall_avg_order_value": (reports.overall_avg_order_value, report_sql.OVERALL_AVG_ORDER_VALUE_SQL),
    "monthly_sales": (reports.monthly_sales, report_sql.MONTHLY_SALES_SQL),
    "monthly_sales_growth": (reports.monthly_sales_growth, report_sql.MONTHLY_SALES_GROWTH_SQL),
    "quarterly_sales": (reports.quarterly_sales, report_sql.QUARTERLY_SALES_SQL),
    "churn_rate": (reports.churn_rate, report_sql.CHURN_RATE_SQL),
    "status_mix": (reports.status_mix, report_sql.STATUS_MIX_SQL),
    "top_products": (reports.top_products, report_sql.TOP_PRODUCTS_SQL),
    "top_markets": (reports.top_markets, report_sql.TOP_MARKETS_SQL),
    "tier_revenue_share": (reports.tier_revenue_share, report_sql.TIER_REVENUE_SHARE_SQL),
    "tier_status_matrix": (reports.tier_status_matrix, report_sql.TIER_STATUS_MATRIX_SQL),
    "monthly_sales_by_label": (reports.monthly_sales_by_label, report_sql.MONTHLY_SALES_BY_LABEL_SQL),
    "high_value_top_products": (reports.high_value_top_products, report_sql.HIGH_VALUE_TOP_PRODUCTS_SQL),
    "market_customer_health": (reports.market_customer_health, report_sql.MARKET_CUSTOMER_HEALTH_SQL),
    "dashboard_kpi_card": (reports.dashboard_kpi_card, report_sql.DASHBOARD_KPI_CARD_SQL),
    "dashboard_cube": (reports.dashboard_cube, cube.DASHBOARD_CUBE_SQL),
    "monthly_active_customers": (reports.monthly_active_customers, history.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "monthly_churn_series": (reports.monthly_churn_series, history.MONTHLY_CHURN_SERIES_SQL),
    "weekday_hour_sales": (reports.weekday_hour_sales, report_sql.WEEKDAY_HOUR_SALES_SQL),
    "cohort_retention": (reports.cohort_retention, history.COHORT_RETENTION_SQL),
    "table_shape": (reports.table_shape, profile.TABLE_SHAPE_SQL),
    "preview_lines": (reports.preview_lines, report_sql.PREVIEW_LINES_SQL),
    "null_counts": (reports.null_counts, profile.NULL_COUNTS_SQL),
    "missing_customer_share": (reports.missing_customer_share, profile.MISSING_CUSTOMER_SHARE_SQL),
    "describe_numeric": (reports.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    "quantity_box_stats": (reports.quantity_box_stats, profile.QUANTITY_BOX_STATS_SQL),
    "returned_line_count": (reports.returned_line_count, profile.RETURNED_LINE_COUNT_SQL),
    "duplicate_lines": (reports.duplicate_lines, quality.DUPLICATE_LINES_SQL),
    "multi_customer_invoices": (reports.multi_customer_invoices, quality.MULTI_CUSTOMER_INVOICES_SQL),
    "unknown_stock_codes": (reports.unknown_stock_codes, quality.UNKNOWN_STOCK_CODES_SQL),
    "description_variants": (reports.description_variants, quality.DESCRIPTION_VARIANTS_SQL),
    "late_arrivals": (reports.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "returns_by_product": (reports.returns_by_product, quality.RETURNS_BY_PRODUCT_SQL),
    "invoice_summary": (reports.invoice_summary, quality.INVOICE_SUMMARY_SQL),
    "cancellation_summary": (reports.cancellation_summary, quality.CANCELLATION_SUMMARY_SQL),
    "category_sales": (reports.category_sales, quality.CATEGORY_SALES_SQL),
    "partner_feed_ingest": (partner.partner_lines, partner_feed.PARTNER_FEED_INGEST_SQL),
    "partner_feed_quarantine": (partner.partner_feed_quarantine, partner_feed.PARTNER_FEED_QUARANTINE_SQL),
    "channel_monthly_sales": (partner.channel_monthly_sales, partner.CHANNEL_MONTHLY_SALES_SQL),
    "scoring_job_feed_customers": (partner.scoring_job_feed_customers, partner.SCORING_JOB_FEED_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    fn, sql = CASES[name]
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    compare(fn(spark, tables), sql, tables)
