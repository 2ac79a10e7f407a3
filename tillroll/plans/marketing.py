"""Reports for offers, purchasing and win-back work: each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, cleaning, customer_value, forecast, migration, returns, sequences, silences
from tillroll.plans import jobs
from tillroll.sources.tables import read_invoice_lines, read_stock_catalog


def _strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_strict(read_invoice_lines(spark, tables_dir))


def matched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return of a known customer with the purchase it reverses, to see how soon goods come back."""
    return returns.matched_returns(read_invoice_lines(spark, tables_dir))


def cross_sell_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 1% of all orders hold together, with how strongly one suggests the other."""
    return baskets.cross_sell_rules(_strict(spark, tables_dir))


def customer_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products to offer each customer, because they often share an order with something the customer bought."""
    lines = _strict(spark, tables_dir)
    return baskets.customer_offers(lines, baskets.cross_sell_rules(lines), read_stock_catalog(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between value tier and status from month to month, on dashboard dates."""
    return migration.segment_migration(jobs.shifted_strict_lines(read_invoice_lines(spark, tables_dir)))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product expected in the next four weeks, with a test on the latest four."""
    return forecast.product_demand(_strict(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 5% of all customers bought one after another, to time follow-up offers."""
    return sequences.purchase_sequences(_strict(spark, tables_dir))


def expected_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and spend expected of each customer in the next 90 days, with a test on the latest 90."""
    return customer_value.expected_value(_strict(spark, tables_dir))


def churn_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers came back after a silence of any length, to check the 180 days of the churn rule."""
    return silences.returns_after_silence(_strict(spark, tables_dir))
