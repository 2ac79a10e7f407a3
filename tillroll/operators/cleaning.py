"""Cleaning rules for invoice lines.

Two presets exist. *Lenient* (the value job and the profile) keeps lines with
a known customer and a positive quantity. *Strict* (the scoring job and the
dashboard) also needs a positive price. In both, a NaN price counts as
missing: Spark treats ``NaN > 0`` as true, so NaN is turned into null first.
Repeated rows are kept; returns are dropped, never netted off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_sales, nan_to_null


def known_customer() -> Column:
    return F.col("customer_id").isNotNull()


def positive_quantity() -> Column:
    return F.col("quantity") > 0


def positive_price() -> Column:
    # null for null and NaN prices, so the filter drops them
    return F.coalesce(nan_to_null("unit_price") > 0, F.lit(False))


def lenient_rule() -> Column:
    return known_customer() & positive_quantity()


def strict_rule() -> Column:
    return lenient_rule() & positive_price()


def drop_unknown_customers(tx: DataFrame) -> DataFrame:
    """Drop lines with no customer id; other columns are not tested."""
    return tx.where(known_customer())


def keep_positive_quantity(tx: DataFrame) -> DataFrame:
    """Keep quantity > 0: cancellations, returns and zero lines go."""
    return tx.where(positive_quantity())


def keep_priced_sales(tx: DataFrame) -> DataFrame:
    """Keep quantity > 0 and price > 0 (null and NaN prices fail)."""
    return tx.where(positive_quantity() & positive_price())


def returned_lines(tx: DataFrame) -> DataFrame:
    """Raw lines with quantity <= 0, anonymous ones included, unchanged."""
    return tx.where(F.col("quantity") <= 0)


def with_sales(tx: DataFrame) -> DataFrame:
    """Normalise NaN prices to null and add ``sales`` = quantity * price."""
    return tx.withColumn("unit_price", nan_to_null("unit_price")).withColumn("sales", line_sales())


def clean_lenient(tx: DataFrame) -> DataFrame:
    """Lines of the value job: known customer, positive quantity, with sales."""
    return with_sales(tx.where(lenient_rule()))


def clean_strict(tx: DataFrame) -> DataFrame:
    """Lines of the scoring job and dashboard: also a positive price, with sales."""
    return with_sales(tx.where(strict_rule()))


def clean(tx: DataFrame, strict: bool) -> DataFrame:
    return clean_strict(tx) if strict else clean_lenient(tx)


def rule_counts() -> list[Column]:
    """Row counts before and after each rule, as aggregates over the raw lines."""
    return [
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(~known_customer()).alias("missing_customer"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
        F.count_if(~positive_price()).alias("bad_price"),
        F.count_if(lenient_rule()).alias("lenient_lines"),
        F.count_if(strict_rule()).alias("strict_lines"),
    ]


def cleaning_counts(tx: DataFrame) -> DataFrame:
    """Row counts before and after each rule, in one pass over the raw lines."""
    return tx.agg(*rule_counts())


# DuckDB SQL stating the counts, over a view named invoice_lines.
CLEANING_COUNTS_SQL = """
SELECT count(*) AS raw_lines,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
       count(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity,
       count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0) AS bad_price,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0) AS lenient_lines,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0
                        AND unit_price > 0 AND NOT isnan(unit_price)) AS strict_lines
FROM invoice_lines
"""

CLEAN_LINES_LENIENT_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       customer_id, country, received_at,
       quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS sales
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0
"""

CLEAN_LINES_STRICT_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, received_at, quantity * unit_price AS sales
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
"""

RETURNED_LINES_SQL = """
SELECT * FROM invoice_lines WHERE quantity <= 0
"""
