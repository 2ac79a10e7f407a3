"""The three source tables, read by name from a folder.

``invoice_lines`` is the typed line feed; ``invoice_feed_text`` is a partner's
CSV export kept as text; ``stock_catalog`` lists products. Reads are plain
Parquet scans so filters and column pruning reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
    "unit_price", "customer_id", "country", "received_at",
]

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_TEXT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed line feed, read with its declared schema (no footer inference)."""
    return spark.read.schema(INVOICE_LINES_SCHEMA).parquet(table_path(tables_dir, "invoice_lines"))


def read_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner export as text, read with its declared schema."""
    return spark.read.schema(FEED_TEXT_SCHEMA).parquet(table_path(tables_dir, "invoice_feed_text"))


def read_stock_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_catalog")
