"""Typing the partner channel's CSV exports.

The partner sends CSV files whose fields arrive as text (``invoice_feed_text``
keeps one row per data record with its file name and line number). Every
field is trimmed of spaces and then parsed:

* quantity: an optional minus sign and digits;
* invoice date: ``M/d/yyyy H:mm`` (month first, padding optional) or
  ``yyyy-MM-dd HH:mm:ss``, naming a real calendar time;
* unit price: empty, null or ``NaN`` gives null; otherwise a plain decimal
  number (a currency sign fails);
* customer id: empty, null or ``NA`` gives null; otherwise a number with an
  integral value such as ``17850`` or ``17850.0``.

A row with any failing field goes to quarantine with the first failing field
(in the order above) and its raw text; all other rows are typed. Parsing uses
regular expressions and ``try_make_timestamp_ntz``, so it never depends on the
session time zone or ANSI mode and never fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_ORDER = ["quantity", "invoice_date", "unit_price", "customer_id"]
PASSTHROUGH = ["source_file", "line_no", "invoice_no", "stock_code", "description", "country"]
TYPED_COLUMNS = [
    "source_file", "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
    "unit_price", "customer_id", "country",
]

_QUANTITY_RE = r"^-?[0-9]+\z"
_US_DATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
_ISO_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_PRICE_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_CUSTOMER_RE = r"^[+-]?[0-9]+(\.0*)?\z"
_PRICE_MISSING = ["", "NaN"]
_CUSTOMER_MISSING = ["", "NA"]


def _trim(c: Column) -> Column:
    return F.trim(c)


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_quantity(raw: Column) -> Column:
    t = _trim(raw)
    return F.when(t.rlike(_QUANTITY_RE), t.try_cast("long"))


def parse_invoice_ts(raw: Column) -> Column:
    """TIMESTAMP_NTZ from either accepted layout; null when the text names no real time."""
    t = _trim(raw)
    us = F.try_make_timestamp_ntz(
        _part(t, _US_DATE_RE, 3), _part(t, _US_DATE_RE, 1), _part(t, _US_DATE_RE, 2),
        _part(t, _US_DATE_RE, 4), _part(t, _US_DATE_RE, 5), F.lit(0),
    )
    iso = F.try_make_timestamp_ntz(
        _part(t, _ISO_DATE_RE, 1), _part(t, _ISO_DATE_RE, 2), _part(t, _ISO_DATE_RE, 3),
        _part(t, _ISO_DATE_RE, 4), _part(t, _ISO_DATE_RE, 5), _part(t, _ISO_DATE_RE, 6),
    )
    return F.when(t.rlike(_US_DATE_RE), us).when(t.rlike(_ISO_DATE_RE), iso)


def parse_price(raw: Column) -> Column:
    t = _trim(raw)
    return F.when(t.rlike(_PRICE_RE), t.try_cast("double"))


def parse_customer_id(raw: Column) -> Column:
    t = _trim(raw)
    return F.when(t.rlike(_CUSTOMER_RE), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("long"))


def _fails(field: str, raw: Column) -> Column:
    """True when the field's text fails its rule."""
    t = _trim(raw)
    if field == "quantity":
        return parse_quantity(raw).isNull()
    if field == "invoice_date":
        return parse_invoice_ts(raw).isNull()
    if field == "unit_price":
        missing = raw.isNull() | t.isin(_PRICE_MISSING)
        return ~missing & parse_price(raw).isNull()
    if field == "customer_id":
        missing = raw.isNull() | t.isin(_CUSTOMER_MISSING)
        return ~missing & parse_customer_id(raw).isNull()
    raise ValueError(field)


def with_parse_result(text: DataFrame) -> DataFrame:
    """Typed columns plus ``failed_field`` (null when every field parses) and ``raw_value``."""
    failed = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for field in reversed(FIELD_ORDER):
        cond = _fails(field, F.col(field))
        failed = F.when(cond, F.lit(field)).otherwise(failed)
        raw_value = F.when(cond, F.col(field)).otherwise(raw_value)
    return text.select(
        *[F.col(c) for c in PASSTHROUGH],
        parse_quantity(F.col("quantity")).alias("_quantity"),
        parse_invoice_ts(F.col("invoice_date")).alias("_invoice_ts"),
        parse_price(F.col("unit_price")).alias("_unit_price"),
        parse_customer_id(F.col("customer_id")).alias("_customer_id"),
        failed.alias("failed_field"),
        raw_value.alias("raw_value"),
    )


def typed_from_parsed(parsed: DataFrame) -> DataFrame:
    """The typed rows of a ``with_parse_result`` output."""
    return parsed.where(F.col("failed_field").isNull()).select(
        "source_file", "line_no", "invoice_no", "stock_code", "description",
        F.col("_quantity").alias("quantity"), F.col("_invoice_ts").alias("invoice_ts"),
        F.col("_unit_price").alias("unit_price"), F.col("_customer_id").alias("customer_id"), "country",
    )


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """The quarantined rows of a ``with_parse_result`` output."""
    return parsed.where(F.col("failed_field").isNotNull()).select("source_file", "line_no", "failed_field", "raw_value")


def typed_lines(text: DataFrame) -> DataFrame:
    """Rows whose fields all parse, typed like the direct line feed (no received_at)."""
    return typed_from_parsed(with_parse_result(text))


def quarantine(text: DataFrame) -> DataFrame:
    """Rows with a failing field: source_file, line_no, the first failing field and its raw text."""
    return quarantine_from_parsed(with_parse_result(text))


@dataclass
class IngestReport:
    read: int
    kept: int
    quarantined: int


def ingest(text: DataFrame, typed_path: str, quarantine_path: str, mode: str = "errorifexists") -> IngestReport:
    """Write typed rows and quarantined rows to two Parquet tables and count them.

    Rows read are counted from the input, so a lost row shows in the report.
    """
    spark = text.sparkSession
    typed_lines(text).write.mode(mode).parquet(typed_path)
    quarantine(text).write.mode(mode).parquet(quarantine_path)
    kept = spark.read.parquet(typed_path).count()
    bad = spark.read.parquet(quarantine_path).count()
    return IngestReport(read=text.count(), kept=kept, quarantined=bad)


# DuckDB SQL of the parsing rules over a view named invoice_feed_text.
PARTNER_FEED_PARSED_SQL = r"""
WITH t AS (
  SELECT *, trim(quantity, ' ') AS q, trim(invoice_date, ' ') AS d,
         trim(unit_price, ' ') AS p, trim(customer_id, ' ') AS c
  FROM invoice_feed_text
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS q_v,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           THEN try_strptime(d, '%m/%d/%Y %H:%M')
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS d_v,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p AS DOUBLE) END AS p_v,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.0*)?')
           THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS c_v
  FROM t
), checked AS (
  SELECT *,
    CASE WHEN q_v IS NULL THEN 'quantity'
         WHEN d_v IS NULL THEN 'invoice_date'
         WHEN NOT (unit_price IS NULL OR p IN ('', 'NaN')) AND p_v IS NULL THEN 'unit_price'
         WHEN NOT (customer_id IS NULL OR c IN ('', 'NA')) AND c_v IS NULL THEN 'customer_id' END AS failed_field
  FROM parsed
)
"""

PARTNER_FEED_INGEST_SQL = PARTNER_FEED_PARSED_SQL + """
SELECT source_file, line_no, invoice_no, stock_code, description, q_v AS quantity,
       CAST(d_v AS TIMESTAMP) AS invoice_ts, p_v AS unit_price, c_v AS customer_id, country
FROM checked WHERE failed_field IS NULL
"""

PARTNER_FEED_QUARANTINE_SQL = PARTNER_FEED_PARSED_SQL + """
SELECT source_file, line_no, failed_field,
       CASE failed_field WHEN 'quantity' THEN quantity WHEN 'invoice_date' THEN invoice_date
                         WHEN 'unit_price' THEN unit_price ELSE customer_id END AS raw_value
FROM checked WHERE failed_field IS NOT NULL
"""
