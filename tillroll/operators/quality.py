"""Data-quality reports over raw lines: repeats, shared invoices, unknown
codes, description variants, arrival delays, returns, invoices and
cancellations.

Each report is a grouped aggregation that Spark combines map-side before the
shuffle, so a hot key (the wholesaler's account, a popular product) reaches
the reducer as one partial row per task. Joins to the catalog run after the
lines are reduced to one row per stock code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import fold_text, month_start, nan_to_null, ntz_epoch_micros, pct, ratio

LINE_KEY = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"]


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Groups of lines equal in everything but arrival time, with more than one row.

    Grouping treats nulls as equal and NaN as equal to NaN. copies counts the
    group; exact_copies is the largest number sharing one received_at.
    """
    per_arrival = df.groupBy(*LINE_KEY, "received_at").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_arrival.groupBy(*LINE_KEY)
        .agg(
            F.sum("_c").alias("copies"),
            F.max("_c").alias("exact_copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def multi_customer_invoices(df: DataFrame) -> DataFrame:
    """Invoices naming at least two distinct customers, with their ids in ascending order."""
    per_pair = df.groupBy("invoice_no", "customer_id").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_pair.groupBy("invoice_no")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("_c").alias("lines"),
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("anonymous_lines"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customers") >= 2)
    )


def unknown_stock_codes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes absent from the catalog as exact text, with lines, sales and a case-insensitive match flag."""
    per_code = df.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity") * nan_to_null("unit_price")), F.lit(0.0)).alias("sales"),
    )
    codes = catalog.select("stock_code")
    unknown = per_code.join(codes, "stock_code", "left_anti")
    folded = codes.select(F.col("stock_code").alias("_match")).distinct()
    return unknown.join(folded, F.upper(F.trim(unknown["stock_code"])) == folded["_match"], "left").select(
        "stock_code", "lines", "sales", F.col("_match").isNotNull().alias("case_match")
    )


def description_variants(df: DataFrame) -> DataFrame:
    """Stock codes with several description texts; variants left after folding; the most used folded text."""
    per_text = df.where(F.col("description").isNotNull()).groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_folded = per_text.withColumn("_f", fold_text("description")).groupBy("stock_code", "_f").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_raw")
    )
    return (
        per_folded.groupBy("stock_code")
        .agg(
            F.sum("_raw").alias("raw_variants"),
            F.count(F.lit(1)).alias("folded_variants"),
            F.min_by("_f", F.struct(-F.col("_rows"), F.col("_f"))).alias("top_description"),
        )
        .where(F.col("raw_variants") >= 2)
    )


def late_arrivals(df: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per sale month: lines, lines arriving over ``late_hours`` late, the largest delay and the late share."""
    delay_us = F.unix_micros("received_at") - ntz_epoch_micros("invoice_ts")
    return (
        df.select(month_start("invoice_ts").alias("month"), delay_us.alias("_d"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_d") > F.lit(late_hours * 3_600_000_000)).alias("late_lines"),
            (F.max("_d") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
        .withColumn("late_share", ratio(F.col("late_lines"), F.col("lines")))
    )


def returns_by_product(df: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned, return lines and the return rate."""
    q = F.col("quantity")
    return (
        df.groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_units"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("returned_units"),
            F.count_if(q <= 0).alias("return_lines"),
        )
        .withColumn("return_rate", ratio(F.col("returned_units"), F.col("sold_units")))
    )


def invoice_summary(df: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, value, first and last time, customers, lowest id, cancellation flag."""
    return df.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * nan_to_null("unit_price")), F.lit(0.0)).alias("value"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("customer_id").alias("customer_id"),
    ).withColumn("is_cancellation", F.col("invoice_no").startswith("C"))


def cancellation_summary(df: DataFrame) -> DataFrame:
    """Per sale month: cancelled invoices, their lines, customers and value (positive)."""
    c = df.where(F.col("invoice_no").startswith("C"))
    return c.groupBy(month_start("invoice_ts").alias("month")).agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        (F.lit(0.0) - F.coalesce(F.sum(F.col("quantity") * nan_to_null("unit_price")), F.lit(0.0))).alias("value"),
    )


def category_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and units per catalog category (null for codes the catalog lacks)."""
    per_code = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("sales").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy())  # over a row for each category
    joined = per_code.join(catalog.select("stock_code", "category"), "stock_code", "left")
    return joined.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("products"),
    ).withColumn("revenue_share_pct", pct(F.col("revenue"), total))


DUPLICATE_LINES_SQL = """
WITH a AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
         received_at, count(*) AS c
  FROM invoice_lines GROUP BY ALL
)
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       sum(c)::BIGINT AS copies, max(c) AS exact_copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM a GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
HAVING sum(c) > 1
"""

MULTI_CUSTOMER_INVOICES_SQL = """
SELECT invoice_no, count(DISTINCT customer_id) AS customers, count(*) AS lines,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines,
       list_sort(list(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)) AS customer_ids
FROM invoice_lines GROUP BY invoice_no HAVING count(DISTINCT customer_id) >= 2
"""

UNKNOWN_STOCK_CODES_SQL = """
SELECT l.stock_code, count(*) AS lines,
       coalesce(sum(l.quantity * CASE WHEN isnan(l.unit_price) THEN NULL ELSE l.unit_price END), 0.0) AS sales,
       bool_or(c2.stock_code IS NOT NULL) AS case_match
FROM invoice_lines l
LEFT JOIN stock_catalog c ON l.stock_code = c.stock_code
LEFT JOIN stock_catalog c2 ON upper(trim(l.stock_code)) = c2.stock_code
WHERE c.stock_code IS NULL
GROUP BY l.stock_code
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
         epoch_us(received_at) - epoch_us(invoice_ts) AS delay FROM invoice_lines
)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE delay > 86400000000) AS late_lines,
       max(delay) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE delay > 86400000000) / count(*)::DOUBLE AS late_share
FROM d GROUP BY month
"""

RETURNS_BY_PRODUCT_SQL = """
SELECT stock_code,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold_units,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS returned_units,
       count(*) FILTER (WHERE quantity <= 0) AS return_lines,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::DOUBLE
         / nullif(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0), 0) AS return_rate
FROM invoice_lines GROUP BY stock_code
"""

INVOICE_SUMMARY_SQL = """
SELECT invoice_no, count(*) AS lines, sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END), 0.0) AS value,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT customer_id) AS customers, min(customer_id) AS customer_id,
       invoice_no LIKE 'C%' AS is_cancellation
FROM invoice_lines GROUP BY invoice_no
"""

CANCELLATION_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, count(DISTINCT invoice_no) AS invoices,
       count(*) AS lines, count(DISTINCT customer_id) AS customers,
       0.0 - coalesce(sum(quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END), 0.0) AS value
FROM invoice_lines WHERE invoice_no LIKE 'C%' GROUP BY 1
"""

CATEGORY_SALES_SQL = """
WITH l AS (
  SELECT stock_code, quantity, quantity * unit_price AS sales FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
)
SELECT c.category, count(*) AS lines, sum(l.quantity)::BIGINT AS units, sum(l.sales) AS revenue,
       count(DISTINCT l.stock_code) AS products,
       100.0 * sum(l.sales) / (SELECT sum(sales) FROM l) AS revenue_share_pct
FROM l LEFT JOIN stock_catalog c ON l.stock_code = c.stock_code
GROUP BY c.category
"""

DESCRIPTION_VARIANTS_SQL = r"""
WITH t AS (
  SELECT stock_code, description, upper(trim(regexp_replace(description, '\s+', ' ', 'g'))) AS f, count(*) AS c
  FROM invoice_lines WHERE description IS NOT NULL GROUP BY stock_code, description
), f AS (
  SELECT stock_code, f, sum(c) AS rows, count(*) AS raw FROM t GROUP BY stock_code, f
)
SELECT stock_code, sum(raw)::BIGINT AS raw_variants, count(*) AS folded_variants,
       arg_min(f, (-rows, f)) AS top_description
FROM f GROUP BY stock_code HAVING sum(raw) >= 2
"""
