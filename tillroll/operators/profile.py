"""Exploratory profile of raw lines: shape, preview, missing values, summary
statistics, box plot numbers, return counts and the biggest spenders.

Every section reads the raw table once; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import is_missing, pct
from tillroll.operators.quantiles import exact_quantiles
from tillroll.session import materialize

_FLOATING = (T.DoubleType, T.FloatType)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count and the column names in table order."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


PREVIEW_ORDER = ["received_at", "invoice_ts", "invoice_no", "stock_code", "quantity", "customer_id", "unit_price"]


def preview(df: DataFrame, order_by: list[str] = PREVIEW_ORDER, n: int = 5) -> DataFrame:
    """The first n rows by ``order_by`` (nulls first), numbered 1..n; a top-n, not a full sort."""
    order = [F.asc_nulls_first(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: missing (null, or NaN for floats) and rows."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(f.name), isinstance(f.dataType, _FLOATING))).alias(f"_m{i}")
          for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(rows).alias("r"), "_rows").select(
        "r.column_name", F.col("r.position").cast("int").alias("position"), "r.missing", F.col("_rows").alias("rows")
    )


def missing_share(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """One row: missing rows, all rows and the percentage missing."""
    return df.agg(
        F.count_if(F.col(column).isNull()).alias("missing"), F.count(F.lit(1)).alias("rows")
    ).withColumn("missing_pct", pct(F.col("missing"), F.col("rows")))


DESCRIBE_COLUMNS = ["quantity", "unit_price", "customer_id", "invoice_ts"]


def _value_sql(name: str, dtype: T.DataType) -> str:
    """SQL for a column as a double: NaN as null, times as epoch seconds of the same wall clock."""
    c = f"`{name}`"
    if isinstance(dtype, T.TimestampNTZType):
        return (f"CAST(unix_date(to_date({c})) * 86400L + hour({c}) * 3600 + minute({c}) * 60 AS DOUBLE)"
                f" + CAST(date_part('SECOND', {c}) AS DOUBLE)")
    if isinstance(dtype, T.TimestampType):
        return f"unix_micros({c}) / 1000000D"
    return f"nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE))"


def describe(df: DataFrame, columns: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per numeric or time column.

    Null and NaN are skipped. Timestamps are measured in seconds since
    1970-01-01 00:00 of the same wall clock and get no deviation. The table is
    read once, to count how often each value occurs in each column; every
    statistic comes from those counts.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    times = [c for c in columns if isinstance(types[c], (T.TimestampNTZType, T.TimestampType))]
    stack = ", ".join(f"'{c}', {_value_sql(c, types[c])}" for c in columns)
    values = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)")
    counted = materialize(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    known, value = F.when(F.col("value").isNotNull(), F.col("n")), F.col("value")
    stats = counted.groupBy("column_name").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("count"), (F.sum(value * F.col("n")) / F.sum(known)).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    # distances from the mean keep their digits; a difference of two sums of squares would not
    spread = counted.join(F.broadcast(stats), "column_name").groupBy("column_name").agg(
        F.sum(F.col("n") * (value - F.col("mean")) * (value - F.col("mean"))).alias("_squares"))
    deviation = F.when(~F.col("column_name").isin(times), F.sqrt(F.try_divide(F.col("_squares"), F.col("count") - 1)))
    qs = exact_quantiles(counted, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], by=["column_name"], weight="n").drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")  # also of columns without rows
    return names.join(stats, "column_name", "left").join(spread, "column_name", "left").join(qs, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", deviation.alias("stddev"), "min", "p25", "p50", "p75", "max"
    )


def box_stats(df: DataFrame, column: str = "quantity", whis: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within whis * IQR of the box) and outlier counts."""
    counted = materialize(df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")))
    q = exact_quantiles(counted, column, [0.25, 0.5, 0.75], ["q1", "median", "q3"], weight="_n")
    s = q.select(F.struct("q1", "median", "q3").alias("s")).scalar()
    q1, q3 = F.col("_q.q1"), F.col("_q.q3")
    iqr = q3 - q1
    lo = q1 - F.lit(whis) * iqr
    hi = q3 + F.lit(whis) * iqr
    v = F.col(column)
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0))
    return counted.withColumn("_q", s).agg(
        F.max("_q").alias("_q"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        rows((v < lo) | (v > hi)).alias("outliers"),
        rows(v < lo).alias("low_outliers"),
    ).select(
        F.col("_q.q1").alias("q1"), F.col("_q.median").alias("median"), F.col("_q.q3").alias("q3"),
        (F.col("_q.q3") - F.col("_q.q1")).alias("iqr"),
        "lower_whisker", "upper_whisker", "outliers", "low_outliers",
    )


def returned_line_count(df: DataFrame) -> DataFrame:
    """One row: lines with quantity <= 0, how many are on 'C' invoices, and all rows."""
    ret = F.col("quantity") <= 0
    return df.agg(
        F.count_if(ret).alias("returned_lines"),
        F.count_if(ret & F.col("invoice_no").startswith("C")).alias("cancel_invoice_lines"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_customers(cust: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the largest monetary, ties by smaller id; a top-k, not a full sort."""
    order = [F.desc("monetary"), F.asc("customer_id")]
    top = cust.select("customer_id", "monetary").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "customer_id", "monetary")


TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, 9 AS column_count,
       ['invoice_no','stock_code','description','quantity','invoice_ts','unit_price','customer_id','country','received_at'] AS column_names
FROM invoice_lines
"""

MISSING_CUSTOMER_SHARE_SQL = """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS missing, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0) AS missing_pct
FROM invoice_lines
"""

RETURNED_LINE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE quantity <= 0) AS returned_lines,
       count(*) FILTER (WHERE quantity <= 0 AND invoice_no LIKE 'C%') AS cancel_invoice_lines,
       count(*) AS rows
FROM invoice_lines
"""

QUANTITY_BOX_STATS_SQL = """
WITH q AS (
  SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3 FROM invoice_lines
)
SELECT q1, median, q3, q3 - q1 AS iqr,
       min(quantity) FILTER (WHERE quantity >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(quantity) FILTER (WHERE quantity <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE quantity < q1 - 1.5 * (q3 - q1) OR quantity > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) FILTER (WHERE quantity < q1 - 1.5 * (q3 - q1)) AS low_outliers
FROM invoice_lines, q GROUP BY q1, median, q3
"""

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM invoice_lines
  UNION ALL SELECT 'unit_price', CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END FROM invoice_lines
  UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines
  UNION ALL SELECT 'invoice_ts', epoch_us(invoice_ts) / 1e6 FROM invoice_lines
)
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN column_name = 'invoice_ts' THEN NULL ELSE stddev_samp(v) END AS stddev,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

NULL_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE invoice_no IS NULL) AS m1, count(*) FILTER (WHERE stock_code IS NULL) AS m2,
    count(*) FILTER (WHERE description IS NULL) AS m3, count(*) FILTER (WHERE quantity IS NULL) AS m4,
    count(*) FILTER (WHERE invoice_ts IS NULL) AS m5,
    count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS m6,
    count(*) FILTER (WHERE customer_id IS NULL) AS m7, count(*) FILTER (WHERE country IS NULL) AS m8,
    count(*) FILTER (WHERE received_at IS NULL) AS m9
  FROM invoice_lines
)
SELECT 'invoice_no' AS column_name, 1 AS position, m1 AS missing, rows FROM c
UNION ALL SELECT 'stock_code', 2, m2, rows FROM c UNION ALL SELECT 'description', 3, m3, rows FROM c
UNION ALL SELECT 'quantity', 4, m4, rows FROM c UNION ALL SELECT 'invoice_ts', 5, m5, rows FROM c
UNION ALL SELECT 'unit_price', 6, m6, rows FROM c UNION ALL SELECT 'customer_id', 7, m7, rows FROM c
UNION ALL SELECT 'country', 8, m8, rows FROM c UNION ALL SELECT 'received_at', 9, m9, rows FROM c
"""
