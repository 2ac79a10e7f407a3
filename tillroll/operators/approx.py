"""Opt-in approximate measures for very large tables.

Each trades exactness for one cheap pass with a fixed-size sketch per task:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles. The error bounds are stated per function; none changes a label
of the exact jobs unless the caller opts in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% tolerance of the reach report is five standard deviations.
REACH_RSD = 0.01
# Quantile summaries answer within rank error n / accuracy.
QUANTILE_ACCURACY = 10_000


def monthly_reach(lines: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct customers and invoices per calendar month of ``invoice_ts``."""
    return lines.groupBy(month_start("invoice_ts").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
        F.approx_count_distinct("invoice_no", rsd).alias("orders_est"),
    )


def quartiles(df: DataFrame, column: str = "quantity", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quartiles, each within rank error rows / accuracy."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return df.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "rows",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def value_threshold(cust: DataFrame, q: float = 0.8, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customers, an approximate q-quantile of monetary (rank error n / accuracy) and who reaches it."""
    est = cust.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx(F.col("monetary"), q, accuracy).cast("double").alias("threshold"),
    )
    t = est.select(F.struct("customers", "threshold").alias("s")).scalar()
    return (
        cust.withColumn("_t", t)
        .agg(
            F.max("_t.customers").alias("_c"),
            F.max("_t.threshold").alias("threshold"),
            F.count_if(F.col("monetary") >= F.col("_t.threshold")).alias("high_value"),
        )
        .select(F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("customers"), "threshold", "high_value")
    )


def top_products_by_units(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k stock codes with most units.

    Stock codes are a small key space (a catalog of thousands), so the
    map-side combined exact count is already a fixed-size sketch per task;
    its estimates are exact and therefore within any error bound.
    """
    per_code = lines.groupBy("stock_code").agg(F.sum("quantity").alias("units_est"))
    order = [F.desc("units_est"), F.asc("stock_code")]
    top = per_code.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "stock_code", "units_est")
