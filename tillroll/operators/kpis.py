"""Dashboard measures over cleaned lines and labelled customers.

Totals are global aggregates with map-side partial aggregation; shares divide
by a total computed once as a scalar subquery, never by a window over the
whole table. Top-k reports sort with ``orderBy(...).limit(k)``, which Spark
runs as a per-partition top-k and a merge of k rows per partition. Distinct
invoice counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, pct, quarter_start, ratio
from tillroll.operators.labels import HIGH_VALUE


def total_sales(lines: DataFrame) -> DataFrame:
    """One row: total_sales (null when there are no lines) and lines."""
    return lines.agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("lines"))


def total_orders(lines: DataFrame) -> DataFrame:
    """One row: distinct invoice numbers, compared as exact text."""
    return lines.agg(F.count_distinct("invoice_no").alias("total_orders"))


def overall_avg_order_value(lines: DataFrame) -> DataFrame:
    """Total sales over distinct invoices, not the mean of customers' averages."""
    return lines.agg(
        F.sum("sales").alias("total_sales"), F.count_distinct("invoice_no").alias("total_orders")
    ).withColumn("avg_order_value", ratio(F.col("total_sales"), F.col("total_orders")))


def orders_by_month(lines: DataFrame) -> DataFrame:
    """One row for each order, customer and month, with its latest time, units and sales.

    Sales, distinct orders and customers, and latest purchases come out the
    same as from the lines, so one stored copy serves several measures.
    """
    return lines.groupBy("customer_id", "invoice_no", month_start("invoice_ts").alias("_month")).agg(
        F.max("invoice_ts").alias("invoice_ts"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales")).drop("_month")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines per calendar month of ``invoice_ts``."""
    return (
        lines.groupBy(month_start("invoice_ts").alias("month"))
        .agg(F.sum("sales").alias("sales"), F.count_distinct("invoice_no").alias("orders"), F.count(F.lit(1)).alias("lines"))
    )


def sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth in percent with an up / down / flat direction.

    The previous month is the calendar month just before, found by an
    equi-join on the month key, so a gap month is not bridged and no window
    funnels all months into one task.
    """
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("sales").alias("prev_sales"))
    growth = F.when(
        F.col("prev_sales").isNotNull() & (F.col("prev_sales") != 0),
        F.lit(100.0) * (F.col("sales") / F.col("prev_sales") - F.lit(1.0)),
    )
    return (
        monthly.select("month", "sales")
        .join(prev, "month", "left")
        .withColumn("growth_pct", growth)
        .withColumn("direction", direction(F.col("growth_pct")))
    )


def direction(growth):
    return F.when(growth > 0, "up").when(growth < 0, "down").when(growth == 0, "flat")


def weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines per (ISO weekday 1 = Monday, hour of sale), the seasonality grid."""
    return lines.groupBy(
        (F.weekday("invoice_ts") + 1).alias("weekday"), F.hour("invoice_ts").alias("hour")
    ).agg(F.sum("sales").alias("sales"), F.count_distinct("invoice_no").alias("orders"), F.count(F.lit(1)).alias("lines"))


def quarterly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and revenue share per calendar quarter."""
    total = F.sum("sales").over(Window.partitionBy())  # over a row for each quarter
    return (
        lines.groupBy(quarter_start("invoice_ts").alias("quarter"))
        .agg(F.sum("sales").alias("sales"), F.count_distinct("invoice_no").alias("orders"))
        .withColumn("share_pct", pct(F.col("sales"), total))
    )


def churn_rate(cust: DataFrame) -> DataFrame:
    """One row: customers, churned customers and the churn percentage over customers."""
    return cust.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("recency") > 180).alias("churned")
    ).withColumn("churn_rate_pct", pct(F.col("churned"), F.col("customers")))


def status_mix(cust: DataFrame) -> DataFrame:
    """Customers and share per status."""
    total = F.sum("customers").over(Window.partitionBy())  # over a row for each status
    return cust.groupBy("status").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "share_pct", pct(F.col("customers"), total)
    )


def _positions(top: DataFrame, *order) -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k; the window sees k rows only."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k stock codes with most units and the k with most revenue; ties by code."""
    per_code = lines.groupBy("stock_code").agg(F.sum("quantity").alias("units"), F.sum("sales").alias("revenue"))
    by_units = _positions(
        per_code.orderBy(F.desc("units"), F.asc("stock_code")).limit(k), F.desc("units"), F.asc("stock_code")
    ).withColumn("ranking", F.lit("units"))
    by_revenue = _positions(
        per_code.orderBy(F.desc("revenue"), F.asc("stock_code")).limit(k), F.desc("revenue"), F.asc("stock_code")
    ).withColumn("ranking", F.lit("revenue"))
    cols = ["ranking", "position", "stock_code", "units", "revenue"]
    return by_units.select(*cols).unionByName(by_revenue.select(*cols))


def top_markets(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most revenue; ties by name, null last."""
    per_country = lines.groupBy("country").agg(
        F.sum("sales").alias("revenue"), F.count_distinct("customer_id").alias("customers")
    ).withColumn("_total", F.sum("revenue").over(Window.partitionBy()))  # over a row for each country
    order = [F.desc("revenue"), F.asc_nulls_last("country")]
    top = _positions(per_country.orderBy(*order).limit(k), *order)
    return top.select("position", "country", "revenue", "customers", pct(F.col("revenue"), F.col("_total")).alias("share_pct"))


def tier_revenue_share(cust: DataFrame) -> DataFrame:
    """Customers and revenue per value tier, with revenue and customer shares."""
    totals = cust.agg(F.struct(F.sum("monetary").alias("rev"), F.count(F.lit(1)).alias("n")).alias("t")).scalar()
    return cust.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue")
    ).withColumn("_t", totals).select(
        "value_tier", "customers", "revenue",
        pct(F.col("revenue"), F.col("_t.rev")).alias("revenue_share_pct"),
        pct(F.col("customers"), F.col("_t.n")).alias("customer_share_pct"),
    )


def tier_status_matrix(cust: DataFrame) -> DataFrame:
    """Customers, revenue and mean recency per (value tier, status)."""
    return cust.groupBy("value_tier", "status").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"), F.avg("recency").alias("avg_recency")
    )


def rfm_score_grid(cust: DataFrame) -> DataFrame:
    """Customers, monetary and churned customers per (r, f, m) score cell."""
    return cust.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("monetary"),
        F.count_if(F.col("status") == "Churned").alias("churned"),
    )


def monthly_sales_by_label(labelled_lines: DataFrame) -> DataFrame:
    """Sales, distinct invoices and customers per (month, value tier, status)."""
    return labelled_lines.groupBy(month_start("invoice_ts").alias("month"), "value_tier", "status").agg(
        F.sum("sales").alias("sales"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_for_segment(labelled_lines: DataFrame, column: str, label: str) -> DataFrame:
    """The monthly sales trend of the lines whose customer carries ``label`` in ``column``.

    ``labelled_lines`` come from the value job (segment, is_churned) or the
    scoring job (value_tier, status).
    """
    return monthly_sales(labelled_lines.where(F.col(column) == F.lit(label)))


def high_value_top_products(lines: DataFrame, tiers: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most revenue among high-value customers' lines.

    Lines are first reduced to one row per (stock_code, customer), so the join
    with the tier table carries at most one row per product and customer.
    """
    per_pair = lines.groupBy("stock_code", "customer_id").agg(
        F.sum("sales").alias("revenue"), F.sum("quantity").alias("units")
    )
    high = tiers.where(F.col("value_tier") == HIGH_VALUE).select("customer_id")
    per_code = per_pair.join(high, "customer_id", "left_semi").groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("customers")
    )
    order = [F.desc("revenue"), F.asc("stock_code")]
    return _positions(per_code.orderBy(*order).limit(k), *order).select(
        "position", "stock_code", "revenue", "units", "customers"
    )


def market_customer_health(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per country: customers, churned and high-value customers, revenue, churn rate.

    A customer counts in every country they bought in. Lines are reduced to
    one row per (country, customer) before joining the labels.
    """
    per_pair = lines.groupBy("country", "customer_id").agg(F.sum("sales").alias("revenue"))
    joined = per_pair.join(labels.select("customer_id", "status", "value_tier"), "customer_id")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "Churned").alias("churned"),
        F.count_if(F.col("value_tier") == HIGH_VALUE).alias("high_value"),
        F.sum("revenue").alias("revenue"),
    ).withColumn("churn_rate_pct", pct(F.col("churned"), F.col("customers")))


def kpi_card(lines: DataFrame, cust: DataFrame) -> DataFrame:
    """One-row KPI card from clean lines and the labelled customers; fails when there are no lines.

    The high-value share is the high-value customers' monetary over total
    sales: a customer's monetary is the sum of their line sales, so this equals
    summing the sales of lines labelled high-value, without joining labels
    back to every line. The card joins one row of totals with at most two rows
    of the monthly table (the last month and the one before).
    """
    totals = lines.agg(
        F.sum("sales").alias("total_sales"),
        F.count_distinct("invoice_no").alias("total_orders"),
        month_start(F.max("invoice_ts")).alias("last_month"),
        F.count(F.lit(1)).alias("_lines"),
    )
    by_customer = cust.agg(
        F.struct(
            pct(F.count_if(F.col("status") == "Churned"), F.count(F.lit(1))).alias("churn"),
            F.coalesce(F.sum(F.when(F.col("value_tier") == HIGH_VALUE, F.col("monetary"))), F.lit(0.0)).alias("hv"),
        ).alias("c")
    ).scalar()
    monthly = lines.groupBy(month_start("invoice_ts").alias("month")).agg(F.sum("sales").alias("sales"))
    last = monthly.select(F.col("month").alias("last_month"), F.col("sales").alias("last_month_sales"))
    prev = monthly.select(F.add_months("month", 1).alias("last_month"), F.col("sales").alias("_prev"))
    card = totals.join(last, "last_month", "left").join(prev, "last_month", "left").withColumn("_c", by_customer)
    growth = F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0),
        F.lit(100.0) * (F.col("last_month_sales") / F.col("_prev") - F.lit(1.0)),
    )
    return card.select(
        F.when(F.col("_lines") == 0, F.raise_error(F.lit("no clean lines: the KPI card is undefined")))
        .otherwise(F.col("total_sales")).alias("total_sales"),
        "total_orders",
        ratio(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        F.col("_c.churn").alias("churn_rate_pct"),
        pct(F.col("_c.hv"), F.col("total_sales")).alias("high_value_share_pct"),
        "last_month",
        "last_month_sales",
        growth.alias("mom_growth_pct"),
    ).withColumn("direction", direction(F.col("mom_growth_pct")))
