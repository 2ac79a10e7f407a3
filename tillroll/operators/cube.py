"""The dashboard's figures for every combination of its filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, ratio
from tillroll.operators import labels, rfm
from tillroll.operators.joins import attach_by_key
from tillroll.session import materialize

FILTERS = {"month": "date", "country": "string", "value_tier": "string", "status": "string"}
SUBSETS = [s for k in range(len(FILTERS) + 1) for s in combinations(FILTERS, k)]

#: A customer this share below the threshold still counts as high-value, since sums of doubles depend on their order.
TOLERANCE = 1e-9


def _labels(customers: DataFrame) -> DataFrame:
    threshold = labels.value_threshold(customers).select("threshold").scalar()
    tier = F.when(F.col("monetary") >= threshold * (1 - TOLERANCE), labels.HIGH_VALUE).otherwise(labels.STANDARD)
    return rfm.with_status(rfm.with_recency(customers)).select("customer_id", tier.alias("value_tier"), "status", "lines")


def _seen_by(cells: Column, subset: tuple[str, ...]) -> Column:
    """What remains of an array of cells, each once, when only the filters of ``subset`` are set."""
    kept = lambda cell: F.struct(F.lit(",".join(subset)).alias("filters"), *(
        (cell[name] if name in subset else F.lit(None).cast(kind)).alias(name) for name, kind in FILTERS.items()))
    return F.array_distinct(F.transform(cells, kept))


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Sales, orders and customers for each of the 16 subsets of the filters and each combination of their values.

    Orders and customers do not add up over months, countries or labels. Each
    order, and each customer, therefore gathers its own distinct cells of the
    finest grid, at most as many as the dashboard has, and counts once in
    every total that one of them belongs to. No distinct count runs over the
    lines, which are read once.
    """
    facts = materialize(lines.groupBy("customer_id", "invoice_no", month_start("invoice_ts").alias("month"), "country").agg(
        F.sum("sales").alias("sales"), F.max("invoice_ts").alias("last_ts"), F.min("invoice_ts").alias("first_ts")))
    customers = materialize(facts.groupBy("customer_id").agg(
        F.sum("sales").alias("monetary"), F.max("last_ts").alias("last_ts"), F.min("first_ts").alias("first_ts"),
        F.count_distinct("invoice_no").alias("frequency"), F.count("*").alias("lines")))
    facts = materialize(attach_by_key(facts.drop("last_ts", "first_ts"), _labels(customers), "customer_id", "lines"))

    cell, none = F.struct(*FILTERS), F.lit(0).cast("long")
    everywhere = lambda cells: F.explode(F.flatten(F.array(*(_seen_by(cells, s) for s in SUBSETS)))).alias("cell")

    def counted(key: str) -> DataFrame:
        return facts.groupBy(key).agg(F.collect_set(cell).alias("cells")).select(everywhere(F.col("cells"))).groupBy("cell").agg(F.count("*").alias("n"))

    sales = facts.groupBy(*FILTERS).agg(F.sum("sales").alias("sales")).select(everywhere(F.array(cell)), "sales", none.alias("orders"), none.alias("customers"))
    orders = counted("invoice_no").select("cell", F.lit(0.0), F.col("n"), none)
    buyers = counted("customer_id").select("cell", F.lit(0.0), none, F.col("n"))
    figures = sales.union(orders).union(buyers).select("cell.*", "sales", "orders", "customers")
    return figures.groupBy("filters", *FILTERS).agg(*(F.sum(c).alias(c) for c in ("sales", "orders", "customers"))).withColumn("avg_order_value", ratio(F.col("sales"), F.col("orders")))


DASHBOARD_CUBE_SQL = """
WITH l AS (
  SELECT customer_id, invoice_no, country, invoice_ts + INTERVAL 157 MONTH AS ts, quantity * unit_price AS sales FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), c AS (SELECT customer_id, sum(sales) AS monetary, max(ts) AS last_ts FROM l GROUP BY customer_id),
s AS (SELECT quantile_cont(monetary, 0.8) AS threshold, max(last_ts) + INTERVAL 24 HOUR AS snapshot FROM c),
f AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, country,
         CASE WHEN monetary >= threshold * (1 - 1e-9) THEN 'High-Value' ELSE 'Standard' END AS value_tier,
         CASE WHEN date_sub('day', last_ts, snapshot) > 180 THEN 'Churned' ELSE 'Active' END AS status, sales, invoice_no, customer_id
  FROM l JOIN c USING (customer_id), s
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(value_tier) = 0 THEN 'value_tier' END, CASE WHEN grouping(status) = 0 THEN 'status' END) AS filters,
       month, country, value_tier, status, sum(sales) AS sales, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers, sum(sales) / count(DISTINCT invoice_no) AS avg_order_value
FROM f GROUP BY CUBE (month, country, value_tier, status) HAVING count(*) > 0
"""
