"""Customer history per calendar month: first-time and returning buyers, and
the churn rate as it would have been reported at each month end.

The month-end churn series reruns the 180-day rule on the history up to each
month without copying customers into every month. For each stretch between
two of a customer's active months, the month in which they cross the churn
line is found by binary search over the (small, sorted) array of month-end
snapshots. Churn then becomes +1/-1 events per month, and running sums over
months give the series. Work grows with customer-months, not customers x
months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import CHURN_DAYS, month_start, pct
from tillroll.functions.search import with_count_below
from tillroll.session import materialize


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Per month: active customers, first-time buyers (first clean line that month) and returning ones."""
    cm = materialize(lines.select("customer_id", month_start("invoice_ts").alias("month")).distinct())
    first = cm.groupBy("customer_id").agg(F.min("month").alias("month"))
    active = cm.groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    return (
        active.join(new, "month", "left")
        .withColumn("new_customers", F.coalesce("new_customers", F.lit(0)).cast("long"))
        .withColumn("returning", F.col("active") - F.col("new_customers"))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and months since: customers still buying and their share.

    Each customer contributes one row per active month, joined to their own
    first month, so the work grows with customer-months; the cohort sizes are
    the month-0 rows.
    """
    cm = materialize(lines.select("customer_id", month_start("invoice_ts").alias("month")).distinct())
    first = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = cm.join(first, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    cells = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = cells.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", pct(F.col("customers"), F.col("_size")).alias("retention_pct")
    )


#: Months from year 1 to 9999.
CALENDAR_MONTHS = 12 * 9999


def monthly_churn_series(lines: DataFrame, days: int = CHURN_DAYS, max_months: int = CALENDAR_MONTHS) -> DataFrame:
    """Per month M from the first to the last month with a line: customers, churned, churn rate at M's end.

    At M, only lines before the first day of M+1 count; the snapshot is their
    latest time plus 24 hours and a customer has churned when their latest
    purchase is more than ``days`` whole days before it. ``max_months`` bounds
    the span of months; the default covers every date that Spark has.
    """
    # one row per (customer, active month) with the latest purchase in that month
    cm = materialize(lines.groupBy("customer_id", month_start("invoice_ts").alias("month")).agg(F.max("invoice_ts").alias("last_ts")))

    # every month from the first to the last, as a month index (months since 1970-01)
    def idx(c):
        return (F.year(c) - F.lit(1970)) * F.lit(12) + F.month(c) - F.lit(1)

    span = cm.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("ms"))
    months = span.select(F.explode("ms").alias("month"))
    per_month = cm.groupBy("month").agg(F.max("last_ts").alias("mx"))
    # the running max over the month list (a calendar span, at most max_months rows) is one small task
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snaps = (
        months.join(per_month, "month", "left")
        .withColumn("snapshot", F.max("mx").over(w) + F.make_dt_interval(F.lit(1)))
        .select("month", "snapshot", idx(F.col("month")).alias("i"))
    )
    arrays = snaps.agg(F.array_sort(F.collect_list(F.struct("i", "snapshot"))).alias("a")).select(
        F.struct(
            F.transform("a", lambda s: s.getField("snapshot")).alias("snap"),
            F.transform("a", lambda s: s.getField("i")).alias("idx"),
        ).alias("s")
    ).scalar()

    # each active stretch: from its month to the customer's next active month
    wc = Window.partitionBy("customer_id").orderBy("month")
    stretches = (
        cm.withColumn("next_month", F.lead("month").over(wc))
        .withColumn("_first", F.lag("month").over(wc).isNull())
        .withColumn("_arrays", arrays)
        .withColumn("_arr", F.col("_arrays.snap"))
    )
    threshold = F.col("last_ts") + F.make_dt_interval(F.lit(days + 1))
    # churn starts at the first month whose snapshot reaches last purchase + (days + 1) days
    stretches = with_count_below(stretches, "_pos", "_arr", threshold, max_months)
    stretches = stretches.withColumn("_churn_idx", F.get(F.col("_arrays.idx"), F.col("_pos"))).withColumn(
        "_start_idx", idx(F.col("month"))
    ).withColumn("_end_idx", F.when(F.col("next_month").isNotNull(), idx(F.col("next_month"))))

    ch = F.col("_churn_idx")
    churn_starts = ch.isNotNull() & (F.col("_end_idx").isNull() | (ch < F.col("_end_idx")))
    events = stretches.select(
        F.explode(
            F.array(
                F.struct(F.col("_start_idx").alias("i"), F.when(F.col("_first"), 1).otherwise(0).alias("dc"), F.lit(0).alias("dh")),
                F.struct(ch.alias("i"), F.lit(0).alias("dc"), F.when(churn_starts, 1).otherwise(0).alias("dh")),
                F.struct(F.col("_end_idx").alias("i"), F.lit(0).alias("dc"),
                         F.when(churn_starts & F.col("_end_idx").isNotNull(), -1).otherwise(0).alias("dh")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("i").isNotNull() & ((F.col("dc") != 0) | (F.col("dh") != 0)))
    deltas = events.groupBy("i").agg(F.sum("dc").alias("dc"), F.sum("dh").alias("dh"))

    series = (
        snaps.select("month", "i")
        .join(deltas, "i", "left")
        .withColumn("customers", F.sum(F.coalesce("dc", F.lit(0))).over(Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("churned", F.sum(F.coalesce("dh", F.lit(0))).over(Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)))
    )
    return series.select(
        "month", F.col("customers").cast("long"), F.col("churned").cast("long"),
        pct(F.col("churned"), F.col("customers")).alias("churn_rate_pct"),
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH l AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts + INTERVAL 157 MONTH) AS DATE) AS month
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), f AS (SELECT customer_id, min(month) AS first_month FROM l GROUP BY customer_id)
SELECT l.month, count(*) AS active, count(*) FILTER (WHERE f.first_month = l.month) AS new_customers,
       count(*) FILTER (WHERE f.first_month <> l.month) AS returning
FROM l JOIN f USING (customer_id) GROUP BY l.month
"""

MONTHLY_CHURN_SERIES_SQL = """
WITH l AS (
  SELECT customer_id, invoice_ts + INTERVAL 157 MONTH AS ts FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), months AS (
  SELECT CAST(m AS DATE) AS month FROM (
    SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS m FROM l)
), per AS (
  SELECT m.month, l.customer_id, max(l.ts) AS last_ts
  FROM months m JOIN l ON l.ts < m.month + INTERVAL 1 MONTH GROUP BY m.month, l.customer_id
), snap AS (SELECT month, max(last_ts) + INTERVAL 1 DAY AS s FROM per GROUP BY month)
SELECT per.month, count(*) AS customers,
       count(*) FILTER (WHERE date_sub('day', last_ts, s) > 180) AS churned,
       100.0 * count(*) FILTER (WHERE date_sub('day', last_ts, s) > 180) / count(*) AS churn_rate_pct
FROM per JOIN snap USING (month) GROUP BY per.month
"""

COHORT_RETENTION_SQL = """
WITH l AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts + INTERVAL 157 MONTH) AS DATE) AS month
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), f AS (SELECT customer_id, min(month) AS cohort_month FROM l GROUP BY customer_id),
cells AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, l.month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM l JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, 100.0 * c.customers / s.customers AS retention_pct
FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""
