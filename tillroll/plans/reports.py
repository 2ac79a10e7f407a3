"""Reports over a folder of tables: each function takes (spark, tables_dir).

These compose the operators into the tables a dashboard or an analyst reads.
Each returns a DataFrame. Some run jobs while the plan is built, to store
customer totals that several steps read.

Conventions used throughout:

* *lenient lines*: known customer and quantity > 0 (value job, profile);
* *strict lines*: also a positive price, null and NaN failing (scoring job,
  dashboard);
* *dashboard dates*: sale times moved 157 months later in one calendar step;
* *snapshot*: latest clean sale time plus 24 hours; recency counts whole
  24-hour periods up to it; recency above 180 days is churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import plus_days, shift_calendar
from tillroll.operators import approx, cleaning, cube, history, kpis, labels, profile, quality, repair, rfm
from tillroll.operators.joins import attach_by_key
from tillroll.operators.quantiles import with_global_rank
from tillroll.plans import jobs
from tillroll.session import materialize, scratch_path
from tillroll.sources import csv_io
from tillroll.sources.tables import LINE_COLUMNS, read_invoice_lines, read_stock_catalog, read_table

SALES_COLUMNS = LINE_COLUMNS + ["sales"]
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_strict(_raw(spark, tables_dir))


def _lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lenient(_raw(spark, tables_dir))


def _dashboard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.shifted_strict_lines(_raw(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def clean_lines_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient clean lines with sales; NaN prices become null."""
    return _lenient(spark, tables_dir).select(*SALES_COLUMNS)


def clean_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict clean lines with sales, without the date shift."""
    return _strict(spark, tables_dir).select(*SALES_COLUMNS)


def returned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with quantity <= 0, unchanged."""
    return cleaning.returned_lines(_raw(spark, tables_dir))


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts before and after each cleaning rule."""
    return cleaning.cleaning_counts(_raw(spark, tables_dir))


def shifted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its sale time moved 157 months later."""
    raw = _raw(spark, tables_dir)
    return raw.withColumn("invoice_ts", shift_calendar("invoice_ts"))


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lenient, strict and shifted strict snapshots, from one pass over the raw lines."""
    raw = _raw(spark, tables_dir)
    return raw.agg(
        F.max(F.when(cleaning.lenient_rule(), F.col("invoice_ts"))).alias("_l"),
        F.max(F.when(cleaning.strict_rule(), F.col("invoice_ts"))).alias("_s"),
    ).select(
        plus_days(F.col("_l"), 1).alias("lenient_snapshot"),
        plus_days(F.col("_s"), 1).alias("strict_snapshot"),
        plus_days(shift_calendar(F.col("_s")), 1).alias("shifted_snapshot"),
    )


# ---------------------------------------------------------------- customers


def rfm_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per known customer over lenient lines."""
    return jobs.customer_facts(_lenient(spark, tables_dir)).select(*RFM_COLUMNS)


def rfm_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer over strict lines, without the date shift."""
    return jobs.customer_facts(_strict(spark, tables_dir)).select(*RFM_COLUMNS)


def customer_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order value per customer over lenient lines; null when there are no orders."""
    cust = rfm.with_avg_order_value(rfm.customer_totals(_lenient(spark, tables_dir)))
    return cust.select("customer_id", "frequency", "monetary", "avg_order_value")


def value_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-20% spend threshold and customers at or above it, for lenient and strict cleaning."""
    # a strict line is a lenient one with a price above zero, so one pass sums both
    priced = F.when(F.col("unit_price") > 0, F.col("sales"))
    spend = materialize(_lenient(spark, tables_dir).groupBy("customer_id").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("lenient"), F.sum(priced).alias("strict")))
    parts = []
    for name in ("lenient", "strict"):
        cust = spend.select(F.col(name).alias("monetary")).where("monetary is not null")
        t = labels.value_threshold(cust).select(F.struct("n", "threshold").alias("s")).scalar()
        parts.append(
            cust.withColumn("_t", t)
            .agg(F.coalesce(F.max("_t.n"), F.lit(0)).cast("long").alias("customers"),
                 F.max("_t.threshold").alias("threshold"),
                 F.count_if(F.col("monetary") >= F.col("_t.threshold")).alias("high_value"))
            .select(F.lit(name).alias("cleaning"), "customers", "threshold", "high_value")
        )
    return parts[0].unionByName(parts[1])


def frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global ordinal rank by (frequency, customer_id) over strict lines."""
    cust = materialize(rfm.customer_totals(_strict(spark, tables_dir)).select("customer_id", "frequency"))
    return with_global_rank(cust, "frequency", "customer_id", out="freq_rank")


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five biggest spenders over lenient lines."""
    return profile.top_customers(rfm.customer_totals(_lenient(spark, tables_dir)))


def high_value_churn_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customers are high-value and which have churned (strict lines, no date shift)."""
    cust = jobs.labelled_customers(_strict(spark, tables_dir))
    return cust.select(*RFM_COLUMNS, "value_tier", "status")


# ---------------------------------------------------------------- jobs


def value_job_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer output of the lenient value job, written as CSV and read back."""
    raw = _raw(spark, tables_dir)
    cust = jobs.value_customers(cleaning.clean_lenient(raw)).select(*jobs.VALUE_CUSTOMER_COLUMNS)
    return jobs.exported(raw, cust, "customers", False, scratch_path(spark, "value-job"), csv_io.VALUE_HEADERS)


def value_job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line output of the lenient value job, written as CSV and read back."""
    raw = _raw(spark, tables_dir)
    lines = jobs.value_job(raw)[1].select(*SALES_COLUMNS, "segment", "is_churned")
    return jobs.exported(raw, lines, "lines", False, scratch_path(spark, "value-job"), csv_io.VALUE_HEADERS)


def scoring_job_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer output of the strict scoring job, written as CSV and read back; fails on repeated edges."""
    raw = _raw(spark, tables_dir)
    cust = jobs.scoring_customers(jobs.shifted_strict_lines(raw)).select(*jobs.SCORING_CUSTOMER_COLUMNS)
    return jobs.exported(raw, cust, "customers", True, scratch_path(spark, "scoring-job"), csv_io.SCORING_HEADERS)


def scoring_job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line output of the strict scoring job, written as CSV and read back."""
    raw = _raw(spark, tables_dir)
    lines = jobs.scoring_job(raw)[1].select(*SALES_COLUMNS, "value_tier", "status")
    return jobs.exported(raw, lines, "lines", True, scratch_path(spark, "scoring-job"), csv_io.SCORING_HEADERS)


def _scored(spark: SparkSession, tables_dir: str, duplicates: str = "raise") -> DataFrame:
    return jobs.scoring_customers(_dashboard_lines(spark, tables_dir), duplicates)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile R, F and M scores; fails on repeated recency or monetary edges."""
    return _scored(spark, tables_dir).select("customer_id", "r_score", "f_score", "m_score")


def rfm_scores_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile scores that put tied values in the lowest bin they reach instead of failing."""
    return _scored(spark, tables_dir, "keep").select("customer_id", "r_score", "f_score", "m_score")


def rfm_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, monetary and churned customers per score cell."""
    return kpis.rfm_score_grid(_scored(spark, tables_dir))


def winback_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value customers who have churned, with their last purchase on dashboard dates."""
    cust = _scored(spark, tables_dir)
    return cust.where((F.col("value_tier") == labels.HIGH_VALUE) & (F.col("status") == "Churned")).select(
        "customer_id", F.col("last_ts").alias("last_purchase"), "recency", "frequency", "monetary", "r_score"
    )


# ---------------------------------------------------------------- dashboard


def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_sales(_strict(spark, tables_dir))


def total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_orders(_strict(spark, tables_dir))


def overall_avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.overall_avg_order_value(_strict(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_sales(_dashboard_lines(spark, tables_dir))


def monthly_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.sales_growth(materialize(kpis.monthly_sales(_dashboard_lines(spark, tables_dir))))


def weekday_hour_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per (weekday, hour) on dashboard dates: when in the week customers buy."""
    return kpis.weekday_hour_sales(_dashboard_lines(spark, tables_dir))


def quarterly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.quarterly_sales(_dashboard_lines(spark, tables_dir))


def _dashboard_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the dashboard dates with value tier and status; no scores, so ties never fail."""
    return jobs.labelled_customers(_dashboard_lines(spark, tables_dir))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.churn_rate(jobs.customer_facts(_dashboard_lines(spark, tables_dir)))


def status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_mix(rfm.with_status(jobs.customer_facts(_dashboard_lines(spark, tables_dir))))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_products(_strict(spark, tables_dir))


def top_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_markets(_strict(spark, tables_dir))


def tier_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    cust = labels.with_value_tier(materialize(rfm.customer_totals(_strict(spark, tables_dir))))
    return kpis.tier_revenue_share(cust)


def tier_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.tier_status_matrix(_dashboard_customers(spark, tables_dir))


def monthly_sales_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = materialize(kpis.orders_by_month(_dashboard_lines(spark, tables_dir)))
    cust = materialize(jobs.labelled_customers(orders))
    labelled = attach_by_key(orders, cust.select("customer_id", "value_tier", "status", "lines"), "customer_id", "lines")
    return kpis.monthly_sales_by_label(labelled)


def high_value_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _strict(spark, tables_dir)
    tiers = labels.with_value_tier(materialize(rfm.customer_totals(lines)))
    return kpis.high_value_top_products(lines, tiers)


def market_customer_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _dashboard_lines(spark, tables_dir)
    return kpis.market_customer_health(lines, jobs.labelled_customers(lines))


def dashboard_kpi_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's KPI card from the scoring job's lines and customers (fails when its edges repeat)."""
    orders = materialize(kpis.orders_by_month(_dashboard_lines(spark, tables_dir)))
    return kpis.kpi_card(orders, jobs.scoring_customers(orders))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, orders and customers for every combination of the dashboard's filters."""
    return cube.dashboard_cube(_dashboard_lines(spark, tables_dir))


# ---------------------------------------------------------------- history


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_active_customers(_dashboard_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month."""
    return history.cohort_retention(_dashboard_lines(spark, tables_dir))


def monthly_churn_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_churn_series(_dashboard_lines(spark, tables_dir))


# ---------------------------------------------------------------- profile


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and column names of the line table, as its files declare them."""
    return profile.table_shape(read_table(spark, tables_dir, "invoice_lines"))


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview(_raw(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_raw(spark, tables_dir))


def missing_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_share(_raw(spark, tables_dir), "customer_id")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe(_raw(spark, tables_dir))


def quantity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(_raw(spark, tables_dir), "quantity")


def returned_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.returned_line_count(_raw(spark, tables_dir))


# ---------------------------------------------------------------- data quality


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_lines(_raw(spark, tables_dir))


def multi_customer_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_customer_invoices(_raw(spark, tables_dir))


def unknown_stock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_stock_codes(_raw(spark, tables_dir), read_stock_catalog(spark, tables_dir))


def stock_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog codes that unlisted stock codes most likely stand for, with matching descriptions as evidence."""
    return repair.stock_code_repair(_raw(spark, tables_dir), read_stock_catalog(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.description_variants(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(_raw(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.returns_by_product(_raw(spark, tables_dir))


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_summary(_raw(spark, tables_dir))


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cancellation_summary(_raw(spark, tables_dir))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_sales(_strict(spark, tables_dir), read_stock_catalog(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_monthly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.monthly_reach(_dashboard_lines(spark, tables_dir))


def approx_quantity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.quartiles(_raw(spark, tables_dir), "quantity")


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_products_by_units(_strict(spark, tables_dir))


def approx_value_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.value_threshold(materialize(rfm.customer_totals(_strict(spark, tables_dir))))


# ---------------------------------------------------------------- profile job


def profile_report(raw: DataFrame) -> dict[str, DataFrame]:
    """The exploratory profile of raw lines as named DataFrames.

    shape, preview, missing values per column, summary statistics, quantity
    box plot numbers, the return count and the five biggest spenders after
    lenient cleaning.
    """
    return {
        "shape": profile.table_shape(raw),
        "preview": profile.preview(raw),
        "null_counts": profile.null_counts(raw),
        "missing_customer": profile.missing_share(raw, "customer_id"),
        "describe": profile.describe(raw),
        "quantity_box": profile.box_stats(raw, "quantity"),
        "returns": profile.returned_line_count(raw),
        "top_customers": profile.top_customers(rfm.customer_totals(cleaning.clean_lenient(raw))),
    }


def profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile as one long table: (section, item, value, text).

    Each section of ``profile_report`` is flattened into named entries, so a
    single DataFrame carries it all for a notebook or a file. ``text`` holds
    every entry as text, ``value`` those that are numbers.
    """
    r = profile_report(_raw(spark, tables_dir))

    def rows(df: DataFrame, section: str, item: F.Column, cols: list[str]) -> DataFrame:
        kinds = dict(df.dtypes)
        number = lambda c: F.col(c).cast("double") if kinds[c] in ("int", "bigint", "double") else F.lit(None).cast("double")
        entries = F.array(*[
            F.struct(F.concat_ws(".", item, F.lit(c)).alias("item"), number(c).alias("value"), F.col(c).cast("string").alias("text"))
            for c in cols
        ])
        return df.select(F.explode(entries).alias("e")).select(F.lit(section).alias("section"), "e.*")

    names = r["shape"].select(F.posexplode("column_names").alias("at", "name")).withColumn("at", F.col("at") + 1)
    parts = [
        rows(r["shape"], "shape", F.lit("table"), ["row_count", "column_count"]),
        rows(names, "columns", F.col("at").cast("string"), ["name"]),
        rows(r["null_counts"], "missing", F.col("column_name"), ["missing"]),
        rows(r["missing_customer"], "missing", F.lit("customer_id"), ["missing_pct"]),
        rows(r["describe"], "describe", F.col("column_name"),
             ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]),
        rows(r["quantity_box"], "box", F.lit("quantity"),
             ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers", "low_outliers"]),
        rows(r["returns"], "returns", F.lit("lines"), ["returned_lines", "cancel_invoice_lines"]),
        rows(r["top_customers"], "top_customers", F.col("position").cast("string"), ["customer_id", "monetary"]),
        rows(r["preview"], "preview", F.col("position").cast("string"), [c for c in r["preview"].columns if c != "position"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
