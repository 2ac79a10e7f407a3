"""DuckDB SQL stating what the reports in ``reports`` and ``jobs`` return.

Tests run these over the same Parquet tables, registered as views named
``invoice_lines``, ``invoice_feed_text`` and ``stock_catalog``, and compare
them with the Spark results. They are written for clarity, not scale.
"""

from __future__ import annotations

from tillroll.operators.rfm import LENIENT_WHERE, STRICT_WHERE

_PRICE = "CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END"

# Clean line sets as CTE bodies.
STRICT_LINES = f"""SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id,
       country, received_at, quantity * unit_price AS sales
FROM invoice_lines WHERE {STRICT_WHERE}"""
LENIENT_LINES = f"""SELECT invoice_no, stock_code, description, quantity, invoice_ts, {_PRICE} AS unit_price,
       customer_id, country, received_at, quantity * {_PRICE} AS sales
FROM invoice_lines WHERE {LENIENT_WHERE}"""
SHIFTED_LINES = f"""SELECT invoice_no, stock_code, description, quantity, invoice_ts + INTERVAL 157 MONTH AS invoice_ts,
       unit_price, customer_id, country, received_at, quantity * unit_price AS sales
FROM invoice_lines WHERE {STRICT_WHERE}"""


def rfm_ctes(lines_cte: str, p: str = "") -> str:
    """CTEs {p}lines, {p}snap and {p}rfm: clean lines, snapshot and RFM per customer."""
    return f"""
{p}lines AS ({lines_cte}),
{p}snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM {p}lines),
{p}rfm AS (
  SELECT customer_id, CAST(date_sub('day', max(invoice_ts), (SELECT s FROM {p}snap)) AS BIGINT) AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, coalesce(sum(sales), 0.0) AS monetary,
         max(invoice_ts) AS last_ts
  FROM {p}lines GROUP BY customer_id
)"""


_LABELS = """
thr AS (SELECT quantile_cont(monetary, 0.8) AS t FROM rfm),
labelled AS (
  SELECT rfm.*, CASE WHEN monetary >= (SELECT t FROM thr) THEN 'High-Value' ELSE 'Standard' END AS value_tier,
         CASE WHEN recency > 180 THEN 'Churned' ELSE 'Active' END AS status
  FROM rfm
)"""

SCORES_CTES = """
edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
         quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS me, count(*) AS n FROM rfm
),
ranked AS (SELECT rfm.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM rfm),
scored AS (
  SELECT r.customer_id, r.recency, r.frequency, r.monetary, r.last_ts,
    CAST(6 - (1 + (r.recency > e.re[2])::INT + (r.recency > e.re[3])::INT + (r.recency > e.re[4])::INT
              + (r.recency > e.re[5])::INT) AS INTEGER) AS r_score,
    CAST(1 + (5 * (r.rk - 1) > 1 * (e.n - 1))::INT + (5 * (r.rk - 1) > 2 * (e.n - 1))::INT
           + (5 * (r.rk - 1) > 3 * (e.n - 1))::INT + (5 * (r.rk - 1) > 4 * (e.n - 1))::INT AS INTEGER) AS f_score,
    CAST(1 + (r.monetary > e.me[2])::INT + (r.monetary > e.me[3])::INT + (r.monetary > e.me[4])::INT
           + (r.monetary > e.me[5])::INT AS INTEGER) AS m_score,
    CASE WHEN r.monetary >= e.me[5] THEN 'High-Value' ELSE 'Standard' END AS value_tier,
    CASE WHEN r.recency > 180 THEN 'Churned' ELSE 'Active' END AS status
  FROM ranked r, edges e
)"""

SNAPSHOT_DATES_SQL = f"""
SELECT max(invoice_ts) FILTER (WHERE {LENIENT_WHERE}) + INTERVAL 1 DAY AS lenient_snapshot,
       max(invoice_ts) FILTER (WHERE {STRICT_WHERE}) + INTERVAL 1 DAY AS strict_snapshot,
       max(invoice_ts) FILTER (WHERE {STRICT_WHERE}) + INTERVAL 157 MONTH + INTERVAL 1 DAY AS shifted_snapshot
FROM invoice_lines
"""

SHIFTED_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts + INTERVAL 157 MONTH AS invoice_ts, unit_price,
       customer_id, country, received_at
FROM invoice_lines
"""

CUSTOMER_ORDER_VALUES_SQL = f"""
WITH {rfm_ctes(LENIENT_LINES)}
SELECT customer_id, frequency, monetary, monetary / nullif(frequency, 0) AS avg_order_value FROM rfm
"""

VALUE_THRESHOLD_SQL = f"""
WITH {rfm_ctes(LENIENT_LINES, "l_")}, {rfm_ctes(STRICT_LINES, "s_")},
lenient AS (SELECT monetary FROM l_rfm), strict AS (SELECT monetary FROM s_rfm)
SELECT 'lenient' AS cleaning, (SELECT count(*) FROM lenient) AS customers,
       (SELECT quantile_cont(monetary, 0.8) FROM lenient) AS threshold,
       (SELECT count(*) FROM lenient WHERE monetary >= (SELECT quantile_cont(monetary, 0.8) FROM lenient)) AS high_value
UNION ALL
SELECT 'strict', (SELECT count(*) FROM strict), (SELECT quantile_cont(monetary, 0.8) FROM strict),
       (SELECT count(*) FROM strict WHERE monetary >= (SELECT quantile_cont(monetary, 0.8) FROM strict))
"""

FREQUENCY_RANK_SQL = f"""
WITH {rfm_ctes(STRICT_LINES)}
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS freq_rank FROM rfm
"""

TOP_CUSTOMERS_SQL = f"""
WITH {rfm_ctes(LENIENT_LINES)}
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS position, customer_id, monetary
FROM rfm ORDER BY monetary DESC, customer_id LIMIT 5
"""

HIGH_VALUE_CHURN_ENTRY_SQL = f"""
WITH {rfm_ctes(STRICT_LINES)}, {_LABELS}
SELECT customer_id, recency, frequency, monetary, value_tier, status FROM labelled
"""

VALUE_JOB_CUSTOMERS_SQL = f"""
WITH {rfm_ctes(LENIENT_LINES)}, thr AS (SELECT quantile_cont(monetary, 0.8) AS t FROM rfm)
SELECT customer_id, recency, frequency, monetary, monetary AS customer_ltv,
       monetary / nullif(frequency, 0) AS avg_order_value,
       CAST(CASE WHEN recency > 180 THEN 1 ELSE 0 END AS INTEGER) AS is_churned,
       CASE WHEN monetary >= (SELECT t FROM thr) THEN 'Top 20% High-Value' ELSE 'Standard Client' END AS segment
FROM rfm
"""

VALUE_JOB_LINES_SQL = f"""
WITH {rfm_ctes(LENIENT_LINES)}, thr AS (SELECT quantile_cont(monetary, 0.8) AS t FROM rfm)
SELECT l.*, CASE WHEN r.monetary >= (SELECT t FROM thr) THEN 'Top 20% High-Value' ELSE 'Standard Client' END AS segment,
       CAST(CASE WHEN r.recency > 180 THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM lines l JOIN rfm r USING (customer_id)
"""

SCORING_JOB_CUSTOMERS_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {SCORES_CTES}
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, value_tier, status FROM scored
"""

SCORING_JOB_LINES_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {_LABELS}
SELECT l.*, b.value_tier, b.status FROM lines l JOIN labelled b USING (customer_id)
"""

RFM_SCORES_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {SCORES_CTES}
SELECT customer_id, r_score, f_score, m_score FROM scored
"""

RFM_SCORE_GRID_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {SCORES_CTES}
SELECT r_score, f_score, m_score, count(*) AS customers, sum(monetary) AS monetary,
       count(*) FILTER (WHERE status = 'Churned') AS churned
FROM scored GROUP BY ALL
"""

WINBACK_TARGETS_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {SCORES_CTES}
SELECT customer_id, last_ts AS last_purchase, recency, frequency, monetary, r_score
FROM scored WHERE value_tier = 'High-Value' AND status = 'Churned'
"""

TOTAL_SALES_SQL = f"""
WITH lines AS ({STRICT_LINES}) SELECT sum(sales) AS total_sales, count(*) AS lines FROM lines
"""

TOTAL_ORDERS_SQL = f"""
WITH lines AS ({STRICT_LINES}) SELECT count(DISTINCT invoice_no) AS total_orders FROM lines
"""

OVERALL_AVG_ORDER_VALUE_SQL = f"""
WITH lines AS ({STRICT_LINES})
SELECT sum(sales) AS total_sales, count(DISTINCT invoice_no) AS total_orders,
       sum(sales) / nullif(count(DISTINCT invoice_no), 0) AS avg_order_value
FROM lines
"""

_MONTHLY = f"""
lines AS ({SHIFTED_LINES}),
monthly AS (
  SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, sum(sales) AS sales,
         count(DISTINCT invoice_no) AS orders, count(*) AS lines
  FROM lines GROUP BY 1
)"""

MONTHLY_SALES_SQL = f"WITH {_MONTHLY} SELECT * FROM monthly"

MONTHLY_SALES_GROWTH_SQL = f"""
WITH {_MONTHLY}
SELECT m.month, m.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NOT NULL AND p.sales <> 0 THEN 100.0 * (m.sales / p.sales - 1) END AS growth_pct,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL WHEN m.sales / p.sales - 1 > 0 THEN 'up'
            WHEN m.sales / p.sales - 1 < 0 THEN 'down' ELSE 'flat' END AS direction
FROM monthly m LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

QUARTERLY_SALES_SQL = f"""
WITH lines AS ({SHIFTED_LINES})
SELECT CAST(date_trunc('quarter', invoice_ts) AS DATE) AS quarter, sum(sales) AS sales,
       count(DISTINCT invoice_no) AS orders, 100.0 * sum(sales) / (SELECT sum(sales) FROM lines) AS share_pct
FROM lines GROUP BY 1
"""

CHURN_RATE_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}
SELECT count(*) AS customers, count(*) FILTER (WHERE recency > 180) AS churned,
       100.0 * count(*) FILTER (WHERE recency > 180) / nullif(count(*), 0) AS churn_rate_pct
FROM rfm
"""

STATUS_MIX_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, s AS (SELECT CASE WHEN recency > 180 THEN 'Churned' ELSE 'Active' END AS status FROM rfm)
SELECT status, count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM s) AS share_pct FROM s GROUP BY status
"""

TOP_PRODUCTS_SQL = f"""
WITH lines AS ({STRICT_LINES}),
p AS (SELECT stock_code, sum(quantity)::BIGINT AS units, sum(sales) AS revenue FROM lines GROUP BY stock_code)
(SELECT 'units' AS ranking, CAST(row_number() OVER (ORDER BY units DESC, stock_code) AS INTEGER) AS position,
        stock_code, units, revenue FROM p ORDER BY units DESC, stock_code LIMIT 10)
UNION ALL
(SELECT 'revenue', CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER),
        stock_code, units, revenue FROM p ORDER BY revenue DESC, stock_code LIMIT 10)
"""

TOP_MARKETS_SQL = f"""
WITH lines AS ({STRICT_LINES}),
c AS (SELECT country, sum(sales) AS revenue, count(DISTINCT customer_id) AS customers FROM lines GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC NULLS LAST) AS INTEGER) AS position,
       country, revenue, customers, 100.0 * revenue / (SELECT sum(sales) FROM lines) AS share_pct
FROM c ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10
"""

TIER_REVENUE_SHARE_SQL = f"""
WITH {rfm_ctes(STRICT_LINES)}, {_LABELS}
SELECT value_tier, count(*) AS customers, sum(monetary) AS revenue,
       100.0 * sum(monetary) / (SELECT sum(monetary) FROM labelled) AS revenue_share_pct,
       100.0 * count(*) / (SELECT count(*) FROM labelled) AS customer_share_pct
FROM labelled GROUP BY value_tier
"""

TIER_STATUS_MATRIX_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {_LABELS}
SELECT value_tier, status, count(*) AS customers, sum(monetary) AS revenue, avg(recency) AS avg_recency
FROM labelled GROUP BY value_tier, status
"""

MONTHLY_SALES_BY_LABEL_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {_LABELS}
SELECT CAST(date_trunc('month', l.invoice_ts) AS DATE) AS month, b.value_tier, b.status, sum(l.sales) AS sales,
       count(DISTINCT l.invoice_no) AS orders, count(DISTINCT l.customer_id) AS customers
FROM lines l JOIN labelled b USING (customer_id) GROUP BY 1, 2, 3
"""

HIGH_VALUE_TOP_PRODUCTS_SQL = f"""
WITH {rfm_ctes(STRICT_LINES)}, {_LABELS},
p AS (
  SELECT l.stock_code, sum(l.sales) AS revenue, sum(l.quantity)::BIGINT AS units, count(DISTINCT l.customer_id) AS customers
  FROM lines l JOIN labelled b USING (customer_id) WHERE b.value_tier = 'High-Value' GROUP BY l.stock_code
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS position, stock_code, revenue, units, customers
FROM p ORDER BY revenue DESC, stock_code LIMIT 10
"""

MARKET_CUSTOMER_HEALTH_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {_LABELS},
pc AS (SELECT country, customer_id, sum(sales) AS revenue FROM lines GROUP BY country, customer_id)
SELECT pc.country, count(*) AS customers, count(*) FILTER (WHERE b.status = 'Churned') AS churned,
       count(*) FILTER (WHERE b.value_tier = 'High-Value') AS high_value, sum(pc.revenue) AS revenue,
       100.0 * count(*) FILTER (WHERE b.status = 'Churned') / count(*) AS churn_rate_pct
FROM pc JOIN labelled b USING (customer_id) GROUP BY pc.country
"""

DASHBOARD_KPI_CARD_SQL = f"""
WITH {rfm_ctes(SHIFTED_LINES)}, {_LABELS},
lab AS (SELECT l.*, b.value_tier FROM lines l JOIN labelled b USING (customer_id)),
monthly AS (SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, sum(sales) AS sales FROM lines GROUP BY 1),
lm AS (SELECT CAST(date_trunc('month', max(invoice_ts)) AS DATE) AS m FROM lines),
k AS (
  SELECT (SELECT sum(sales) FROM lines) AS total_sales,
         (SELECT count(DISTINCT invoice_no) FROM lines) AS total_orders,
         (SELECT 100.0 * count(*) FILTER (WHERE status = 'Churned') / count(*) FROM labelled) AS churn_rate_pct,
         (SELECT 100.0 * coalesce(sum(sales) FILTER (WHERE value_tier = 'High-Value'), 0) / sum(sales) FROM lab) AS high_value_share_pct,
         (SELECT m FROM lm) AS last_month,
         (SELECT sales FROM monthly WHERE month = (SELECT m FROM lm)) AS last_month_sales,
         (SELECT sales FROM monthly WHERE month = CAST((SELECT m FROM lm) - INTERVAL 1 MONTH AS DATE)) AS prev_sales
)
SELECT total_sales, total_orders, total_sales / total_orders AS avg_order_value, churn_rate_pct,
       high_value_share_pct, last_month, last_month_sales,
       CASE WHEN prev_sales IS NOT NULL AND prev_sales <> 0 THEN 100.0 * (last_month_sales / prev_sales - 1) END AS mom_growth_pct,
       CASE WHEN prev_sales IS NULL OR prev_sales = 0 THEN NULL WHEN last_month_sales / prev_sales - 1 > 0 THEN 'up'
            WHEN last_month_sales / prev_sales - 1 < 0 THEN 'down' ELSE 'flat' END AS direction
FROM k
"""

PREVIEW_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, invoice_ts NULLS FIRST, invoice_no NULLS FIRST,
              stock_code NULLS FIRST, quantity NULLS FIRST, customer_id NULLS FIRST, unit_price NULLS FIRST) AS INTEGER) AS position,
       *
FROM invoice_lines
ORDER BY received_at NULLS FIRST, invoice_ts NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
         quantity NULLS FIRST, customer_id NULLS FIRST, unit_price NULLS FIRST
LIMIT 5
"""

WEEKDAY_HOUR_SALES_SQL = f"""
WITH lines AS ({SHIFTED_LINES})
SELECT CAST(isodow(invoice_ts) AS INTEGER) AS weekday, CAST(hour(invoice_ts) AS INTEGER) AS hour, sum(sales) AS sales,
       count(DISTINCT invoice_no) AS orders, count(*) AS lines
FROM lines GROUP BY 1, 2
"""
