"""Products that share orders, and what to offer customers because of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def cross_sell_rules(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` of all orders hold together, in both directions.

    A frequent pair consists of frequent products. There are at most 100 times
    as many of these as an order has products on average (for 1%), whatever
    the number of orders, so their list can be broadcast; all other products
    leave the orders before any pair is made. A long order is paired one
    product at a time.
    """
    items = materialize(lines.select("invoice_no", "stock_code").distinct())
    total = items.select("invoice_no").distinct().count()
    often = lambda n: F.col(n) * 100 >= F.lit(total * least_percent)
    frequent = materialize(items.groupBy("stock_code").agg(F.count("*").alias("n")).where(often("n")))
    orders = items.join(F.broadcast(frequent.select("stock_code")), "stock_code").groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    firsts = orders.select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    counted = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("orders")).where(often("orders")))
    both = counted.union(counted.select(F.col("b"), F.col("a"), "orders")).toDF("antecedent", "consequent", "orders")
    n = lambda side, name: F.broadcast(frequent.select(F.col("stock_code").alias(side), F.col("n").alias(name)))
    confidence = F.col("orders") / F.col("_with")
    return both.join(n("antecedent", "_with"), "antecedent").join(n("consequent", "_then"), "consequent").select(
        "antecedent", "consequent", "orders", (F.col("orders") / F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("_then") / F.lit(total))).alias("lift"),
    )


def customer_offers(lines: DataFrame, rules: DataFrame, catalog: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products for each customer that they never bought, from rules whose antecedent they did buy.

    Rules that name a service code of ``catalog`` are left out. A product
    takes its rule with the highest confidence, on ties that with the smallest
    antecedent; products rank by this confidence, on ties by their code.
    """
    service = catalog.where("category = 'service'").select("stock_code")
    for side in ("antecedent", "consequent"):
        rules = rules.join(F.broadcast(service.withColumnRenamed("stock_code", side)), side, "left_anti")
    rules = materialize(rules.select("antecedent", "consequent", "confidence"))
    owned = materialize(lines.select("customer_id", "stock_code").distinct())
    # each customer meets a rule at most once for each product they own
    met = owned.withColumnRenamed("stock_code", "antecedent").join(rules, "antecedent")
    best = met.groupBy("customer_id", F.col("consequent").alias("stock_code")).agg(F.min(F.struct((-F.col("confidence")).alias("low"), "antecedent")).alias("rule"))
    new = best.join(owned, ["customer_id", "stock_code"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy("rule.low", "stock_code")
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "customer_id", "position", "stock_code", F.col("rule.antecedent").alias("because_of"), (-F.col("rule.low")).alias("confidence"))


CROSS_SELL_RULES_SQL = """
WITH i AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), t AS (SELECT count(DISTINCT invoice_no) AS total FROM i),
n AS (SELECT stock_code, count(*) AS n FROM i GROUP BY stock_code)
SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS orders, count(*) / any_value(total) AS support,
       count(*) / any_value(na.n) AS confidence, count(*) / any_value(na.n) / (any_value(nb.n) / any_value(total)) AS lift
FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
JOIN n na ON na.stock_code = a.stock_code JOIN n nb ON nb.stock_code = b.stock_code, t
GROUP BY a.stock_code, b.stock_code HAVING count(*) * 100 >= any_value(total)
"""

CUSTOMER_OFFERS_SQL = f"""
WITH rules AS ({CROSS_SELL_RULES_SQL}),
s AS (SELECT stock_code FROM stock_catalog WHERE category = 'service'),
o AS (
  SELECT DISTINCT customer_id, stock_code FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
), c AS (
  SELECT o.customer_id, r.consequent AS stock_code, r.antecedent AS because_of, r.confidence,
         row_number() OVER (PARTITION BY o.customer_id, r.consequent ORDER BY r.confidence DESC, r.antecedent) AS k
  FROM o JOIN rules r ON r.antecedent = o.stock_code
  WHERE r.antecedent NOT IN (FROM s) AND r.consequent NOT IN (FROM s)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS position,
       stock_code, because_of, confidence
FROM c ANTI JOIN o USING (customer_id, stock_code) WHERE k = 1 QUALIFY position <= 5
"""
