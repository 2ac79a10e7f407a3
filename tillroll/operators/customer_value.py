"""Forecast of what each customer will order and spend in the next 90 days.

Both forecasts work on square roots, so that a few very large customers do not
set the model for all others. The root of a customer's orders is a weighted
sum of five facts about their past; the weights are those that fit the latest
90 days whose outcome is known. Spend is the forecast of orders times what an
order of the customer is usually worth.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MICROS_PER_DAY, ntz_epoch_micros
from tillroll.session import materialize

PERIOD_DAYS = 90
#: A history shorter than this counts as this long.
LEAST_DAYS = 30
#: Weights before any outcome is known, and how many customers' outcomes they weigh as much as.
USUAL = (0.5, 0.3, 0.0, 0.0, 0.0)
CAUTION = 10.0
#: Average orders that a customer's own order values are mixed with.
TYPICAL_ORDERS = 3


def _known(since: int) -> dict[str, Column]:
    """Totals of a customer from period ``since`` and older ones. Period 0 is the latest, and each lasts 90 days."""
    past = lambda c: F.when(F.col("period") >= since, F.col(c))
    return {
        "orders": F.coalesce(F.sum(past("orders")), F.lit(0)),
        "recent": F.coalesce(F.sum(F.when(F.col("period") == since, F.col("orders"))), F.lit(0)),
        "roots": F.coalesce(F.sum(past("roots")), F.lit(0.0)),
        "span": F.greatest(F.lit(float(LEAST_DAYS)), F.max(past("oldest")) - since * PERIOD_DAYS),
        "silence": F.min(past("newest")) - since * PERIOD_DAYS,
    }


def _facts(since: int) -> list[Column]:
    c = lambda name: F.col(f"k{since}.{name}")
    return [F.sqrt(c("orders") * PERIOD_DAYS / c("span")), F.sqrt(c("recent")), F.exp(-c("silence") / 30), F.exp(-c("silence") / 90), F.lit(1.0)]


def _weighted(weights: list[float], since: int) -> Column:
    return F.greatest(F.lit(0.0), sum((F.lit(w) * x for w, x in zip(weights, _facts(since))), F.lit(0.0)))


def _order_root(since: int, typical: float) -> Column:
    """Root of what an order of the customer is usually worth."""
    return (F.col(f"k{since}.roots") + TYPICAL_ORDERS * typical) / (F.col(f"k{since}.orders") + TYPICAL_ORDERS)


def _fit(customers: DataFrame, since: int) -> tuple[list[float], float, float]:
    """Weights of the facts, worth of a typical order, and scale of the spend, fitted to period ``since - 1``.

    Only sums over all customers reach the driver.
    """
    past = customers.where(F.col(f"k{since}.orders") > 0)
    x, y = _facts(since), F.sqrt(f"orders{since - 1}")
    sums = past.agg(*(F.sum(a * b) for a in x for b in (*x, y)), F.sum(f"k{since}.roots"), F.sum(f"k{since}.orders")).first()
    found = np.array([v or 0.0 for v in sums[:-2]], float).reshape(len(x), len(x) + 1)
    squares, products, usual = found[:, :-1], found[:, -1], np.array(USUAL)
    weights = (usual + np.linalg.solve(squares + CAUTION * np.eye(len(x)), products - squares @ usual)).tolist()
    typical = (sums[-2] or 0.0) / (sums[-1] or 1)
    guess = _weighted(weights, since) * _order_root(since, typical)
    both, own = past.agg(F.sum(guess * F.sqrt(f"value{since - 1}")), F.sum(guess * guess)).first()
    return weights, typical, both / own if own else 1.0


def _forecast(customers: DataFrame, since: int) -> tuple[Column, Column]:
    """Orders and spend of the 90 days after period ``since``, learnt from the 90 days before that time."""
    weights, typical, scale = _fit(customers, since + 1)
    if since == 0:
        typical = customers.agg(F.sum("k0.roots") / F.sum("k0.orders")).first()[0] or 0.0
    root = _weighted(weights, since)
    known = F.col(f"k{since}.orders") > 0
    return F.when(known, root * root), F.when(known, F.pow(root * scale * _order_root(since, typical), F.lit(2.0)))


def expected_value(lines: DataFrame) -> DataFrame:
    """Each customer's expected orders and spend in the 90 days after the latest sale, with a test on the latest 90 days.

    ``test_orders`` and ``test_value`` come from the same method when it knows
    only the lines before the latest 90 days; they are null for customers who
    were new then. The lines are read once, into totals of customers and
    periods of 90 days. An order whose lines fall into two periods counts in
    both.
    """
    end = lines.agg(F.max(ntz_epoch_micros("invoice_ts")) + MICROS_PER_DAY).scalar()
    aged = lines.select("customer_id", "invoice_no", "sales", ntz_epoch_micros("invoice_ts").alias("_at")).withColumn("_age", end - F.col("_at"))
    period = F.floor((F.col("_age") - 1) / (PERIOD_DAYS * MICROS_PER_DAY)).cast("int")
    days = F.col("_age") / MICROS_PER_DAY
    orders = aged.groupBy("customer_id", "invoice_no", period.alias("period")).agg(F.sum("sales").alias("value"), F.max(days).alias("oldest"), F.min(days).alias("newest"))
    periods = orders.groupBy("customer_id", "period").agg(
        F.count("*").alias("orders"), F.sum("value").alias("value"), F.sum(F.sqrt("value")).alias("roots"), F.max("oldest").alias("oldest"), F.min("newest").alias("newest"))
    within = lambda c, k: F.coalesce(F.sum(F.when(F.col("period") == k, F.col(c))), F.lit(0))
    customers = materialize(periods.groupBy("customer_id").agg(
        *(F.struct(*(c.alias(n) for n, c in _known(k).items())).alias(f"k{k}") for k in range(3)),
        *(within(c, k).alias(f"{c}{k}") for c in ("orders", "value") for k in range(2))))
    (next_orders, next_value), (test_orders, test_value) = _forecast(customers, 0), _forecast(customers, 1)
    return customers.select("customer_id", next_orders.alias("next_orders"), next_value.alias("next_value"), test_orders.alias("test_orders"),
                            test_value.alias("test_value"), F.col("orders0").alias("actual_orders"), F.col("value0").alias("actual_value"))
