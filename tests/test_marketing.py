"""Marketing reports against reference SQL and against cases worked out by hand."""

import datetime as dt
import os
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tillroll.operators import baskets, migration, returns, sequences, silences
from tillroll.operators.customer_value import expected_value
from tillroll.operators.forecast import product_demand
from tillroll.plans import marketing

CASES = {
    "churn_rule_check": silences.CHURN_RULE_CHECK_SQL,
    "matched_returns": returns.MATCHED_RETURNS_SQL,
    "cross_sell_rules": baskets.CROSS_SELL_RULES_SQL,
    "customer_offers": baskets.CUSTOMER_OFFERS_SQL,
    "segment_migration": migration.SEGMENT_MIGRATION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    compare(getattr(marketing, name)(spark, tables), CASES[name], tables)


def _lines(spark, rows):
    schema = "invoice_no string, stock_code string, customer_id long, quantity long, invoice_ts timestamp_ntz, sales double"
    return spark.createDataFrame([(*r, 1.0)[:6] for r in rows], schema)


def test_returns_find_the_latest_earlier_purchase(spark):
    at = lambda day, hour=0: dt.datetime(2011, 1, day, hour)
    rows = [
        ("2", "A", 1, 5, at(1)), ("1", "A", 1, 5, at(1)), ("1", "A", 1, 5, at(1)), ("3", "A", 1, 5, at(3, 9)),
        ("C1", "A", 1, -1, at(1)),  # bought at the same time, in two orders
        ("C2", "A", 1, -1, at(3, 8)), ("C2", "A", 1, -1, at(3, 8)),  # earlier on the day of the next purchase, and repeated
        ("C3", "A", 1, 0, at(9)), ("C4", "A", 2, -1, at(9)), ("C5", "a", 1, -1, at(9)), ("C6", "A", None, -1, at(9)),
        ("C7", "B", 1, -1, at(1)), ("4", "B", 1, 1, at(2)),  # bought only later
    ]
    got = sorted((r["invoice_no"], r["purchase_invoice_no"], r["days_to_return"]) for r in returns.matched_returns(_lines(spark, rows)).collect())
    assert got == [("C1", "1", 0), ("C2", "1", 2), ("C2", "1", 2), ("C3", "3", 5), ("C4", None, None), ("C5", None, None), ("C7", None, None)]


def test_pairs_in_exactly_one_percent_of_orders_are_rules(spark):
    now = dt.datetime(2011, 1, 1)
    rows = [(str(k), "X", 1, 1, now) for k in range(200)]
    rows += [("0", "A", 1, 1, now), ("1", "A", 1, 1, now), ("1", "A", 1, 9, now), ("2", "B", 1, 1, now)]
    got = {tuple(r) for r in baskets.cross_sell_rules(_lines(spark, rows)).collect()}
    assert got == {("A", "X", 2, 0.01, 1.0, 1.0), ("X", "A", 2, 0.01, 0.01, 1.0)}
    assert baskets.cross_sell_rules(_lines(spark, rows).limit(0)).collect() == []


def test_months_without_lines_have_a_snapshot(spark):
    rows = [("1", "A", 1, 1, dt.datetime(2020, 1, 5), 10.0), ("2", "A", 2, 1, dt.datetime(2020, 1, 31), 90.0), ("3", "A", 3, 1, dt.datetime(2020, 8, 1), 50.0)]
    got = {(r["month"].month, *tuple(r)[1:]) for r in migration.segment_migration(_lines(spark, rows)).collect()}
    still = {(m, a, "Active", a, "Active", 1) for m in range(2, 8) for a in ("High-Value", "Standard")}
    assert got == still | {
        (1, None, None, "Standard", "Active", 1), (1, None, None, "High-Value", "Active", 1), (8, None, None, "Standard", "Active", 1),
        (8, "Standard", "Active", "Standard", "Churned", 1), (8, "High-Value", "Active", "High-Value", "Churned", 1),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_period_and_nothing(spark, sf):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    lines = marketing._strict(spark, tables)
    end = lines.agg(F.max("invoice_ts")).first()[0] + dt.timedelta(days=1)
    before = lines.where((F.col("invoice_ts") < F.lit(end - dt.timedelta(days=28)).cast("timestamp_ntz")) & (F.col("invoice_ts") >= F.lit(end - dt.timedelta(days=56)).cast("timestamp_ntz")))
    last = {r[0]: r[1] for r in before.groupBy("stock_code").agg(F.sum("quantity")).collect()}
    rows = marketing.product_demand_forecast(spark, tables).collect()
    assert len(rows) == lines.select("stock_code").distinct().count()
    assert all(r["next_units"] >= 0 and r["test_units"] >= 0 for r in rows)
    error = sum(abs(r["test_units"] - r["actual_units"]) for r in rows)
    assert error < sum(abs(last.get(r["stock_code"], 0) - r["actual_units"]) for r in rows)
    assert error < 0.9 * sum(r["actual_units"] for r in rows)


def test_forecast_foresees_a_yearly_peak_and_uses_no_later_lines(spark):
    start, period = dt.datetime(2009, 1, 1), dt.timedelta(days=28)
    sold = lambda k: 40 if k % 13 == 12 else 10  # every thirteenth period is a peak
    rows = [(str(k), code, 1, sold(k) * n, start + k * period + dt.timedelta(days=27)) for k in range(38) for code, n in (("A", 1), ("B", 5))]
    got = {r["stock_code"]: r for r in product_demand(_lines(spark, rows)).collect()}
    assert got["A"]["next_units"] == 40 and got["B"]["next_units"] == 200
    assert got["A"]["test_units"] == 10 == got["A"]["actual_units"]
    assert product_demand(_lines(spark, rows).limit(0)).collect() == []


def test_silences_between_purchases_and_until_the_end(spark):
    at = lambda day, hour: dt.datetime(2011, 1, day, hour)
    rows = [("1", "A", 1, 1, at(1, 9)), ("2", "A", 1, 1, at(1, 20)), ("3", "A", 1, 1, at(4, 20)), ("3", "A", 1, 1, at(4, 20)), ("4", "A", 2, 1, at(3, 21)), ("5", "A", 3, 1, at(5, 20))]
    # customer 1: three days, then two until the end; customer 2: two whole days until the end; customer 3: one
    got = [tuple(r) for r in silences.returns_after_silence(_lines(spark, rows)).orderBy("days").collect()]
    assert got == [(1, 3, 1, 2, 1 / 3), (2, 1, 1, 1, 1.0)]
    assert silences.returns_after_silence(_lines(spark, rows[-1:])).collect() == []
    assert silences.returns_after_silence(_lines(spark, rows).limit(0)).collect() == []


def test_sequences_equal_enumeration(spark):
    rng, start = random.Random(5), dt.datetime(2011, 1, 1)
    rows = [(f"{c}-{o}", rng.choice("AABC"), c, 1, start + dt.timedelta(days=rng.randrange(6))) for c in range(20) for o in range(6) for _ in range(2)]
    rows += rows[:10]
    orders = {}
    for invoice, code, customer, _, at in rows:
        first, codes = orders.setdefault(customer, {}).get(invoice, (at, frozenset()))
        orders[customer][invoice] = (min(at, first), codes | {code})

    def holds(of, sequence):
        end = dt.datetime.min
        for code in sequence:
            end = min((at for at, codes in of.values() if at > end and code in codes), default=None)
            if end is None:
                return False
        return True

    count = {s: sum(holds(of, s) for of in orders.values()) for n in range(1, 7) for s in product("ABC", repeat=n)}
    wanted = {s: (n, n / 20, n / count[s[:-1]]) for s, n in count.items() if len(s) > 1 and n * 100 >= 20 * 25}
    got = {tuple(r["sequence"]): tuple(r)[1:] for r in sequences.purchase_sequences(_lines(spark, rows), 25).collect()}
    assert got == wanted and max(map(len, got)) > 2 and any(n == 5 for n, *_ in wanted.values())
    assert sequences.purchase_sequences(_lines(spark, rows).limit(0)).collect() == []


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_expected_value_beats_the_daily_average_and_nothing(spark, sf):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    lines = marketing._strict(spark, tables)
    end = lines.agg(F.max("invoice_ts")).first()[0] + dt.timedelta(days=1)
    cutoff = F.lit(end - dt.timedelta(days=90)).cast("timestamp_ntz")
    past = lines.where(F.col("invoice_ts") < cutoff).groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("orders"), F.sum("sales").alias("value"), F.min("invoice_ts").alias("first"))
    usual = {r["customer_id"]: (r, max(30, (end - r["first"]) / dt.timedelta(days=1) - 90)) for r in past.collect()}
    later = {r[0]: r for r in lines.where(F.col("invoice_ts") >= cutoff).groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("orders"), F.sum("sales").alias("value")).collect()}
    rows = marketing.expected_customer_value(spark, tables).collect()
    assert len(rows) == lines.select("customer_id").distinct().count()
    assert all(0 <= r[c] < float("inf") for r in rows for c in ("next_orders", "next_value"))
    tested = [r for r in rows if r["test_orders"] is not None]
    assert {r["customer_id"] for r in tested} == set(usual) and len(tested) >= 500
    for what in ("orders", "value"):
        assert all(r[f"actual_{what}"] == pytest.approx(later[r["customer_id"]][what] if r["customer_id"] in later else 0) for r in rows)
        error = lambda forecast: sum((forecast(r) ** 0.5 - r[f"actual_{what}"] ** 0.5) ** 2 for r in tested)
        made = error(lambda r: r[f"test_{what}"])
        assert made < 0.8 * error(lambda r: 0.0)
        assert made < 0.8 * error(lambda r: 90 * usual[r["customer_id"]][0][what] / usual[r["customer_id"]][1])


def test_expected_value_of_short_histories(spark):
    now = dt.datetime(2011, 6, 1)
    rows = [("1", "A", 1, 1, now, 10.0), ("2", "A", 1, 1, now - dt.timedelta(days=89), 10.0), ("3", "A", 2, 1, now - dt.timedelta(days=89, seconds=1), 10.0)]
    got = {r["customer_id"]: r for r in expected_value(_lines(spark, rows)).collect()}
    assert got[1]["actual_orders"] == 2 and got[1]["test_orders"] is None and got[1]["next_orders"] > got[2]["next_orders"] > 0
    assert got[2]["actual_orders"] == 0 and got[2]["test_orders"] > 0 and got[2]["test_value"] > 0
    assert expected_value(_lines(spark, rows).limit(0)).collect() == []
