"""Products that customers buy one after another, in separate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def purchase_sequences(lines: DataFrame, least_percent: int = 5) -> DataFrame:
    """Sequences of two or more products, of any length, that at least ``least_percent`` of all customers hold.

    A customer holds a sequence if orders of theirs, at strictly rising times,
    contain its products in turn. Sequences grow by one product at a time.
    Each customer keeps only the earliest time at which they completed a
    sequence: whatever can follow a later one can follow that too. A sequence
    is tried only if it is frequent without its first and without its last
    product. The frequent products are at most 20 times as many (for 5%) as a
    customer has on average, so their list can be broadcast.
    """
    orders = lines.groupBy("customer_id", "invoice_no").agg(F.min("invoice_ts").alias("at"), F.collect_set("stock_code").alias("codes"))
    bought = materialize(orders.select("customer_id", "at", F.explode("codes").alias("code")).groupBy("customer_id", "code").agg(F.sort_array(F.collect_set("at")).alias("times")))
    total = bought.select("customer_id").distinct().count()
    often = F.col("customers") * 100 >= F.lit(total * least_percent)

    def frequent(held: DataFrame) -> DataFrame:
        return materialize(held.groupBy("sequence").agg(F.count("*").alias("customers")).where(often))

    held = bought.select("customer_id", F.array("code").alias("sequence"), F.col("times")[0].alias("end"))
    known = frequent(held)
    bought = materialize(bought.join(F.broadcast(known.select(F.col("sequence")[0].alias("code"))), "code", "left_semi"))
    held, found = bought.select("customer_id", F.array("code").alias("sequence"), F.col("times")[0].alias("end")), []
    while not known.isEmpty():
        if found:
            inner = known.select("sequence", F.expr("slice(sequence, 2, size(sequence) - 1)").alias("_shared"))
            ends = known.select(F.expr("slice(sequence, 1, size(sequence) - 1)").alias("_shared"), F.element_at("sequence", -1).alias("code"))
            held = held.join(inner.join(ends, "_shared").drop("_shared"), "sequence").join(bought, ["customer_id", "code"])
        else:
            held = held.join(bought, "customer_id")
        later = F.array_min(F.filter("times", lambda t: t > F.col("end")))
        held = held.select("customer_id", F.concat("sequence", F.array("code")).alias("sequence"), later.alias("end")).where("end is not null")
        held = materialize(held)
        longer = frequent(held)
        before = known.select(F.col("sequence").alias("_before"), F.col("customers").alias("_held"))
        found.append(longer.withColumn("_before", F.expr("slice(sequence, 1, size(sequence) - 1)")).join(before, "_before").select(
            "sequence", "customers", (F.col("customers") / F.lit(total)).alias("support"), (F.col("customers") / F.col("_held")).alias("confidence")))
        known = longer
    if not found:
        return known.select("sequence", "customers", F.lit(0.0).alias("support"), F.lit(0.0).alias("confidence"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return rows
