"""Attach one row per key (a customer's labels) to many rows (its lines).

A plain shuffle join sends every line of a customer to one task. One account
can hold a large share of all lines, so hot keys are salted: the customer row
is copied once per salt and each of its lines picks a salt from a hash of the
line. Hot keys are those with more than ``rows_per_task`` rows, so a table of
10^12 lines has at most 500,000 of them, a few megabytes, and their list is
safe to broadcast. Salting is deterministic, so a recomputed task sends each
line to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000


def attach_by_key(facts: DataFrame, dims: DataFrame, key: str, weight: str,
                  rows_per_task: int = ROWS_PER_TASK, how: str = "left") -> DataFrame:
    """Join ``dims`` (unique ``key``; ``weight`` = number of fact rows per key) onto ``facts``.

    Returns the fact columns followed by the dim columns other than
    ``key`` and ``weight``; the row count of ``facts`` is unchanged for
    ``how='left'``.
    """
    hot = dims.where(F.col(weight) > F.lit(rows_per_task)).select(
        key, F.ceil(F.col(weight) / F.lit(rows_per_task)).cast("int").alias("_salts")
    )

    fact_cols = facts.columns
    salted_facts = facts.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.col("_salts"))
        ).cast("int"),
    ).drop("_salts")

    dim_cols = [c for c in dims.columns if c not in (key, weight)]
    salted_dims = dims.join(F.broadcast(hot), key, "left").select(
        key,
        *dim_cols,
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        ).alias("_salt"),
    )
    joined = salted_facts.join(salted_dims, [key, "_salt"], how)
    return joined.select(*fact_cols, *dim_cols)


def attach_segment(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Value job: add each clean line's customer segment and churn flag; the row count is unchanged.

    ``cust`` needs customer_id, segment, is_churned and lines (its line count).
    """
    return attach_by_key(tx, cust.select("customer_id", "segment", "is_churned", "lines"), "customer_id", "lines")


def attach_status(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Scoring job: add each clean line's customer value tier and status; the row count is unchanged."""
    return attach_by_key(tx, cust.select("customer_id", "value_tier", "status", "lines"), "customer_id", "lines")
