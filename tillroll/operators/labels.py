"""Customer labels: top-20% value tier or segment, quintile RFM scores.

Thresholds and quintile edges are exact interpolated quantiles over all
customers (``quantiles.exact_quantiles``), computed once and attached to every
row as a scalar subquery. The frequency score bins each customer's global
ordinal rank, ties broken by customer id, so equal frequencies can score
differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles, quantile_bin, rank_bin, repeated_edges, with_global_rank

TOP_SHARE_QUANTILE = 0.8
QUINTILE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
EDGE_NAMES = ["e0", "e1", "e2", "e3", "e4", "e5"]

HIGH_VALUE, STANDARD = "High-Value", "Standard"
TOP_SEGMENT, STANDARD_SEGMENT = "Top 20% High-Value", "Standard Client"


def value_threshold(cust: DataFrame, column: str = "monetary", q: float = TOP_SHARE_QUANTILE) -> DataFrame:
    """One row: ``n`` customers and the exact interpolated q-quantile ``threshold`` of ``column``."""
    return exact_quantiles(cust, column, [q], ["threshold"])


def _threshold_scalar(cust: DataFrame, column: str, q: float) -> Column:
    return value_threshold(cust, column, q).select("threshold").scalar()


def with_value_tier(cust: DataFrame, q: float = TOP_SHARE_QUANTILE) -> DataFrame:
    """value_tier = 'High-Value' when monetary >= the q-quantile of monetary, else 'Standard'.

    A value equal to the threshold is high-value, so ties can put more than a
    fifth of customers in the top tier.
    """
    t = _threshold_scalar(cust, "monetary", q)
    return cust.withColumn("value_tier", F.when(F.col("monetary") >= t, HIGH_VALUE).otherwise(STANDARD))


def with_segment(cust: DataFrame, q: float = TOP_SHARE_QUANTILE) -> DataFrame:
    """segment = 'Top 20% High-Value' when customer_ltv >= its q-quantile, else 'Standard Client'."""
    t = _threshold_scalar(cust, "customer_ltv", q)
    return cust.withColumn("segment", F.when(F.col("customer_ltv") >= t, TOP_SEGMENT).otherwise(STANDARD_SEGMENT))


def score_edges(cust: DataFrame) -> DataFrame:
    """Quintile edges of recency and monetary in one pass set: one row per metric.

    Both columns are unpivoted into (metric, value) so one grouped radix
    select serves both; the 0.8 monetary edge doubles as the value threshold.
    """
    long = cust.selectExpr(
        "stack(2, 'recency', CAST(recency AS DOUBLE), 'monetary', CAST(monetary AS DOUBLE)) AS (metric, value)"
    )
    return exact_quantiles(long, "value", QUINTILE_PROBS, EDGE_NAMES, by=["metric"])


def with_scores(cust: DataFrame, duplicates: str = "raise", tier: bool = True) -> DataFrame:
    """Add r_score, f_score, m_score (1..5) and, when ``tier``, value_tier.

    r_score = 6 - bin(recency), so the most recent get 5; m_score =
    bin(monetary); f_score = bin of the rank by (frequency, customer_id).
    With ``duplicates='raise'`` a repeated recency or monetary edge fails the
    job; with ``'keep'`` tied values go to the lowest bin they reach.
    """
    if duplicates not in ("raise", "keep"):
        raise ValueError("duplicates must be 'raise' or 'keep'")
    edges = score_edges(cust)
    packed = edges.agg(
        *[F.max(F.when(F.col("metric") == "recency", F.col(e))).alias(f"r_{e}") for e in EDGE_NAMES],
        *[F.max(F.when(F.col("metric") == "monetary", F.col(e))).alias(f"m_{e}") for e in EDGE_NAMES],
        F.max("n").alias("n"),
    ).select(F.struct("*").alias("s")).scalar()
    # the edges enter the plan once, as a column, and every row reads its fields
    r_edges = [F.col(f"_edges.r_{e}") for e in EDGE_NAMES]
    m_edges = [F.col(f"_edges.m_{e}") for e in EDGE_NAMES]
    n = F.col("_edges.n")

    out = with_global_rank(cust, "frequency", "customer_id", out="_freq_rank").withColumn("_edges", packed)
    r_bin = quantile_bin(F.col("recency").cast("double"), r_edges)
    m_bin = quantile_bin(F.col("monetary").cast("double"), m_edges)
    r_score = (F.lit(6) - r_bin).cast("int")
    m_score = m_bin
    if duplicates == "raise":
        # a filter is never pruned, so the job fails whichever columns are asked for
        out = out.where(
            F.when(repeated_edges(r_edges), F.raise_error(F.lit("repeated recency quintile edges; use duplicates='keep'")).cast("boolean"))
            .when(repeated_edges(m_edges), F.raise_error(F.lit("repeated monetary quintile edges; use duplicates='keep'")).cast("boolean"))
            .otherwise(True)
        )
    out = (
        out.withColumn("r_score", r_score)
        .withColumn("f_score", rank_bin(F.col("_freq_rank"), n))
        .withColumn("m_score", m_score)
        .drop("_freq_rank")
    )
    if tier:
        out = out.withColumn("value_tier", F.when(F.col("monetary") >= m_edges[4], HIGH_VALUE).otherwise(STANDARD))
    return out.drop("_edges")


def recency_score(cust: DataFrame) -> DataFrame:
    """r_score only: reversed recency quintile, the most recent get 5."""
    return with_scores(cust, tier=False).drop("f_score", "m_score")


def frequency_score(cust: DataFrame) -> DataFrame:
    """f_score only: quintile of the rank by (frequency, customer_id)."""
    return with_scores(cust, duplicates="keep", tier=False).drop("r_score", "m_score")


def monetary_score(cust: DataFrame) -> DataFrame:
    """m_score only: monetary quintile, the biggest spenders get 5."""
    return with_scores(cust, tier=False).drop("r_score", "f_score")
