"""Exact quantiles, quantile bins and the global rank against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.labels import with_scores
from tillroll.operators.quantiles import exact_quantiles, quantile_bin, rank_bin, with_global_rank

PROBS = [0.0, 0.1, 0.2, 0.25, 0.5, 0.75, 0.8, 0.9, 1.0]


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DoubleType())]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rnd = random.Random(seed)
    # mixed signs, zeros, a hot value, tiny and huge magnitudes, and missing values
    values = [rnd.choice([0.0, -0.0, 42.0, 42.0, 42.0, rnd.uniform(-1e6, 1e6), rnd.expovariate(1e-3),
                          rnd.uniform(1e-9, 1e-6), float(rnd.randint(-5, 20))]) for _ in range(3000)]
    values += [None, float("nan"), None]
    got = exact_quantiles(_values(spark, values), "v", PROBS).first()
    clean = np.array([v for v in values if v is not None and v == v])
    assert got["n"] == len(clean)
    for i, q in enumerate(PROBS):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(clean, q)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_grouped_and_empty(spark):
    rows = [("a", float(v)) for v in range(10, 50, 10)] + [("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.8], ["t"], by=["g"]).collect()}
    assert got["a"]["t"] == pytest.approx(34.0)
    assert got["b"]["t"] == 5.0
    empty = exact_quantiles(df.where("v > 1000"), "v", [0.5], ["m"]).collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["m"] is None


def test_quantile_bins_are_not_ntile(spark):
    df = _values(spark, [float(v) for v in range(1, 8)])
    e = exact_quantiles(df, "v", [0, 0.2, 0.4, 0.6, 0.8, 1.0], [f"e{i}" for i in range(6)]).first()
    edges = [F.lit(e[f"e{i}"]) for i in range(6)]
    got = [r[0] for r in df.select(quantile_bin(F.col("v"), edges)).orderBy(F.col("v")).collect()]
    got = sorted(got)
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_rank_bin_matches_qcut_of_ranks(spark):
    import pandas as pd

    for n in [1, 2, 5, 7, 13, 100, 101]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "r")
        got = [r[0] for r in df.select(rank_bin(F.col("r"), F.lit(n))).orderBy(F.col("r")).collect()]
        if n >= 5:
            want = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5]).astype(int))
            assert got == want


def _scored(spark, recency, monetary, duplicates):
    rows = [(i + 1, r, 1, m) for i, (r, m) in enumerate(zip(recency, monetary))]
    cust = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double")
    return with_scores(cust, duplicates=duplicates, tier=False)


def test_repeated_edges_fail_or_go_low(spark):
    values = [1.0, 1.0, 1.0, 1.0, 2.0, 3.0]
    with pytest.raises(Exception, match="repeated"):
        _scored(spark, [1, 2, 3, 4, 5, 6], values, "raise").collect()
    kept = _scored(spark, [1, 2, 3, 4, 5, 6], values, "keep").orderBy("customer_id").collect()
    assert [r["m_score"] for r in kept] == [1, 1, 1, 1, 4, 5]


def test_global_rank_with_a_hot_value(spark):
    rnd = random.Random(7)
    # a third of all rows share one frequency, as a hot key would
    rows = [(cid, 1 if rnd.random() < 0.34 else rnd.randint(1, 40)) for cid in rnd.sample(range(10, 10**7), 4000)]
    rows += [(-5, 3), (0, 3)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long")
    got = {r["customer_id"]: r["rank"] for r in with_global_rank(df, "frequency", "customer_id").collect()}
    want = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert got == want
