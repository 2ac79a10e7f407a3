import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours
from tillroll.llm.neighbours import fit_hash, nearest_neighbours


def by_hand(rows, k):
    """All pairs, best first, ties to the smaller id."""
    keep = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    return {i: sorted((-(v * w).sum(), j) for j, w in keep if j != i)[:k] for i, v in keep if i % 20 == 0}


def search(frame, k=20):
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_recall_on_vectors_of_equal_and_of_different_length(spark, scale):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)) * np.exp(scale * rng.normal(size=(3000, 1)) / 2)
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    want, got = by_hand(rows, 10), search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 10)
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    assert np.mean([len({j for _, j in want[q]} & {j for _, j in got[q]}) / 10 for q in want]) >= 0.9


def test_many_buckets_keep_the_planned_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 0.01)  # as many buckets as for hundreds of millions of rows
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(rng.normal(size=(2000, 16)))
    plan = fit_hash(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id long, vector array<double>"), 10)
    sideways = rng.normal(size=(200, 16))
    sideways = unit(sideways - (sideways * x[:200]).sum(axis=1, keepdims=True) * x[:200])
    angle = 2 * np.arcsin(plan.reach / plan.norm / 2)
    near = (np.cos(angle) * x[:200] + np.sin(angle) * sideways) * plan.norm * (1 - 1e-9)  # each at the planned distance
    met = [any(plan.buckets(t, n[None])[0] in plan.probes(t, q) for t in range(plan.tables)) for q, n in zip(x, near)]
    assert np.mean(met) >= 0.9


def test_crowded_buckets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 40)
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(600, 8)), 3 + 0.1 * rng.normal(size=(1500, 8))])  # most vectors share a bucket
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    want, got = by_hand(rows, 5), search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    assert np.mean([len({j for _, j in want[q]} & {j for _, j in got[q]}) / 5 for q in want]) >= 0.9


def test_a_longer_vector_takes_no_part(spark):
    rows = [(k, [float(k), 1.0]) for k in range(1, 45)] + [(60, [1.0, 2.0, 3.0])]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 3)
    assert {q: [j for _, j in near] for q, near in got.items()} == {20: [44, 43, 42], 40: [44, 43, 42]}


def test_recall_on_the_embeddings_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    want, got = by_hand([(r["vec_id"], r["embedding"]) for r in table.collect()], 20), search(table)
    assert np.mean([len({j for _, j in want[q]} & {j for _, j in got[q]}) / 20 for q in want]) >= 0.9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0, 1.0]), (2, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("extra"))
    assert search(frame) == {0: [(-1.0, 2), (-1.0, 3), (0.0, 20)], 20: [(-1.0, 2), (-1.0, 3), (0.0, 0)]}
    assert search(frame.limit(0)) == {} == search(frame.where("vec_id = 0"))
