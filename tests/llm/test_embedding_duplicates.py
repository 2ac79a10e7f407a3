import os

import numpy as np
import pytest

from tillroll.llm import embedding_duplicates
from tillroll.llm.embedding_duplicates import near_duplicate_vectors


def by_hand(rows, cosine=0.95):
    """All pairs: links of each vector, and the smallest key that it reaches."""
    sound = {k: np.array(v, float) / np.linalg.norm(np.array(v, float)) for k, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {k: {j for j, w in sound.items() if j != k and len(w) == len(v) and v @ w >= cosine} for k, v in sound.items()}
    found = {}
    for start, _ in sorted(rows):
        open_ = [] if start in found else [start]
        while open_:
            k = open_.pop()
            if k not in found:
                found[k] = (len(near.get(k, ())), start, k == start)
                open_ += near.get(k, ())
    return found


def search(frame):
    return {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(frame).collect()}


def groups(rng, sizes, noise, d=24):
    """Random vectors with some copies of each, ``noise`` apart."""
    return np.concatenate([rng.normal(size=d) + noise * rng.normal(size=(n, d)) for n in sizes])


@pytest.mark.parametrize("part", [4096, 40])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_duplicates, "PART", part)  # the smaller size has the core of a group counted and its rest compared in parts
    rng = np.random.default_rng(5)
    x = np.concatenate([groups(rng, [300, 90], 0.12), groups(rng, [150], 0.22), groups(rng, [1, 2, 3] * 60, 0.1)])
    x[-5:] = x[0]  # exact copies
    x[-9:-5] = 3 * x[:4]  # the same directions
    rows = [(int(k), v.tolist()) for k, v in zip(rng.permutation(len(x)), x)]
    want, got = by_hand(rows), search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.keys() == want.keys()
    assert sum(got[k] == want[k] for k in want) >= 0.98 * len(want)
    assert all(got[k][0] <= want[k][0] for k in want)


def test_the_embeddings_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    assert search(table) == by_hand([(r["vec_id"], r["embedding"]) for r in table.collect()])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 0.0]), (2, [1e-200, 0.0]), (3, [1e200, 1e198]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (1, []), (10, [1.0]), (11, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS component", "'x' AS id")
    alone = {k: (0, k, True) for k in (1, 4, 5, 6, 7, 8, 10, 11)}
    assert search(frame) == alone | {9: (2, 2, False), 2: (2, 2, True), 3: (2, 2, False)}
    assert search(frame.limit(0)) == {}
    assert search(frame.union(frame).where("vec_id = 9")) == {9: (1, 9, True)}
