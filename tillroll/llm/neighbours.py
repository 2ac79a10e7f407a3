"""Nearest neighbours by inner product with multi-probe p-stable hashing.

A vector's bucket is the rounded-down position of its projections on random
Gaussian directions. A query visits its own bucket and perturbed ones around
it, those first in which a near neighbour lies with the highest probability,
until the chance to meet it over all tables reaches the wanted recall.
Candidates of all tables are merged and ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

TABLES = 2
#: Vectors compared at a time; buckets with more are split into parts of about this size.
PART = 16_384
#: Chance to meet a neighbour as far as the last wanted one, over all tables.
RECALL = 0.97
#: Hash functions of a table at most. All are perturbed, and the ways to do so multiply with each; buckets that grow with the rows are split into parts.
FUNCTIONS = 6
#: Vectors and queries from which the distance of the last wanted neighbour is measured.
SAMPLE, SAMPLE_QUERIES = 20_000, 200
SEED = 11

def _normal(x: np.ndarray) -> np.ndarray:
    """Distribution function of the standard normal, to 1e-7 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return np.where(x >= 0, 1 - tail, tail)


class StableHash:
    """Buckets of vectors, and for a query the buckets to visit in order of success.

    Inner products become distances by one more component, which brings every
    vector to the length ``norm`` of the longest; a query has 0 there.
    ``reach`` is the distance of the farthest neighbour to find.
    """

    def __init__(self, size: int, functions: int, norm: float, reach: float, tables: int = TABLES, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.norm, self.reach, self.width, self.tables = norm, reach, reach, tables
        self.directions = rng.normal(size=(tables, size + 1, functions))
        self.shift = rng.uniform(0, self.width, (tables, 1, functions))
        self.moves = np.array(list(product(range(-3, 4), repeat=functions)), np.int64)
        self.wanted = 1 - (1 - RECALL) ** (1 / tables)

    def _positions(self, table: int, x: np.ndarray) -> np.ndarray:
        return (x @ self.directions[table] + self.shift[table]) / self.width

    @staticmethod
    def _code(cells: np.ndarray) -> np.ndarray:
        code = np.zeros(cells.shape[:-1], np.int64)
        for k in range(cells.shape[-1]):
            code = code * 1_000_003 + cells[..., k]
        return code

    def buckets(self, table: int, x: np.ndarray) -> np.ndarray:
        """The bucket of each row of ``x`` in ``table``."""
        more = np.sqrt(np.maximum(self.norm**2 - (x * x).sum(axis=1), 0))
        return self._code(np.floor(self._positions(table, np.column_stack([x, more]))).astype(np.int64))

    def probes(self, table: int, q: np.ndarray) -> np.ndarray:
        """Buckets to visit for one query, the likeliest first."""
        at = self._positions(table, np.append(q / np.linalg.norm(q) * self.norm, 0.0)[None])[0]
        own = np.floor(at).astype(np.int64)
        low = own + np.arange(-3, 4)[:, None] - at
        chance = _normal((low + 1) * self.width / self.reach) - _normal(low * self.width / self.reach)
        odds = np.prod(chance[self.moves + 3, np.arange(len(own))], axis=1)
        order = np.argsort(-odds, kind="stable")
        enough = int(np.searchsorted(np.cumsum(odds[order]), self.wanted)) + 1
        return self._code(own + self.moves[order[:enough]])


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k nearest ids of each query and their scores, ties to the smaller id."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    for row, query, name in zip(rough, queries, query_ids):
        edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= edge - 1e-9 * max(1.0, abs(edge))) & (row > -np.inf)) if edge > -np.inf else np.flatnonzero(row > -np.inf)
        exact = (vectors[near] * query).sum(axis=1)  # the same sum for equal vectors, whatever lies around them
        best = np.lexsort((ids[near], -exact))[:k]
        yield int(name), ids[near][best], exact[best]


def fit_hash(vectors: DataFrame, k: int) -> StableHash:
    """Directions and widths for ``vectors`` (columns ``id``, ``vector``).

    The longest norm and the number of rows come from all vectors. Only the
    distance of the k-th neighbour is estimated, by brute force on a sample of
    at most ``SAMPLE`` vectors. It is that of the k-th among all, or farther.
    """
    rows, norm, size = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))), F.max(F.size("vector"))).first()
    share = min(1.0, SAMPLE / max(rows, 1))
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * SAMPLE).toPandas()
    x = np.stack(drawn["vector"].to_numpy())
    queries = x[:: max(1, len(x) // SAMPLE_QUERIES)]
    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True) * norm
    kth = min(len(x) - 1, max(1, math.ceil(k * len(x) / rows)))
    near = np.partition(queries @ x.T, -(kth + 1), axis=1)[:, -(kth + 1)]
    # a high quantile, since queries in thinly filled regions have farther neighbours
    reach = float(np.quantile(np.sqrt(np.maximum(2 * norm**2 - 2 * near, 1e-12)), 0.9)) or 1e-6
    functions = min(FUNCTIONS, max(1, round(math.log(max(rows / PART, 1)) / math.log(5))))
    return StableHash(size, functions, norm, max(reach, 1e-6 * norm))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row chosen by ``is_query``.

    Every other row is a candidate. Vectors that are null, zero, of another
    length than most, or that hold null or non-finite components take no part.
    Buckets and the queries that visit them are split into parts, so a crowded
    one is searched by many tasks, and each returns at most ``k`` rows for a query. A query
    that meets fewer than ``k`` candidates in its buckets is compared with all
    rows, in blocks. Returns ``query_id``, ``rank`` from 1, ``key``, ``score``.
    """
    sound = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(sound & F.col("id").isNotNull())
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if usual is None or usual["count"] < 2:
        return empty
    rows = stored(rows.where(F.size("vector") == usual["size"]), "vectors")
    plan = fit_hash(rows, k)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["vector"].to_numpy())
                for table in range(plan.tables):
                    yield pd.DataFrame({"id": b["id"], "vector": b["vector"], "home": table, "bucket": plan.buckets(table, x)})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, q in zip(b["id"], b["vector"]):
                for table in range(plan.tables):
                    yield pd.DataFrame({"bucket": plan.probes(table, q)}).assign(id=name, home=table)[["id", "home", "bucket"]]

    filed = stored(rows.select("id", "vector").mapInPandas(index, "id long, vector array<double>, home int, bucket long"), "buckets")
    asked = rows.where("asks").select("id", "vector")
    visits = stored(asked.mapInPandas(visit, "id long, home int, bucket long"), "visits")
    share = lambda rows, name: rows.groupBy("home", "bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    parts = stored(share(filed, "parts").join(share(visits, "turns"), ["home", "bucket"]), "bucket-sizes")
    of, each = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    visits = visits.join(parts, ["home", "bucket"]).withColumn("turn", of("turns")).withColumn("part", each("parts"))
    visits = visits.join(asked, "id").select("id", "vector", "home", "bucket", "part", "turn")
    held = filed.join(parts, ["home", "bucket"]).withColumn("part", of("parts")).withColumn("turn", each("turns"))
    found = _compare(held, visits, ["home", "bucket", "part", "turn"], k)
    best = stored(_best(found, k), "neighbours")

    total = rows.count()
    met = best.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("id"))
    few = stored(asked.join(met, "id", "left_anti"), "few-neighbours")
    if few.isEmpty():
        return best.withColumnRenamed("id", key)
    counts = {"part": max(1, total // PART), "turn": max(1, few.count() // PART)}
    at, every = lambda n: F.pmod(F.xxhash64("id"), F.lit(counts[n])).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(counts[n] - 1)))
    everywhere = few.withColumn("turn", at("turn")).withColumn("part", every("part"))
    rest = _best(_compare(rows.withColumn("part", at("part")).withColumn("turn", every("turn")), everywhere, ["part", "turn"], k), k)
    return best.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(rest).withColumnRenamed("id", key)


def _compare(held: DataFrame, asked: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best candidates of each query within each group of ``keys``, as one row."""

    def within(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(queries):
            x, ids = np.stack(candidates["vector"].to_numpy()), candidates["id"].to_numpy()
            for j in range(0, len(queries), 512):
                part = queries.iloc[j : j + 512]
                found += _nearest(ids, x, part["id"].to_numpy(), np.stack(part["vector"].to_numpy()), k)
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"]).astype({"query_id": "int64"})

    both = held.select(*keys, "id", "vector").groupBy(*keys).cogroup(asked.select(*keys, "id", "vector").groupBy(*keys))
    return both.applyInPandas(within, "query_id long, ids array<long>, scores array<double>")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Merge the candidates of all tables: each once, best first."""
    pairs = F.zip_with("scores", "ids", lambda score, id_: F.struct((-score).alias("far"), id_.alias("id")))
    order = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list(pairs)))), 1, k)
    merged = found.groupBy("query_id").agg(order.alias("near")).select("query_id", F.posexplode("near").alias("at", "near"))
    return merged.select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("id"), (-F.col("near.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
