"""Near-duplicate embeddings by cosine, found in sorted passes.

Each pass hashes every vector with a few random hashes, sorts the vectors by
the hashes written one after the other, and compares each with the next ones
in that order. Close vectors share their first hashes and so come to lie near
each other in most passes. The verified pairs of all passes join vectors into
components. A window misses links inside groups larger than itself, so the
links of a vector are counted within its whole component at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import connected_components, read_table, stored

#: Vectors after each one in the sorted order that it is compared with.
WINDOW = 64
#: Random directions of a hash, whose value is the direction nearest to the vector or to its opposite; hashes of a sort key.
DIRECTIONS, HASHES = 32, 5
#: Chance that no pass brings a pair at the smallest cosine together.
MISSED = 0.01
#: Vectors that are compared with each other at a time within components.
PART = 4096
SEED = 23


def passes_for(rows: int) -> int:
    """Passes after which a pair with a cosine of 0.95 is missed with a chance of ``MISSED``.

    In one pass such a pair comes within the window with a chance that falls
    with the eighth root of the rows: 0.4 was measured for 100,000 random vectors.
    """
    near = min(0.95, (WINDOW / max(rows, 1)) ** 0.125)
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - near)))


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # very large or small components would overflow when squared
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sort_codes(x: np.ndarray, turn: int) -> np.ndarray:
    """Sort keys of unit vectors in one pass: the hashes as the digits of a number."""
    rng, codes = np.random.default_rng([SEED, turn, x.shape[1]]), np.zeros(len(x), np.int64)
    for _ in range(HASHES):
        along = x @ rng.normal(size=(x.shape[1], DIRECTIONS))
        nearest = np.abs(along).argmax(axis=1)
        codes = codes * 2 * DIRECTIONS + 2 * nearest + (along[np.arange(len(x)), nearest] > 0)
    return codes


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _window_pairs(x: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at most ``WINDOW`` apart whose cosine is high enough."""
    found = []
    for k in range(0, len(x), 256):
        a, b = np.nonzero(x[k : k + 256] @ x[k : k + 256 + WINDOW].T >= cosine)
        near = (b > a) & (b <= a + WINDOW)
        found.append((a[near] + k, b[near] + k))
    return tuple(map(np.concatenate, zip(*found)))


def pass_links(classes: DataFrame, cosine: float, passes: int) -> DataFrame:
    """Links ``a``, ``b`` that join all vectors found to be close in any pass (columns ``id``, ``vector``)."""
    kind = classes.schema["vector"].dataType.elementType.simpleString()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                x = _unit(rows["vector"])
                for turn in range(passes):
                    yield pd.DataFrame({"turn": turn, "size": size, "code": _sort_codes(x, turn), "id": rows["id"].to_numpy(), "vector": rows["vector"].to_numpy()})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, ids, x = None, np.zeros(0, np.int64), None
        for batch in batches:
            for key, rows in batch.groupby(["turn", "size"], sort=False):
                new = _unit(rows["vector"])
                old = slice(-WINDOW, None) if key == last else slice(0, 0)
                ids, x = np.concatenate([ids[old], rows["id"].to_numpy()]), new if key != last else np.concatenate([x[old], new])
                root, last = _roots(len(x), *_window_pairs(x, cosine)), key
                moved = np.flatnonzero(root != np.arange(len(x)))
                yield pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]})

    order = ["turn", "size", "code", "id"]  # with the id, vectors of equal hashes need not share a task
    coded = classes.select("id", "vector").mapInPandas(code, f"turn int, size int, code long, id long, vector array<{kind}>")
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def _counts(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Rows linked with each one on the left, and with those on the right that are in a core and so never on the left."""
    left, right = rows[rows["side"] != "right"], rows[rows["side"] != "left"]
    if not len(left) or not len(right):
        return pd.DataFrame({"id": np.zeros(0, np.int64), "linked": np.zeros(0, np.int64)})
    x, y = _unit(left["vector"]), _unit(right["vector"])
    (a, own, n), (b, other, m) = ((t["id"].to_numpy(), t["component"].to_numpy(), t["copies"].to_numpy()) for t in (left, right))
    there, back = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    for k in range(0, len(x), 512):
        s = slice(k, k + 512)
        close = (x[s] @ y.T >= cosine) & (own[s, None] == other) & (a[s, None] != b)
        there[s] = close @ m
        back += n[s] @ close
    core = right["core"].to_numpy()
    return pd.DataFrame({"id": np.concatenate([a, b[core]]), "linked": np.concatenate([there, back[core]])})


def links_within(members: DataFrame, cosine: float) -> DataFrame:
    """Number of rows linked with each member of a component: ``id``, ``linked``.

    ``members`` has ``id``, ``component``, ``vector`` and ``copies``, the rows
    that a member stands for. Small components share a task and are compared
    in full. Of a large one, all members within half the allowed angle of its
    centre are linked with each other, so they are counted, not compared; the
    others are compared with the whole component, part by part.
    """
    half = math.acos(cosine) / 2 - 1e-6
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = stored(members.join(sizes, "component"), "members")
    large = members.where(F.col("size") > PART)
    # any centre gives the same counts; about 64 members make a good one
    middle = large.where(F.pmod(F.xxhash64("id"), F.floor(F.col("size") / 64)) == 0).groupBy("component").agg(F.collect_list("vector").alias("some"))

    @F.pandas_udf("boolean")
    def in_core(vectors: pd.Series, some: pd.Series) -> pd.Series:
        return pd.Series([s is not None and float(_unit([v])[0] @ _unit([_unit(s).mean(axis=0)])[0]) > math.cos(half) for v, s in zip(vectors, some)], dtype=bool)

    large = stored(large.join(middle, "component", "left").select("component", "id", "vector", "copies", "size", in_core("vector", "some").alias("core")), "large-components")
    cores = large.groupBy("component").agg(F.sum(F.when(F.col("core"), F.col("copies"))).alias("together"), F.count_if(~F.col("core")).alias("outside"))
    large = large.join(cores, "component")
    counted = large.where("core").select("id", (F.col("together") - F.col("copies")).alias("linked"))

    part = lambda rows: F.pmod(F.xxhash64("id"), F.ceil(rows / PART)).cast("int")
    each = lambda rows: F.explode(F.sequence(F.lit(0), F.ceil(rows / PART).cast("int") - 1))
    columns = ["block", "i", "j", "side", "id", "component", "vector", "copies", "core"]
    spread = large.where("outside > 0").withColumn("block", F.col("component"))
    left = spread.where(~F.col("core")).withColumn("i", part(F.col("outside"))).withColumn("j", each(F.col("size"))).withColumn("side", F.lit("left")).select(columns)
    right = spread.withColumn("j", part(F.col("size"))).withColumn("i", each(F.col("outside"))).withColumn("side", F.lit("right")).select(columns)

    small = members.where(F.col("size") <= PART)
    blocks = max(1, 2 * small.count() // PART)
    small = small.withColumns({"block": F.pmod(F.xxhash64("component"), F.lit(blocks)), "i": F.lit(-1), "j": F.size("vector"), "side": F.lit("both"), "core": F.lit(False)}).select(columns)
    compared = left.union(right).union(small).groupBy("block", "i", "j").applyInPandas(lambda rows: _counts(rows, cosine), "id long, linked long")
    return counted.union(compared).groupBy("id").agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, passes: int | None = None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and name each one's component.

    Returns ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links) and ``kept`` (true
    for that one) for each row. Equal vectors are compared once and linked
    with each other. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths
    not with each other. Without ``passes`` their number follows from the rows.
    """
    v = F.col("vector")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    same = rows.select("id", "sound", F.xxhash64("vector").alias("_a"), F.xxhash64(F.lit(1), "vector").alias("_b"))
    classes = stored(rows.where("sound").groupBy(F.xxhash64("vector").alias("_a"), F.xxhash64(F.lit(1), "vector").alias("_b")).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vector-classes")
    links = stored(pass_links(classes, cosine, passes or passes_for(classes.count())), "vector-links")
    components = stored(connected_components(links), "vector-components").withColumnRenamed("node", "id")
    linked = links_within(classes.select("id", "copies", "vector").join(components, "id"), cosine)
    named = classes.select("_a", "_b", "id", "copies").join(components, "id", "left").join(linked, "id", "left").select(
        "_a", "_b", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = same.where("sound").join(named, ["_a", "_b"]).select("id", "n_links", "component_id")
    alone = same.where(~F.col("sound")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's near duplicates at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
