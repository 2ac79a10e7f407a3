"""Helpers that several corpus operators share: stored tables, positions, components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize, scratch_path

#: Rows with texts that are handed on at a time, and bytes of a Parquet row group of them.
TEXT_ROWS, ROW_GROUP = 500, 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint the table is compressed and columnar, so wide
    intermediate results (token ids, texts) cost little disk and later steps
    read only the columns they use. It survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to pass wide rows on in small portions.

    Texts vary from a word to a book. Python gets ``TEXT_ROWS`` rows at a
    time; with the default of 10,000 a worker needs more than twice the
    memory, for no gain in speed. Parquet is read in as small batches and
    written in row groups of ``ROW_GROUP`` bytes, since each task holds a
    whole one in memory.
    """
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)
    conf.set("spark.sql.parquet.columnarReaderBatchSize", TEXT_ROWS)
    conf.set("parquet.block.size", ROW_GROUP)
    return docs


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def bucket_count(rows: int, per_root: int = 16) -> int:
    """Buckets for :func:`with_position`: both their number and their size grow with the root of the rows."""
    return max(1, math.isqrt(max(rows, 0)) // per_root)


def with_position(df: DataFrame, groups: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group gaplessly from 0 without bringing a group into one task.

    Rows are ordered by ``bucket`` and then by ``order``. Only rows that share
    group and bucket are sorted together; a window over the bucket counts
    gives each bucket its offset. ``df`` must be a stored table, since it is
    read twice, and ``order`` must be free of ties for a stable result.
    """
    keys = [*groups, "_bucket"]
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *(F.col(k).alias(f"_o_{k}") for k in keys), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        dealt.withColumn("_within", within)
        .join(offsets, same)
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_before", *(f"_o_{k}" for k in keys))
    )


def with_global_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows gaplessly from 0 in ``order``, spread over as many tasks as the rows fill.

    Rows are dealt out by ranges of ``order`` and sorted within them; the
    number of rows in the ranges before gives each range its offset. That
    list has one row for each task, so it can be broadcast.
    """
    sorted_ = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", 33)  # the upper bits number the task, the others its rows
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sorted_.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return sorted_.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    ).drop("_part", "_before", "_at")


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. The edges
    never outnumber the input, a path of n nodes collapses in a number of
    steps that grows with log(n), and each step is one join and two
    aggregations. Minima are stored before they are joined, so Spark can split
    a node that holds many edges. Returns ``node`` and ``component`` for every
    node that has an edge to another one.
    """
    now, seen = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    for _ in range(rounds):
        for larger in (True, False):
            near = now.union(now.select("b", "a")) if larger else now
            least = materialize(near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")))
            joined = near.join(least, "a")
            moved = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            if not larger:
                moved = moved.union(least.select("a", F.col("least").alias("b")))
            now = materialize(moved.where("a <> b").distinct())
        mark = now.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = mark
    raise RuntimeError(f"components did not settle in {rounds} rounds")
