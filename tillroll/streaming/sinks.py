"""Idempotent table sinks for ``foreachBatch``.

A micro-batch can run again after a failure with the same batch id. All
sinks key their output by that id and overwrite it, so a replayed batch
replaces its earlier attempt and nothing is counted twice.

A job can also keep its state in its sink: ``before`` gives what the batches
before a given one wrote, which a replayed batch finds unchanged. Such state
lies in files, so it needs no memory between batches, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table rewritten whole by each batch, as folder ``v=<batch id>``; readers take the newest."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        versions = spark.read.parquet(self.path)
        newest = versions.agg(F.max("v")).scalar()
        return versions.where(F.col("v") == newest).drop("v")


class BatchPartitionedTable:
    """An append-only table with one folder ``batch=<batch id>`` per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Rows of the batches before ``batch_id``; None for the first batch."""
        return spark.read.parquet(self.path).where(F.col("batch") < batch_id).drop("batch") if batch_id else None


class UpdateLog:
    """Keyed rows written in update mode: each batch appends only its changed rows.

    A batch's rows go to folder ``batch=<batch id>`` (overwritten if the
    batch runs again). Readers take, for every key, the row of the newest
    batch, so a write costs the changed rows only, not the whole table.
    """

    def __init__(self, path: str, key: str):
        self.path = path.rstrip("/")
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._newest(spark.read.parquet(self.path))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows as they were before ``batch_id``; None for the first batch."""
        return self._newest(spark.read.parquet(self.path).where(F.col("batch") < batch_id)) if batch_id else None

    def _newest(self, log: DataFrame) -> DataFrame:
        cols = [c for c in log.columns if c not in (self.key, "batch")]
        newest = log.groupBy(self.key).agg(F.max_by(F.struct(*cols), "batch").alias("_row"))
        return newest.select(self.key, *[F.col(f"_row.{c}").alias(c) for c in cols])
