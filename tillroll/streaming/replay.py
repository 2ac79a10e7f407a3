"""Replaying a stored table as an arriving stream.

A file stream source picks up files in the order they were written. To
backfill or rehearse a streaming job from a table of past arrivals, the rows
are landed in a folder one arrival period (``chunk_days``) at a time, oldest
first. Each period is written by an ordinary parallel write, and the job runs
until it has taken in the whole period before the next one lands. However many
files a period has, it is one micro-batch, so no batch brings lines older than
those before it. Rows are neither added, dropped nor changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrival_periods(df: DataFrame, landing_dir: str, arrival: Column, chunk_days: int = 30) -> Iterator[int]:
    """Write ``df`` under ``landing_dir`` in arrival periods of ``chunk_days``; yields after each period, with its number.

    ``arrival`` is a DATE column (for example the UTC date of receipt). The
    bounds come from one small aggregate; every period is then a filtered
    write, so the source is read with pushed-down filters, never collected.
    """
    bounds = df.agg(F.min(arrival).alias("lo"), F.max(arrival).alias("hi")).first()
    if bounds["lo"] is None:
        df.limit(0).write.mode("append").parquet(landing_dir)
        yield 0
        return
    lo, hi = bounds["lo"], bounds["hi"]
    periods = 0
    start = lo
    while start <= hi:
        end = start + dt.timedelta(days=chunk_days)
        part = df.where((arrival >= F.lit(start)) & (arrival < F.lit(end)))
        part.write.mode("append").parquet(landing_dir)
        periods += 1
        yield periods
        start = end


def land_in_arrival_order(df: DataFrame, landing_dir: str, arrival: Column, chunk_days: int = 30) -> int:
    """Write all arrival periods of ``df``; returns their number."""
    return max(arrival_periods(df, landing_dir, arrival, chunk_days))


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """A file stream over a landing folder; each micro-batch takes all files that have landed.

    A limit on files would cut an arrival period, and jobs that rely on
    arrival order would then lose its older half.
    """
    return spark.readStream.schema(schema).parquet(landing_dir)


def replay(df: DataFrame, landing_dir: str, arrival: Column, start: Callable[[DataFrame], list | object],
           chunk_days: int = 30) -> None:
    """Land ``df`` period by period and run the job that ``start`` starts on the landing folder after each."""
    for _ in arrival_periods(df, landing_dir, arrival, chunk_days):
        queries = start(read_landing(df.sparkSession, landing_dir, df.schema))
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
