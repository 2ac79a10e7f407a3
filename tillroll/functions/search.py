"""Binary search over a sorted array column, as plain projections.

Spark has no built-in ``searchsorted``. A linear scan with a higher-order
function costs O(length) interpreted steps per row; this builds
ceil(log2(length + 1)) ``CASE WHEN`` projections instead, which stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_below(df: DataFrame, out: str, sorted_array: str, value: str | Column, length: int,
                     strict: bool = True) -> DataFrame:
    """Add ``out`` = how many elements of ``sorted_array`` are < value (or <= when not strict).

    ``sorted_array`` must be ascending and hold at most ``length`` elements;
    nulls in ``value`` give 0. Each step is its own projection so the
    optimizer does not inline the running index twice per step.
    """
    value = F.col(value) if isinstance(value, str) else value
    steps = []
    step = 1
    while step * 2 <= length:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    df = df.withColumn(out, F.lit(0))
    for step in steps:
        cand = F.col(out) + F.lit(step)
        element = F.get(F.col(sorted_array), cand - F.lit(1))
        hit = (element < value) if strict else (element <= value)
        df = df.withColumn(out, F.when(F.coalesce(hit, F.lit(False)), cand).otherwise(F.col(out)))
    return df
