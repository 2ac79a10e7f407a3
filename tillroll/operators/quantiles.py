"""Exact quantiles, quantile bins and a global ordinal rank, all distributed.

``F.percentile`` is exact but merges every distinct value of a column into
one buffer in a single task, and ``Window.orderBy`` without a partition sends
every row to one task. Both break at a billion customers. The operators here
reach the same exact answers with bounded per-task work:

* **Radix select** (``exact_quantiles``). Each value maps to a monotone
  integer key made of its sign, binary exponent and top 16 mantissa bits. A
  histogram of that key (map-side combined; at most 65,536 buckets per power
  of two the data spans, whatever the row count) locates the bucket holding
  each wanted rank; a second pass counts the distinct values inside the
  chosen buckets only, each a slice 2^-16 of its value wide. Ties of a hot
  value collapse into one row, and no task sees more than a histogram or a
  slice.
* **Global rank** (``with_global_rank``). Rows are bucketed by the order key
  and a monotone bucket of the unique tiebreak; bucket sizes give offsets
  through two bounded windows, and ``row_number`` runs inside each bucket, so
  a value shared by a third of all rows still spreads over many tasks.

Positions use exact rational arithmetic: the quantile q of n values sits at
q*(n-1), interpolated linearly between its floor and ceiling ranks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANTISSA_BITS = 16
_EXP_OFFSET = 1100  # keeps the coarse key of every non-zero double positive in magnitude


def _with_radix_keys(df: DataFrame, v: str) -> DataFrame:
    """Add ``_k2``: sign, binary exponent and top 16 mantissa bits of ``v``, monotone in v.

    The exponent is floor(log2(|v|)) corrected so 2^e <= |v| < 2^(e+1)
    exactly, computed once in its own projection; dividing by 2^e is exact,
    so the mantissa bits are too. 0 sits between the negatives and the
    positives.
    """
    col = f"`{v}`"
    e0 = f"floor(log2(abs({col})))"
    exponent = (
        f"CASE WHEN {col} = 0 THEN NULL WHEN pow(2D, {e0}) > abs({col}) THEN {e0} - 1 "
        f"WHEN pow(2D, {e0} + 1) <= abs({col}) THEN {e0} + 1 ELSE {e0} END"
    )
    mag = (
        f"((_e + {_EXP_OFFSET}) * {1 << MANTISSA_BITS} "
        f"+ floor((abs({col}) / pow(2D, _e) - 1D) * {float(1 << MANTISSA_BITS)}))"
    )
    key = f"CAST(CASE WHEN {col} = 0 THEN 0 WHEN {col} > 0 THEN {mag} ELSE -{mag} END AS BIGINT)"
    return df.withColumn("_e", F.expr(exponent)).withColumn("_k2", F.expr(key)).drop("_e")


def _fraction(q: float | Fraction) -> Fraction:
    f = Fraction(q).limit_denominator(1_000_000)
    if f < 0 or f > 1:
        raise ValueError(f"quantile {q} outside [0, 1]")
    return f


def _locate(hist: DataFrame, targets: DataFrame, by: list[str], prev: str | None, key: str) -> DataFrame:
    """Find, for each target rank, the ``key`` bucket holding it.

    ``hist`` holds counts ``_c`` per (by, prev, key); ``targets`` holds (by,
    _t, _rank, _base, prev) where ``_base`` is the number of values before the
    ``prev`` bucket. Returns targets with ``key`` and an updated ``_base``.
    """
    part = by + ([prev] if prev else [])
    w = Window.partitionBy(*part).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"h.{c}")) for c in part]
    cond += [
        F.col("t._rank") >= F.col("t._base") + F.col("h._start"),
        F.col("t._rank") < F.col("t._base") + F.col("h._end"),
    ]
    joined = targets.alias("t").join(hist.alias("h"), reduce(lambda x, y: x & y, cond), "inner")
    keep = [F.col(f"t.{c}") for c in targets.columns if c != "_base"]
    return joined.select(*keep, F.col(f"h.{key}").alias(key), (F.col("t._base") + F.col("h._start")).alias("_base"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], names: Sequence[str] | None = None,
                    by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    Nulls and NaN are skipped. Returns one row per group of ``by`` with a
    column ``n`` (values counted) and one double column per probability, named
    by ``names``; without ``by`` there is always exactly one row, with null
    quantiles when no value is present. ``weight`` names a column that says
    how often a row's value counts, once by default.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    fracs = [_fraction(q) for q in probs]
    v = F.col(value) if isinstance(value, str) else value
    times = F.lit(1) if weight is None else F.col(weight)
    vals = df.select(*by, v.cast("double").alias("_v"), times.alias("_times")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    vals = _with_radix_keys(vals, "_v")

    # one pass over the values: the fine-key histogram, whose totals are the counts
    hist1 = vals.groupBy(*by, "_k2").agg(F.sum("_times").alias("_c"))
    counts = hist1.groupBy(*by).agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n"))

    # the floor and ceiling ranks of every wanted position, with the weight of the ceiling
    structs = []
    for i, f in enumerate(fracs):
        num, den = f.numerator, f.denominator
        lo = f"((n - 1) * {num} div {den})"
        rem = f"(((n - 1) * {num}) % {den})"
        w = f"(CAST({rem} AS DOUBLE) / {float(den)})"
        hi = f"(CASE WHEN {rem} > 0 THEN {lo} + 1 ELSE {lo} END)"
        structs.append(f"named_struct('_t', {i}, '_side', 0, '_rank', {lo}, '_w', {w})")
        structs.append(f"named_struct('_t', {i}, '_side', 1, '_rank', {hi}, '_w', {w})")
    targets = (
        counts.where(F.col("n") > 0)
        .select(*by, "n", F.expr(f"explode(array({', '.join(structs)}))").alias("_r"))
        .select(*by, "n", "_r._t", "_r._side", "_r._rank", "_r._w")
        .withColumn("_base", F.lit(0).cast("long"))
    )

    # fine buckets over all values, then the distinct values inside the chosen buckets
    t1 = _locate(hist1, targets, by, None, "_k2")
    # a second pass reads only the values inside the chosen buckets
    chosen = F.broadcast(t1.select(*by, "_k2").distinct())
    hist2 = vals.join(chosen, by + ["_k2"], "left_semi").groupBy(*by, "_k2", "_v").agg(F.sum("_times").alias("_c"))
    t2 = _locate(hist2, t1, by, "_k2", "_v")

    aggs = [F.expr("coalesce(max(n), 0L)").alias("n")]
    for i, name in enumerate(names):
        lo = f"max(CASE WHEN _t = {i} AND _side = 0 THEN _v END)"
        hi = f"max(CASE WHEN _t = {i} AND _side = 1 THEN _v END)"
        w = f"max(CASE WHEN _t = {i} THEN _w END)"
        aggs.append(F.expr(f"CASE WHEN {w} = 0 THEN {lo} ELSE {lo} + ({hi} - {lo}) * {w} END").alias(name))
    # without groups this is a global aggregate, so it returns one row even when empty
    return t2.groupBy(*by).agg(*aggs)


def quantile_bin(value: Column, edges: Sequence[Column]) -> Column:
    """1 + the number of inner edges strictly below ``value``.

    Bins are right-closed and the minimum falls in bin 1; equal values share a
    bin. This is not ``ntile``: seven distinct values bin as 1,1,2,3,4,5,5.
    Null stays null.
    """
    inner = list(edges)[1:-1]
    total = reduce(lambda a, b: a + b, [F.when(value > e, 1).otherwise(0) for e in inner])
    return F.when(value.isNull(), F.lit(None)).otherwise(F.lit(1) + total).cast("int")


def rank_bin(rank: Column, n: Column, bins: int = 5) -> Column:
    """Quantile bin of an ordinal rank 1..n, in integer arithmetic.

    The k/bins quantile of 1..n is 1 + k*(n-1)/bins, so rank r lies above edge
    k exactly when bins*(r-1) > k*(n-1).
    """
    total = reduce(
        lambda a, b: a + b,
        [F.when(F.lit(bins) * (rank - 1) > F.lit(k) * (n - 1), 1).otherwise(0) for k in range(1, bins)],
    )
    return (F.lit(1) + total).cast("int")


def repeated_edges(edges: Sequence[Column]) -> Column:
    """True when two neighbouring quantile edges are equal."""
    return reduce(lambda a, b: a | b, [edges[i] == edges[i + 1] for i in range(len(edges) - 1)])


def with_global_rank(df: DataFrame, order_col: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = row_number over (order_col, tiebreak) ascending, without a global window.

    ``tiebreak`` must be unique and non-null (a customer id). Rows are split
    into buckets of (order value, tiebreak range) where the range is a
    monotone radix bucket of the tiebreak; the count per bucket gives each
    bucket's offset through a window over distinct order values and a window
    over at most 4,096 x 2 buckets per order value.
    """
    tb = F.col(tiebreak).cast("double")
    base = df.withColumn("_tbv", tb)
    base = _with_radix_keys(base, "_tbv").drop("_k1")
    # 12 mantissa bits: about 4,096 ranges per power of two of the tiebreak
    base = base.withColumn("_b", F.col("_k2") / F.lit(1 << (MANTISSA_BITS - 12))).withColumn(
        "_b", F.floor("_b").cast("long")
    ).drop("_k2", "_tbv")
    counts = base.groupBy(order_col, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_value = counts.groupBy(order_col).agg(F.sum("_c").alias("_cv"))
    wv = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.withColumn("_vstart", F.sum("_cv").over(wv) - F.col("_cv")).drop("_cv")
    wb = Window.partitionBy(order_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_bstart", F.sum("_c").over(wb) - F.col("_c")).drop("_c")
    offsets = counts.join(per_value, order_col).select(
        order_col, "_b", (F.col("_vstart") + F.col("_bstart")).alias("_off")
    )
    ranked = base.join(offsets, [order_col, "_b"])
    w = Window.partitionBy(order_col, "_b").orderBy(tiebreak)
    ranked = ranked.withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("long"))
    return ranked.select(*df.columns, out)
