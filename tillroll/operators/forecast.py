"""Forecast of each product's units for the next four weeks.

Sales of single products come in bursts, so a forecast is the median of a
product's latest four-week periods, times one factor for the trend. How many
periods and which factor is decided by what would have been best for the two
latest known periods. With enough history, the change that all products
together saw in the same weeks of the year before is applied on top.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MICROS_PER_DAY, ntz_epoch_micros
from tillroll.session import materialize

PERIOD_DAYS, YEAR_PERIODS = 28, 13
#: Periods whose median may be taken, and factors for the trend.
WIDTHS = (3, 5, 7)
FACTORS = tuple(k / 10 for k in range(5, 21))
#: Known periods on which a forecast is tried out.
TRIALS = 2


def _units(at: int) -> Column:
    return F.coalesce(F.col("units")[at], F.lit(0))


def _median(before: int, width: int) -> Column:
    """Median units of the ``width`` periods just older than period ``before``."""
    return F.array_sort(F.array(*(_units(before + 1 + k) for k in range(width))))[width // 2]


def _season(totals: dict[int, float], target: int) -> float:
    """How the same period last year compares with those before it, relative to the same ratio one period earlier; 1 if unknown."""
    oldest = target + 1 + YEAR_PERIODS + 5
    if oldest >= max(totals, default=0):  # the oldest period may be incomplete
        return 1.0
    ratios = []
    for period in (target, target + 1):
        usual = median(totals.get(period + YEAR_PERIODS + k, 0) for k in range(1, 6))
        ratios.append(totals.get(period + YEAR_PERIODS, 0) / usual if usual else 0)
    return min(4.0, max(0.25, ratios[0] / ratios[1])) if all(ratios) else 1.0


def _forecast(series: DataFrame, totals: dict[int, float], target: int) -> Column:
    """Forecast of period ``target`` from older periods only. Period 0 is the latest known one, -1 the next."""
    trials = range(target + 1, target + 1 + TRIALS)
    errors = {(w, f): sum((F.abs(_median(t, w) * f * _season(totals, t) - _units(t)) for t in trials), F.lit(0.0)) for w in WIDTHS for f in FACTORS}
    row = series.agg(*(F.sum(e) for e in errors.values())).first()
    width, factor = min(zip(row, errors), key=lambda found: (found[0] or 0.0, found[1]))[1]
    return _median(target, width) * factor * _season(totals, target)


def product_demand(lines: DataFrame) -> DataFrame:
    """Units of each stock code in the four weeks after the latest sale, and a test on the latest four weeks.

    ``next_units`` is the forecast; ``test_units`` is what the same method says
    for the latest four weeks when it knows only the lines before them, and
    ``actual_units`` what was sold in them. The lines are read once, into
    units of products and periods; the driver gets total errors and one total
    for each period.
    """
    at = ntz_epoch_micros("invoice_ts")
    end = lines.agg(F.max(at) + MICROS_PER_DAY).scalar()
    period = F.floor((F.col("_end") - at - 1) / (PERIOD_DAYS * MICROS_PER_DAY)).cast("int")
    sold = materialize(lines.withColumn("_end", end).groupBy("stock_code", period.alias("period")).agg(F.sum("quantity").alias("units")))
    totals = {r["period"]: float(r["units"]) for r in sold.groupBy("period").agg(F.sum("units").alias("units")).collect()}
    series = materialize(sold.groupBy("stock_code").agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("units")))
    return series.select("stock_code", _forecast(series, totals, -1).cast("double").alias("next_units"),
                         _forecast(series, totals, 0).cast("double").alias("test_units"), _units(0).cast("long").alias("actual_units"))
