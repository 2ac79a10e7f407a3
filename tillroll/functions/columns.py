"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. None depends on the session time zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scoring job moves sale times forward by 13 years and 1 month, as one
# calendar step of 157 months (day clamped to the month end, time kept).
SHIFT_YEARS = 13
SHIFT_MONTHS = 1

# A customer whose last purchase is more than this many whole days before the
# snapshot has churned.
CHURN_DAYS = 180

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN marks a missing number in the source data; Spark treats NaN as a value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, floating: bool) -> Column:
    """Null, or NaN for floating columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def line_sales(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """Line revenue: quantity times price, unrounded; null when the price is missing."""
    return col(quantity) * nan_to_null(price)


def shift_calendar(ts: str | Column, years: int = SHIFT_YEARS, months: int = SHIFT_MONTHS) -> Column:
    """Add years and months as one calendar step on a TIMESTAMP_NTZ.

    Adding the whole offset at once clamps the day to the end of the target
    month and keeps the time of day: 2012-02-29 + 13y1m is 2025-03-29, not the
    03-28 that adding years and then months would give.
    """
    return col(ts) + F.make_ym_interval(F.lit(years), F.lit(months))


def plus_days(ts: str | Column, days: int) -> Column:
    """Add exact 24-hour periods to a timestamp."""
    return col(ts) + F.make_dt_interval(F.lit(days))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole elapsed 24-hour periods between two TIMESTAMP_NTZ values, rounded down.

    Midnights crossed do not matter, unlike ``datediff``.
    """
    return F.extract(F.lit("DAY"), col(later) - col(earlier)).cast("long")


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of the same wall clock, reading the value as UTC.

    Built from the day number and the time fields in integer arithmetic, so
    it stays in fast long math (a decimal of more than 18 digits would not).
    """
    t = col(ts)
    whole = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400) + F.hour(t) * F.lit(3_600) + F.minute(t) * F.lit(60)
    return whole * F.lit(1_000_000) + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of the same wall clock, with fractions."""
    return ntz_epoch_micros(ts) / F.lit(1_000_000.0)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def quarter_start(ts: str | Column) -> Column:
    """First day of the calendar quarter, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "quarter")


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a TIMESTAMP (instant) column, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def fold_text(c: str | Column) -> Column:
    """Trim, collapse inner white space runs to one space, and upper-case."""
    return F.upper(F.trim(F.regexp_replace(col(c), r"\s+", " ")))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.lit(100.0) * F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
