"""Scalar column helpers: null and infinity handling, label cleaning, time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number; null for null, NaN and +/-Infinity."""
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def in_guard(c: Column, low: float, high: float) -> Column:
    """The value when it is finite and inside [low, high]; null otherwise."""
    f = finite_or_null(c)
    return F.when(f.between(F.lit(low), F.lit(high)), f)


def normalize_label(c: Column) -> Column:
    """Event label with surrounding whitespace removed, lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when the denominator is zero or null (no ANSI division error)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
