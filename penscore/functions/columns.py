"""Column expressions shared by the scoring jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

# Relative and absolute tolerance of the change test, as in numpy.isclose.
CHANGE_RTOL = 1e-5
CHANGE_ATOL = 1e-8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | date | str) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast(TimestampNTZType())


def to_midnight(value: datetime | date | str | None) -> datetime | None:
    """Cut a caller's date bound to midnight, the way date parameters are applied."""
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return datetime(value.year, value.month, value.day)


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value
    return datetime(value.year, value.month, value.day)


def period_micros(period: timedelta | int) -> int:
    """A replay period in whole microseconds; zero or negative periods are rejected."""
    if isinstance(period, timedelta):
        micros = (period.days * 86_400 + period.seconds) * 1_000_000 + period.microseconds
    else:
        micros = int(period)
    if micros <= 0:
        raise ValueError(f"replay period must be positive, got {period!r}")
    return micros


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-infinity become NULL; every statistic is stored this way."""
    c = col(c).cast(DoubleType())
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(DoubleType())).otherwise(c)


def null_as_zero(c: str | Column) -> Column:
    return F.coalesce(col(c).cast(DoubleType()), F.lit(0.0))


def is_close(old: str | Column, new: str | Column) -> Column:
    """``|old - new| <= atol + rtol * |new|`` with NULL read as 0 on both sides.

    The test is asymmetric: the tolerance scales with the new value.
    """
    o, n = null_as_zero(old), null_as_zero(new)
    return F.abs(o - n) <= F.lit(CHANGE_ATOL) + F.lit(CHANGE_RTOL) * F.abs(n)


def safe_std_error(sd: str | Column, n: str | Column) -> Column:
    """Standard error ``sd / sqrt(n)``; NULL when undefined, never an error or infinity."""
    return finite_or_null(F.try_divide(col(sd), F.sqrt(col(n).cast(DoubleType()))))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` for zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def add_micros(ts: str | Column, micros: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(micros), col(ts))
