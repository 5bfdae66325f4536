"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return ((timestamp - start_of_day(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return start_of_day(_EPOCH) + F.lit(_MICROSECOND) * micros


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp`` (start inclusive, end exclusive)."""
    micros = epoch_micros(timestamp)
    duration_micros = F.lit(duration // _MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, duration_micros), duration_micros
    )
