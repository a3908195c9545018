"""Time arithmetic on ``timestamp_ntz`` columns, done in whole microseconds.

Differences follow a boundary-counting rule: the
number of minutes between two times is the number of minute boundaries
crossed, so 10:00:59 -> 10:31:00 is 31 minutes and 10:00:00 -> 10:30:59 is 30.
The session must run in UTC (see ``airtrail.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(t: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(t))


def from_epoch_micros(us: Column | str) -> Column:
    """The ``timestamp_ntz`` that lies ``us`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", _col(us), _epoch())


def floor_div(x: Column, unit: int) -> Column:
    """Integer division rounding toward minus infinity (exact on longs)."""
    return ((x - F.pmod(x, F.lit(unit))) / F.lit(unit)).cast("long")


def whole_units(t: Column | str, unit_micros: int) -> Column:
    """Index of the ``unit_micros``-wide clock interval holding ``t``."""
    return floor_div(epoch_micros(t), unit_micros)


def boundaries_between(a: Column | str, b: Column | str, unit_micros: int) -> Column:
    """Number of ``unit_micros`` clock boundaries crossed from ``a`` to ``b``."""
    return whole_units(b, unit_micros) - whole_units(a, unit_micros)


def minute_boundaries(a: Column | str, b: Column | str) -> Column:
    """Minutes from ``a`` to ``b`` counted as minute boundaries crossed."""
    return boundaries_between(a, b, MICROS_PER_MINUTE)


def second_boundaries(a: Column | str, b: Column | str) -> Column:
    """Seconds from ``a`` to ``b`` counted as second boundaries crossed."""
    return boundaries_between(a, b, MICROS_PER_SECOND)


def truncate(t: Column | str, unit_micros: int) -> Column:
    """``t`` truncated to its ``unit_micros`` interval, kept as ``timestamp_ntz``."""
    return from_epoch_micros(whole_units(t, unit_micros) * F.lit(unit_micros))


def truncate_hour(t: Column | str) -> Column:
    """``t`` truncated to the hour, typed ``timestamp_ntz`` (no zone shift)."""
    return truncate(t, MICROS_PER_HOUR)


def to_instant(t: Column | str) -> Column:
    """The ``timestamp`` instant of a UTC wall-clock ``timestamp_ntz``.

    Event-time watermarks and windows need ``timestamp`` columns.
    """
    return F.timestamp_micros(epoch_micros(t))


def from_instant(t: Column | str) -> Column:
    """The UTC wall-clock ``timestamp_ntz`` of a ``timestamp`` instant."""
    return from_epoch_micros(F.unix_micros(_col(t)))
