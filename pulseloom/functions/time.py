"""Time arithmetic on epoch microseconds, so results are in UTC whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Epoch microseconds at the start of the year 1 and at the end of 9999, between which timestamps lie.
_TIMESTAMP_RANGE_MICROS = (-62_135_596_800 * MICROS, 253_402_300_800 * MICROS - 1)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Start of the clock-aligned period of ``seconds`` that holds ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """``time`` moved by a whole number of seconds."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS)


def try_add_seconds(time: Column | str, seconds: Column) -> Column:
    """``time`` moved by fractional seconds, to the nearest microsecond; null if that leaves the calendar."""
    offset = floor(when(F.abs(seconds) < 1e12, seconds) * MICROS + 0.5)
    micros = unix_micros(time) + offset
    return when(micros.between(*_TIMESTAMP_RANGE_MICROS), timestamp_micros(micros))


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds that have fully elapsed from ``start`` to ``end``."""
    return seconds_between(start, end).cast("long")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes that have fully elapsed from ``start`` to ``end``."""
    return (whole_seconds_between(start, end) / MINUTE).cast("long")
