"""Strict parsing of numbers and timestamps from strings. Malformed input returns null.

Spark's casts alone are too lenient: they accept ``1f``, ``Infinity`` or a bare year.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    nanvl,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    timestamp_micros,
    try_element_at,
    unix_date,
    when,
)

from pulseloom.functions.time import DAY, HOUR, MICROS, MINUTE

SPACE = r"\p{IsWhite_Space}"
NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Capture groups: date, hour, minute, second, fraction, offset sign, offset hours, offset minutes.
_DATE_TIME = (
    r"\A(\d{4}-\d\d-\d\d)[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"
)
_FIRST_MICROS = int(datetime(1900, 1, 1, tzinfo=UTC).timestamp()) * MICROS
_LAST_MICROS = int(datetime(2201, 1, 1, tzinfo=UTC).timestamp()) * MICROS - 1


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def remove_blank_lines(text: Column | str) -> Column:
    """Remove whitespace-only lines and terminate each remaining line with a newline."""
    padded = concat(lit("\n"), text, lit("\n"))
    return substr(regexp_replace(padded, rf"\n{SPACE}++", "\n"), lit(2))


def line_count(text: Column | str) -> Column:
    """Count the lines in the output of ``remove_blank_lines``."""
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def split_lines(text: Column | str) -> Column:
    """Split the output of ``remove_blank_lines`` into an array of lines."""
    return array_remove(split(text, "\n"), "")


def line_chunks(text: Column | str, max_lines: int) -> Column:
    """Split the output of ``remove_blank_lines`` into chunks of up to ``max_lines``. Empty text yields one chunk."""
    chunks = regexp_extract_all(text, lit(rf"(?:[^\n]*+\n){{1,{max_lines}}}+"), 0)
    return when(octet_length(text) <= max_lines, array(text)).otherwise(chunks)


def field(line: Column, position: Column | int) -> Column:
    """Return the comma-separated field at the 1-based ``position``, or null if the line has too few fields."""
    return try_element_at(split(line, ","), lit(position))


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the full match of ``pattern``, ignoring surrounding whitespace, or an empty string if there is none."""
    return regexp_extract(text, rf"\A{SPACE}*+({pattern}){SPACE}*+\z", 1)


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign. Decimals such as ``21.0`` return null."""
    return _extract_full_match(text, r"[+-]?\d+").try_cast("long")


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with an optional sign and exponent."""
    number = _extract_full_match(text, NUMBER).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_checked_number(text: Column) -> Column:
    """Parse text known to be numeric, empty or ``nan``, at a third of the cost of ``parse_number``."""
    return coalesce(nanvl(text.try_cast("double"), lit(None)), parse_number(text))


def _parse_decimal_micros(seconds: Column) -> Column:
    """Parse a string of decimal seconds to the nearest microsecond, avoiding floating-point rounding error."""
    magnitude = F.abs(seconds.try_cast("double"))
    micros = (seconds.try_cast("decimal(18,6)") * MICROS).cast("long")
    return when(magnitude < 1e-7, 0).when(magnitude < 1e11, micros)


def _parse_datetime_micros(text: Column) -> Column:
    date, hour, minute, second, fraction, sign, offset_hours, offset_minutes = (
        regexp_extract(text, _DATE_TIME, group) for group in range(1, 9)
    )
    offset = (
        offset_hours.try_cast("long") * HOUR + offset_minutes.try_cast("long") * MINUTE
    )
    seconds = (
        unix_date(date.try_cast("date")).cast("long") * DAY
        + hour.try_cast("long") * HOUR
        + minute.try_cast("long") * MINUTE
        + second.try_cast("long")
        - when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    )
    return seconds * MICROS + _parse_decimal_micros(concat(lit("0"), fraction))


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in the years 1900 to 2200, rounded to the nearest microsecond.

    Accepts epoch seconds or ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator, optional fractional
    seconds and an optional ``Z`` or ``+HH:MM`` offset. Assumes UTC if no offset is given.
    """
    micros = coalesce(
        _parse_decimal_micros(_extract_full_match(text, NUMBER)),
        _parse_datetime_micros(strip(text)),
    )
    return when(micros.between(_FIRST_MICROS, _LAST_MICROS), timestamp_micros(micros))
