"""Column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key that sorts nulls last. The struct's ``value`` field holds the original value."""
    value = col(value) if isinstance(value, str) else value
    return struct(value.isNull().alias("missing"), value.alias("value"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda using it directly would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def powers_of_two_below(limit: Column) -> Column:
    """Return the powers of two less than ``limit``."""
    return F.filter(lit([1 << bit for bit in range(31)]), lambda power: power < limit)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values``, such as a cumulative sum. ``combine`` must be associative.

    The stride doubles on each pass, because appending to an array element by element takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda bound: aggregate(powers_of_two_below(size(bound)), bound, scan_step),
    )
