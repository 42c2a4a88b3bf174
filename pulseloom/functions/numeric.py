"""Percentages, order-independent sums and mergeable variance statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def percentage(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def fraction_of_rows(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that satisfy ``condition``. Null counts as false."""
    return count_if(condition) / count("*")


def percentage_of_rows(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows that satisfy ``condition``."""
    return percentage(count_if(condition), count("*"))


def exact_sum(value: Column, scale_factor: int) -> Column:
    """Aggregate function: sum multiples of ``1 / scale_factor`` using fixed-point arithmetic.

    A floating-point sum depends on row order, which can push a total across a rule's threshold.
    """
    return F.sum(rint(value * scale_factor).cast("long")) / scale_factor


def stable_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, with no rounding error for constant values."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def sum_squared_deviations(value: Column) -> Column:
    """Aggregate function: return the sum of squared deviations from the mean, or null if there are no values."""
    return var_pop(value) * count(value)


def pooled_sum_squared_deviations(count_col: str, sum_col: str, m2_col: str) -> Column:
    """Aggregate function: pool ``sum_squared_deviations`` (M2) from each group's count, sum and M2.

    The between-group sum of squares is prone to catastrophic cancellation. Clamping it to
    Popoviciu's bound keeps it at zero when the group means are equal.
    """
    mean = try_divide(sum_col, count_col)
    between_ss = F.sum(mean * col(sum_col)) - try_divide(
        F.sum(sum_col) * F.sum(sum_col), F.sum(count_col)
    )
    upper_bound = F.sum(count_col) * F.pow(F.max(mean) - F.min(mean), 2) / 4
    return F.sum(m2_col) + greatest(lit(0.0), least(between_ss, upper_bound))


def stddev_from_squared_deviations(count_col: str, m2_col: str) -> Column:
    """Return the sample standard deviation from a count and ``sum_squared_deviations``, or null if the count is < 2."""
    return when(col(count_col) > 1, sqrt(col(m2_col) / (col(count_col) - 1)))
