"""Exact binomial tests and confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from pulseloom.llm.expressions import index_range

_BISECTION_STEPS = 40


def _log_factorial(count: Column) -> Column:
    """Return log(count!). Above 20, where factorials overflow, use Stirling's series (accurate to twelve decimals)."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(count <= 20, log(factorial(count))).otherwise(stirling)


def lower_tail(events: Column, trials: Column, rate: Column) -> Column:
    """Return the one-sided p-value P(X <= ``events``) for the null hypothesis that the true rate is at least ``rate``.

    The result is 1 if ``events`` is at least the expected count. The sum is truncated to the terms that matter in
    double precision, those within ten standard deviations of ``events``, and uses the ratio of consecutive terms.
    """
    non_events = trials - events
    log_binomial_coeff = (
        _log_factorial(trials) - _log_factorial(events) - _log_factorial(non_events)
    )
    largest_term = exp(
        log_binomial_coeff + events * log(rate) + non_events * log1p(-rate)
    )
    n_terms = least(events, ceil(10 * sqrt(events)) + 30)

    def add_term(acc: Column, index: Column) -> Column:
        k = events - n_terms + 1 + index
        return 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate)

    tail = largest_term * aggregate(index_range(n_terms), lit(1.0), add_term)
    return when(events < trials * rate, tail).otherwise(1.0)


def upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the true rate, at confidence level 1 - ``alpha``."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        is_rejected = lower_tail(events, trials, midpoint) <= alpha
        return when(is_rejected, array(interval[0], midpoint)).otherwise(
            array(midpoint, interval[1])
        )

    return aggregate(
        index_range(lit(_BISECTION_STEPS)), lit([0.0, 1.0]), bisect_interval
    )[1]
