"""CASE WHEN helpers for rule-based labels, and the study's naming conventions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, try_subtract, when


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching rule, or ``default``. A null condition counts as false."""
    first_rule, *remaining_rules = rules
    result = when(*first_rule)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def bucketize(
    value: Column, upper_bounds: Mapping[object, float], default: object
) -> Column:
    """Return the first label whose exclusive upper bound exceeds ``value``, or ``default`` (also for null)."""
    return first_match(
        ((value < bound, label) for label, bound in upper_bounds.items()), default
    )


def map_lookup(key_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up column ``key_col`` in a small constant mapping. Missing keys return null."""
    return first_match((col(key_col) == key, value) for key, value in mapping.items())


def signal_value(signal_type: str) -> Column:
    """Return the measurement value for rows of ``signal_type``, else null. Used to pivot signals in an aggregation."""
    return when(col("signal_type") == signal_type, col("value"))


def protocol_version() -> Column:
    """Return V1 for subject ids that start with an uppercase S, else V2. This is also the subject's cohort name."""
    return when(col("subject_id").startswith("S"), "V1").otherwise("V2")


def session_id() -> Column:
    """Build the session id from the subject id and session type. A subject has one session per type."""
    return concat_ws("_", "subject_id", "session_type")


def age_predicted_max_hr() -> Column:
    """Estimate maximum heart rate with the standard formula, 220 minus age."""
    return try_subtract(lit(220), col("age"))
