"""Mergeable per-minute partial aggregates, so late-arriving samples can be added without rereading earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from pulseloom.functions.numeric import (
    stddev_from_squared_deviations,
    pooled_sum_squared_deviations,
    sum_squared_deviations,
)
from pulseloom.functions.rules import signal_value
from pulseloom.operators.stress import MINUTE_METRICS, MINUTE_KEY, STRESS_SIGNALS


def totals_of_samples() -> list[Column]:
    """Return expressions that reduce one minute's samples to partial aggregates."""
    eda, temp, hr = map(signal_value, STRESS_SIGNALS)
    signal_values = {"eda": eda, "temp": temp, "hr": hr}
    return [
        *(count(value).alias(f"{name}_count") for name, value in signal_values.items()),
        *(F.sum(value).alias(f"{name}_sum") for name, value in signal_values.items()),
        sum_squared_deviations(eda).alias("eda_squares"),
        sum_squared_deviations(hr).alias("hr_squares"),
        F.min(eda).alias("eda_min"),
        F.max(eda).alias("eda_max"),
    ]


def merged_totals() -> list[Column]:
    """Return expressions that merge partial aggregates for the same minute."""
    additive_cols = [
        f"{name}_{suffix}"
        for suffix in ("count", "sum")
        for name in ("eda", "temp", "hr")
    ]
    return [
        *(F.sum(name).alias(name) for name in additive_cols),
        pooled_sum_squared_deviations("eda_count", "eda_sum", "eda_squares").alias(
            "eda_squares"
        ),
        pooled_sum_squared_deviations("hr_count", "hr_sum", "hr_squares").alias(
            "hr_squares"
        ),
        F.min("eda_min").alias("eda_min"),
        F.max("eda_max").alias("eda_max"),
    ]


def minute_figures(totals: DataFrame) -> DataFrame:
    """Compute final metrics from one row of totals per minute, matching ``minute_signals`` on the raw samples."""
    metrics = totals.withColumns(
        {
            **{
                f"avg_{name}": try_divide(f"{name}_sum", f"{name}_count")
                for name in ("eda", "temp", "hr")
            },
            "hr_std": stddev_from_squared_deviations("hr_count", "hr_squares"),
            "eda_std": stddev_from_squared_deviations("eda_count", "eda_squares"),
            "eda_range": col("eda_max") - col("eda_min"),
        }
    )
    return metrics.select(*MINUTE_KEY, *MINUTE_METRICS)
