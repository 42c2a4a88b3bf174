"""Detect minutes whose physiology is anomalous for their session type.

A high heart rate is normal while cycling, but anomalous at a desk or without a rise in skin conductance. Each
session type therefore has its own mean vector and covariance matrix, and each minute is scored by its Mahalanobis
distance over its non-null responses. Physiological data is heavier-tailed than a normal distribution, so the
anomaly threshold is also fitted, based on the target alert rate.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from pulseloom.domain import SESSION_TYPES
from pulseloom.functions.rules import first_match
from pulseloom.operators.stress import MINUTE_KEY
from pulseloom.plans.skew import join_lookup
from pulseloom.sources.literals import create_dataframe
from pulseloom.warehouse import Table

# Responses relative to the subject's baseline. Long-tailed responses are log-scaled.
RESPONSES = {
    "skin_conductance": "asinh(eda_change_pct)",
    "heart_rate": "asinh(hr_change_pct)",
    "temperature": "temp_delta_celsius",
    "heart_rate_swing": "log1p(hr_std)",
}

ALERT_RATE = 0.01

_IQR_MULTIPLIER = 3
_MIN_VARIANCE = 1e-4
_RESPONSE_INDICES = range(len(RESPONSES))

PHYSIOLOGY_BASELINE = Table(
    "model_usual_physiology",
    "Centre and covariance of the minute-level responses per session type, and the score that raises an alert",
    """session_type STRING, minutes BIGINT, centre ARRAY<DOUBLE> COMMENT 'Null for a response never seen',
    inverse_covariances ARRAY<ARRAY<DOUBLE>> COMMENT 'Flat matrices, by the bit mask of the responses present',
    threshold DOUBLE""",
)


def _select_responses(stress: DataFrame) -> DataFrame:
    return stress.selectExpr(
        *MINUTE_KEY,
        *(f"{expression} AS {name}" for name, expression in RESPONSES.items()),
    )


def _is_within_tukey_fences(name: str) -> Column:
    q1 = col(f"{name}_quartiles")[0]
    q3 = col(f"{name}_quartiles")[1]
    margin = _IQR_MULTIPLIER * (q3 - q1)
    return col(name).isNull() | col(name).between(q1 - margin, q3 + margin)


def _invert_covariance_subsets(
    covariance: list[list[float | None]],
) -> list[list[float]]:
    """Return the flattened, zero-padded inverse of the ``covariance`` submatrix for every subset of responses.

    Covariances are estimated from pairwise-complete observations, so the input may not be positive definite.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(np.array(covariance, float))
    )
    regularized = eigenvectors * (np.abs(eigenvalues) + _MIN_VARIANCE) @ eigenvectors.T
    inverses = np.zeros((1 << len(RESPONSES), *regularized.shape))
    for mask, inverse in enumerate(inverses[1:], start=1):
        submatrix_index = np.ix_(
            *[[axis for axis in _RESPONSE_INDICES if mask >> axis & 1]] * 2
        )
        inverse[submatrix_index] = np.linalg.inv(regularized[submatrix_index])
    return inverses.reshape(len(inverses), -1).tolist()


def _score_minutes(stress: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``n_responses``, ``shares`` (per-response contributions to the squared distance) and ``anomaly_score``."""
    offsets = [col("offsets")[axis] for axis in _RESPONSE_INDICES]
    presence_flags = [offset.isNotNull().cast("int") for offset in offsets]
    inverse = col("inverse_covariances")[
        sum(flag * (1 << axis) for axis, flag in enumerate(presence_flags))
    ]
    weighted_offsets = (
        sum(
            col("inverse")[i * len(_RESPONSE_INDICES) + j] * zeroifnull(offsets[j])
            for j in _RESPONSE_INDICES
        )
        for i in _RESPONSE_INDICES
    )
    squared_distance = greatest(
        sum(zeroifnull(col("shares")[axis]) for axis in _RESPONSE_INDICES), lit(0.0)
    )
    # Apply the Wilson-Hilferty transformation to get z-scores that are comparable across response counts.
    variance = try_divide(lit(2 / 9), "n_responses")
    score = (cbrt(try_divide(squared_distance, "n_responses")) - 1 + variance) / sqrt(
        variance
    )
    return (
        join_lookup(
            _select_responses(stress), baseline, ["session_type"], "time_window", "left"
        )
        .withColumn(
            "offsets",
            array(*(col(name) - col("centre")[i] for i, name in enumerate(RESPONSES))),
        )
        .withColumns({"inverse": inverse, "n_responses": sum(presence_flags)})
        .withColumn(
            "shares",
            array(
                *(
                    offset * weighted
                    for offset, weighted in zip(offsets, weighted_offsets, strict=True)
                )
            ),
        )
        .withColumn("anomaly_score", score)
    )


def fit_physiology_baseline(
    stress: DataFrame, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Fit the ``PHYSIOLOGY_BASELINE`` rows, with thresholds that flag ``alert_rate`` of each session type's minutes.

    Outliers beyond Tukey's outer fences are excluded from the covariance, as they would inflate it and be masked.
    """
    responses = _select_responses(
        stress.filter(col("session_type").isin(*SESSION_TYPES))
    )
    quartiles = responses.groupBy("session_type").agg(
        *(
            percentile_approx(name, [0.25, 0.75]).alias(f"{name}_quartiles")
            for name in RESPONSES
        )
    )
    inliers = join_lookup(responses, quartiles, ["session_type"], "time_window")
    for name in RESPONSES:
        inliers = inliers.filter(_is_within_tukey_fences(name))
    moments = inliers.groupBy("session_type").agg(
        count("*"),
        array(*map(avg, RESPONSES)),
        array(
            *(
                array(*(covar_pop(row, column) for column in RESPONSES))
                for row in RESPONSES
            )
        ),
    )
    baseline_rows = [
        (*fields, _invert_covariance_subsets(covariance), None)
        for *fields, covariance in moments.collect()
    ]
    baseline = create_dataframe(
        stress.sparkSession, baseline_rows, PHYSIOLOGY_BASELINE.columns
    ).drop("threshold")
    threshold = percentile_approx("anomaly_score", 1 - alert_rate, 100_000).alias(
        "threshold"
    )
    return baseline.join(
        _score_minutes(stress, baseline).groupBy("session_type").agg(threshold),
        "session_type",
    )


def detect_physiological_anomalies(stress: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score each minute and report its top contributing response, or the reason it could not be scored."""
    is_scored = col("anomaly_score").isNotNull()
    top_response_index = array_position("shares", array_max("shares")) - 1
    unscored_reasons = [
        (col("centre").isNull(), "NO_MODEL"),
        (~is_scored, "NO_RESPONSE"),
    ]
    return _score_minutes(stress, baseline).select(
        *MINUTE_KEY,
        "anomaly_score",
        coalesce(col("anomaly_score") > col("threshold"), lit(False)).alias(
            "is_anomaly"
        ),
        when(is_scored, lit(list(RESPONSES))[top_response_index]).alias(
            "main_response"
        ),
        "n_responses",
        first_match(unscored_reasons).alias("unscored_reason"),
    )
