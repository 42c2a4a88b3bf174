"""Per-signal outlier detection using z-scores and sigma clipping."""

from dataclasses import dataclass
from math import inf, sqrt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from pulseloom.domain import TIMESTAMP
from pulseloom.functions.numeric import stable_stddev
from pulseloom.operators.timeseries import filter_since
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup
from pulseloom.sources.literals import create_dataframe

OUTLIER_DEVIATIONS = 3


def flag_outliers(
    measurements: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return rows more than ``num_stddevs`` sample standard deviations from their signal's overall mean."""
    valid_samples = filter_since(measurements).filter(col("value").isNotNull())
    signal_stats = valid_samples.groupBy("signal_type").agg(
        avg("value").alias("signal_avg"), stable_stddev("value").alias("signal_stddev")
    )
    return (
        join_lookup(
            valid_samples,
            signal_stats.filter(col("signal_stddev") > 0),
            ["signal_type"],
            TIMESTAMP,
        )
        .filter(
            F.abs(col("value") - col("signal_avg")) > num_stddevs * col("signal_stddev")
        )
        .select(
            "measurement_id",
            "subject_id",
            "session_type",
            "signal_type",
            TIMESTAMP,
            "value",
            "signal_avg",
            "signal_stddev",
        )
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one signal. Values between ``low`` and ``high`` inclusive are retained."""

    total: int
    mean: float
    kept: int = 0
    stddev: float | None = None
    low: float = -inf
    high: float = inf
    passes: int = 0
    settled: bool = False

    def advance(self, sums: Row, num_stddevs: float, max_passes: int) -> None:
        """Update the statistics from sums centred on the previous mean, and tighten the bounds if outliers remain."""
        mean_shift = sums.offsets / sums.kept
        is_constant = sums.least == sums.greatest
        sum_squares = (
            0.0 if is_constant else sums.squared_offsets - sums.offsets * mean_shift
        )
        prev_mean, self.mean = self.mean, (
            sums.least if is_constant else self.mean + mean_shift
        )
        if (
            not is_constant
            and self.mean != prev_mean
            and sum_squares < 1e-4 * sums.squared_offsets
        ):
            return  # Catastrophic cancellation: the previous mean was too far off, so re-aggregate around the new one.
        self.kept = sums.kept
        self.stddev = (
            sqrt(max(sum_squares, 0.0) / (sums.kept - 1)) if sums.kept > 1 else None
        )
        margin = num_stddevs * (self.stddev or 0.0)
        low, high = self.mean - margin, self.mean + margin
        self.settled = self.passes == max_passes or not (
            sums.least < low or sums.greatest > high
        )
        if not self.settled:
            self.low, self.high, self.passes = (
                max(self.low, low),
                min(self.high, high),
                self.passes + 1,
            )


def _sum_within_bounds(
    value_counts: DataFrame, states: dict[str, _ClippingState]
) -> list[Row]:
    bounds = create_dataframe(
        value_counts.sparkSession,
        [(name, state.low, state.high, state.mean) for name, state in states.items()],
        "signal_type STRING, low DOUBLE, high DOUBLE, mean DOUBLE",
    )
    return (
        value_counts.join(bounds, "signal_type")
        .filter("value BETWEEN low AND high")
        .groupBy("signal_type")
        .agg(
            expr("sum(copies) AS kept"),
            expr("sum(copies * (value - mean)) AS offsets"),
            expr("sum(copies * (value - mean) * (value - mean)) AS squared_offsets"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
        )
        .collect()
    )


def clipped_signal_limits(
    measurements: DataFrame,
    num_stddevs: float = OUTLIER_DEVIATIONS,
    max_passes: int = 20,
) -> DataFrame:
    """Compute per-signal outlier limits by iterative sigma clipping, so extreme artefacts cannot inflate them.

    Sensor values are quantized, so the fact table is scanned once into a much smaller table of value counts.
    Each pass aggregates those counts and collects one row per signal to the driver.
    """
    valid_samples = filter_since(measurements).filter(col("value").isNotNull())
    value_counts = materialize(
        valid_samples.groupBy("signal_type", "value").agg(count("*").alias("copies"))
    )
    initial_stats = value_counts.groupBy("signal_type").agg(
        F.sum("copies"), expr("sum(value * copies) / sum(copies)")
    )
    states = {
        name: _ClippingState(total, mean)
        for name, total, mean in initial_stats.collect()
    }
    while unconverged := {
        name: state for name, state in states.items() if not state.settled
    }:
        for sums in _sum_within_bounds(value_counts, unconverged):
            states[sums.signal_type].advance(sums, num_stddevs, max_passes)

    margin = num_stddevs * col("clipped_stddev")
    return create_dataframe(
        measurements.sparkSession,
        [
            (name, s.passes, s.kept, s.total - s.kept, s.mean, s.stddev)
            for name, s in states.items()
        ],
        """signal_type STRING, rounds BIGINT, kept_count BIGINT, dropped_count BIGINT,
           clipped_mean DOUBLE, clipped_stddev DOUBLE""",
    ).withColumns(
        {
            "lower_limit": col("clipped_mean") - margin,
            "upper_limit": col("clipped_mean") + margin,
        }
    )
