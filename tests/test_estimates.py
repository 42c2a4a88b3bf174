"""Compare sketch-based estimates and iterative sigma-clipping limits with exact results."""

import statistics

import numpy as np
import pytest

from pulseloom.operators import outliers, timeseries
from pulseloom.operators.quality import data_quality_report
from pulseloom.queries import measurements
from tests.builders import (
    START,
    collect_as_map,
    collect_single_record,
    collect_records,
    make_series,
    table,
)
from tests.comparison import run_reference_query, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

SIGNALS = {
    "noisy": [*np.random.default_rng(1).standard_t(2, 400).round(2), None],
    "sentinel": [0.8, 0.81, 0.83] * 20 + [1e12],
    "endless": [0.0, 1.0] * 20 + [10.0**power for power in range(1, 26)],
    "flat_once_clipped": [0.1] * 30 + [7.0],
    "constant": [0.1] * 7,
    "lone": [5.0],
}


def compute_reference_clipped_stats(values):
    retained, iterations = values, 0
    while iterations < 20 and len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        iterations,
        len(retained),
        len(values) - len(retained),
        statistics.mean(retained),
        stddev,
    )


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        row for name, values in SIGNALS.items() for row in make_series(name, values)
    ]
    return table(
        spark, "measurements", rows + make_series("empty", [None])
    ).repartition(3)


def test_clipped_limits_match_reference_implementation(fact):
    actual = {
        row.pop("signal_type"): tuple(row.values())[:5]
        for row in collect_records(outliers.clipped_signal_limits(fact))
    }
    expected = {
        name: compute_reference_clipped_stats(
            [float(v) for v in values if v is not None]
        )
        for name, values in SIGNALS.items()
    }
    assert expected["endless"][0] == 20
    assert actual.pop("lone") == expected.pop("lone") == (0, 1, 0, 5, None)
    assert actual == {
        name: pytest.approx(stats, rel=1e-9) for name, stats in expected.items()
    }


def test_outlier_counts_exclude_constant_signals_and_match_quality_report(fact):
    outlier_counts = collect_as_map(
        outliers.flag_outliers(fact).groupBy("signal_type").count(),
        "signal_type",
        "count",
    )
    assert outlier_counts.keys() == {
        "noisy",
        "sentinel",
        "endless",
        "flat_once_clipped",
    }
    assert (
        collect_as_map(
            data_quality_report(fact).filter("outlier_count > 0"),
            "signal_type",
            "outlier_count",
        )
        == outlier_counts
    )


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, study_dir):
    groups = run_sql(
        study_dir,
        """SELECT session_type, signal_type, list(value) AS values FROM measurements
        WHERE value IS NOT NULL AND year(measurement_timestamp) >= 2010 GROUP BY ALL""",
    )
    values_by_group = {
        (group["session_type"], group["signal_type"]): np.array(group["values"])
        for group in groups.to_pylist()
    }
    estimates = collect_records(measurements.approx_signal_quartiles(spark, study_dir))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        group = values_by_group[row["session_type"], row["signal_type"]]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(group),
            group.min(),
            group.max(),
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert row[name] in group
            assert (group < row[name]).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group <= row[name]).sum() >= (quantile - 0.001) * len(group) - 1


def test_approx_distinct_subjects_is_exact_at_low_cardinality(spark, study_dir):
    (exact_count,) = run_reference_query(study_dir, "distinct_subjects")[
        "subjects"
    ].to_pylist()
    assert collect_single_record(
        measurements.approx_distinct_subjects(spark, study_dir)
    ) == {"approx_subjects": exact_count}


def test_approx_distinct_subjects_is_accurate_at_high_cardinality_regardless_of_partitioning(
    spark,
):
    df = spark.range(400_000).selectExpr(
        "string(id) AS subject_id", "timestamp '2030' AS measurement_timestamp"
    )
    input_dfs = (df.coalesce(1), df.union(df).repartition(5))
    first, second = (
        timeseries.approx_distinct_subjects(input_df, START).first()[0]
        for input_df in input_dfs
    )
    assert first == second == pytest.approx(400_000, rel=0.02)
