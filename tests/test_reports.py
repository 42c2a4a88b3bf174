"""Tests for reports, using small synthetic datasets and hand-calculated expected values."""

import pytest

from pulseloom.operators import quality
from pulseloom.queries import analytics, costs, features, measurements, uploads
from tests.builders import (
    DAY,
    EPOCH,
    timestamp_at,
    collect_as_map,
    append_input_tables,
    collect_single_record,
    collect_records,
    sample,
    make_series,
    session,
    table,
    collect_sorted_tuples,
    make_upload,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

GB, TB = 2**30, 2**40
SECONDS_PER_YEAR = 365 * DAY


def select_expected_fields(record, expected):
    return {name: record[name] for name in expected}


def make_job(job_id, bytes_billed, seconds=0, **overrides):
    defaults = {"statement_type": "SELECT", "job_type": "QUERY", "state": "DONE"}
    return (
        {
            "job_id": job_id,
            "creation_time": timestamp_at(seconds),
            "total_bytes_billed": bytes_billed,
        }
        | defaults
        | overrides
    )


def test_cohort_durations_are_row_weighted_and_null_cohort_has_no_response_metrics(
    spark, tmp_path
):
    rows = [
        *make_series("EDA", [2, 2, 3], step=150, subject="a"),
        sample("HR", 0, 60, "a", "AEROBIC"),
    ]
    rows += [
        *make_series("EDA", [1, 1], step=119, subject="b"),
        sample("HR", 0, 60, "unknown"),
    ]
    rows += [sample("HR", -20 * SECONDS_PER_YEAR, 6, "a")]
    subjects = [
        {"subject_id": "a", "cohort": "V2"},
        {"subject_id": "b"},
        {"subject_id": "idle", "cohort": "V1"},
    ]
    data_dir = append_input_tables(
        tmp_path,
        measurements=rows,
        dim_subjects=subjects,
        dim_sessions=[session("a"), session("b")],
    )
    coverage_df = analytics.cohort_coverage(spark, data_dir)
    # Three rows from a five-minute session and one from a zero-length session average 15 / 4 minutes.
    assert collect_sorted_tuples(coverage_df, *coverage_df.columns) == [
        (None, 1, 1, 2, 1, 0, 100),
        ("V2", 1, 2, 4, 3.8, 25, 75),
    ]
    columns = (
        "cohort",
        "avg_session_duration_min",
        "avg_eda_response_pct",
        "avg_rmssd",
        "protocol_version",
    )
    assert collect_sorted_tuples(
        analytics.cohort_comparison(spark, data_dir), *columns
    ) == [
        (None, 1, None, None, "ORIGINAL_PROTOCOL"),
        ("V2", 3.8, 16.7, None, "IMPROVED_PROTOCOL"),
    ]


def test_completeness_uses_whole_seconds_and_outliers_use_cross_subject_stats(spark):
    rows = [
        *make_series("EDA", [1] * 20 + [None], step=0.52),
        sample("EDA", 0, 50, "S2"),
        *make_series("IBI", [1, 3], step=DAY),
    ]
    fact_df = table(spark, "measurements", [*rows, *make_series("HR", [60] * 3)])
    report_df = quality.data_quality_report(fact_df)
    columns = (
        "days_recorded",
        "null_percentage",
        "outlier_count",
        "expected_sample_count",
        "data_completeness_pct",
    )
    assert collect_sorted_tuples(
        report_df, "subject_id", "signal_type", *columns, "stddev_value"
    ) == [
        ("S1", "EDA", 1, 4.76, 0, 40, 52.5, 0),
        ("S1", "HR", 1, 0, 0, 2, 150, 0),
        ("S1", "IBI", 2, 0, 0, None, None, pytest.approx(2**0.5)),
        ("S2", "EDA", 1, 0, 1, 0, None, None),
    ]
    assert_same_rows(
        spark.sql(
            quality.quality_report_sql(fact_df, "{fact}", max_broadcast_signals=0),
            fact=fact_df,
        ),
        report_df,
    )


def test_histogram_puts_maximum_in_last_bin_and_constant_signal_in_middle_bin(
    spark, tmp_path
):
    data_dir = append_input_tables(
        tmp_path,
        measurements=make_series("HR", [50, 51.9, 52, 150, None])
        + make_series("EDA", [2, 2]),
    )
    bins_df = measurements.signal_histogram(spark, data_dir)
    non_empty_bins = collect_sorted_tuples(
        bins_df.filter("sample_count > 0"), "signal_type", "bin", "sample_count"
    )
    assert bins_df.count() == 100 and non_empty_bins == [
        ("EDA", 25, 2),
        ("HR", 0, 2),
        ("HR", 1, 1),
        ("HR", 49, 1),
    ]


def test_signal_head_starts_at_first_row_and_excludes_upper_bound(spark, tmp_path):
    rows = make_series("BVP", [None, 1, 2], start=7, step=5) + make_series(
        "HR", [3, 4, 5], step=150
    )
    head_df = measurements.signal_head(
        spark, append_input_tables(tmp_path, measurements=rows)
    )
    assert collect_sorted_tuples(head_df, "value", "seconds_from_start") == [
        (None, 0),
        (1, 5),
        (3, 0),
        (4, 150),
    ]


def test_file_summaries_count_null_samples_and_use_header_or_nominal_rate(
    spark, tmp_path
):
    files = [
        make_upload("STRESS/a/HR.csv", EPOCH, 0.5, 60, "nan", 66),
        make_upload("STRESS/a/EDA.csv", EPOCH, 4),
        make_upload("STRESS/a/TEMP.csv", "nan", 30, 31, 32, 33, 34),
    ]
    data_dir = append_input_tables(tmp_path, sensor_files=files)
    columns = (
        "signal_type",
        "total_samples",
        "duration_minutes",
        "mean_value",
        "max_value",
    )
    summaries_with_headers = collect_sorted_tuples(
        uploads.signal_summary(spark, data_dir), *columns
    )
    assert summaries_with_headers == [("EDA", 0, 0, None, None), ("HR", 3, 0.1, 63, 66)]
    assert collect_sorted_tuples(
        uploads.headerless_signal_summary(spark, data_dir), *columns
    ) == [("TEMP", 6, 0.025, 32, 34)]


def test_range_bounds_are_inclusive_and_protocol_quality_weights_series_equally(
    spark, tmp_path
):
    rows = make_series("HR", [39, 40, 200, 201, None]) + make_series(
        "HR", [70] * 95, subject="S2"
    )
    data_dir = append_input_tables(
        tmp_path, measurements=rows + make_series("BVP", [9], subject="f3")
    )
    ranges_df = measurements.signal_range_check(spark, data_dir)
    assert collect_sorted_tuples(ranges_df, *ranges_df.columns) == [
        ("S1_STRESS", "HR", 4, 1, 1, 50),
        ("S2_STRESS", "HR", 95, 0, 0, 0),
    ]
    protocols_df = measurements.protocol_data_quality(spark, data_dir)
    assert collect_sorted_tuples(protocols_df, *protocols_df.columns) == [
        ("V1", "HR", 2, 10, 25, 50),
        ("V2", "BVP", 1, 0, None, 100),
    ]


def test_gaps_are_intervals_over_one_minute_between_non_null_values(spark, tmp_path):
    rows = [
        sample("HR", seconds, value)
        for seconds, value in ((0, 1), (60, 1), (100, None), (120.5, 1), (DAY, 1))
    ]
    gaps_df = measurements.signal_gaps(
        spark, append_input_tables(tmp_path, measurements=rows)
    )
    assert collect_sorted_tuples(gaps_df, "gap_start", "gap_seconds") == [
        (timestamp_at(60), 60.5),
        (timestamp_at(120.5), DAY - 120.5),
    ]


def test_load_reconciliation_reports_first_failed_check(spark, tmp_path):
    rows = [
        sample("HR", 0, 1, "fine"),
        *[sample("HR", 0, 1, "stray")] * 2,
        *[sample("HR", 5, 1, "twice")] * 2,
    ]
    rows += [sample("HR", 0, 1, "twice"), sample("HR", 0, None, "twice")]
    registered_ids = ("fine", "twice", "empty")
    tables = {
        "dim_subjects": [{"subject_id": s} for s in registered_ids],
        "dim_sessions": map(session, (*registered_ids, "empty")),
    }
    report_df = measurements.reconcile_loads(
        spark, append_input_tables(tmp_path, measurements=rows, **tables)
    )
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        ("empty_STRESS", 0, 0, 0, 2, False, "NO_DATA"),
        ("fine_STRESS", 1, 1, 0, 1, False, "OK"),
        ("stray_STRESS", 2, 1, 0, 0, True, "UNREGISTERED"),
        ("twice_STRESS", 4, 2, 1, 1, False, "REPEATED"),
    ]


def test_signals_join_on_exact_timestamp_and_duplicates_fan_out(spark, tmp_path):
    rows = make_series("HR", [60, None], step=0) + make_series("EDA", [1, 2], step=0)
    rows += [sample("HR", 1, 70), sample("EDA", 1.000001, 3), sample("EDA", 1, 4, "S2")]
    joined_df = measurements.join_signals(
        spark, append_input_tables(tmp_path, measurements=rows)
    )
    assert collect_sorted_tuples(joined_df, "hr", "eda") == [
        (None, 1),
        (None, 2),
        (60, 1),
        (60, 2),
    ]


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    """Write inputs for four five-minute stages. The first three have a rating and samples in their first minute."""
    rows = [
        sample("IBI", -1, 1.0),
        *make_series("IBI", [0.9] * 5),
        *make_series("EDA", [1, 3, 2], step=2),
    ]
    rows += [
        sample(axis, 0, value)
        for axis, value in (("ACC_X", 3), ("ACC_Y", 0), ("ACC_Z", 4))
    ]
    rows += [sample("EDA", 300, 4), sample("EDA", 600, 3)]
    for start in (0, 300, 600):
        rows += [
            *make_series("HR", [90, 100, 110], start),
            sample("TEMP", start, 31 if start == 300 else 30),
        ]
    protocol = {"session_type": "STRESS", "protocol_version": "V1"}
    return append_input_tables(
        tmp_path_factory.mktemp("staged"),
        measurements=rows,
        dim_subjects=[{"subject_id": "S1", "age": 20}],
        dim_sessions=[session()],
        markers=[
            {
                "subject_id": "S1",
                "session_type": "STRESS",
                "marker_time": timestamp_at(300 * n),
            }
            for n in range(5)
        ],
        protocol_stages=[
            protocol | {"stage_id": s, "stage_name": s, "stage_order": n}
            for n, s in enumerate("abcd", 1)
        ],
        stress_reports=[
            {"subject_id": "S1", "stage_name": name, "self_reported_stress": rating}
            for name, rating in (("a", 1), ("a", 2), ("a", 11), ("b", 5), ("c", 8))
        ],
    )


def test_stage_metrics_aggregate_samples_between_consecutive_markers(spark, staged):
    full_metrics_df = features.full_stage_metrics(spark, staged)
    first, second, _, last = collect_records(full_metrics_df.orderBy("stage_order"))
    # The first IBI differs by 100 ms from the one before the stage. At baseline the index is 0.1 * (1 - 10 / 100).
    expected = {
        "avg_hr": 100,
        "hr_std": 10,
        "hrv_sdnn": 0,
        "hrv_rmssd": 100 / 5**0.5,
        "hrv_pnn50": 20,
        "max_eda": 3,
    }
    expected |= {
        "stress_index": 0.09,
        "self_reported_stress": 2,
        "eda_auc": 9,
        "eda_peaks_count": 1,
    }
    expected |= {"avg_acceleration": 5, "exertion_level": "ZONE_1_EASY"}
    assert select_expected_fields(first, expected) == pytest.approx(expected)
    expected = {
        "stress_index": 0.59,
        "temp_change_from_baseline": 1,
        "hrv_rmssd": None,
        "eda_auc": 0,
    }
    assert select_expected_fields(second, expected) == pytest.approx(expected)
    assert (
        last["stage_name"],
        last["avg_hr"],
        last["eda_auc"],
        last["exertion_level"],
    ) == ("d", None, None, None)
    basic_metrics_df = features.session_stage_metrics(spark, staged)
    assert_same_rows(basic_metrics_df, full_metrics_df.select(basic_metrics_df.columns))


def test_stress_index_validation_computes_pearson_and_spearman_correlations(
    spark, staged
):
    # Stress indexes 0.09, 0.59 and 0.29 correspond to ratings 2, 5 and 8.
    expected = {
        "stages": 3,
        "avg_self_reported": 5,
        "pearson_r": 0.6 / (0.38 / 3 * 18) ** 0.5,
        "spearman_r": 0.5,
    }
    actual = collect_records(
        features.stress_index_validation(spark, staged).orderBy("protocol_version")
    )
    assert [row["protocol_version"] for row in actual] == ["ALL", "V1"]
    assert [select_expected_fields(row, expected) for row in actual] == [
        pytest.approx(expected)
    ] * 2


def test_query_audit_estimates_cost_and_flags_recent_successful_queries(
    spark, tmp_path
):
    job_stats = {
        "start_time": timestamp_at(0),
        "end_time": timestamp_at(2.9),
        "total_slot_ms": 1235,
        "total_bytes_processed": TB,
    }
    jobs = [
        make_job("a", 2 * TB, **job_stats),
        make_job("b", TB, cache_hit=True),
        make_job("c", None),
    ]
    jobs += [
        make_job("failed", TB, error_result="no"),
        make_job("old", TB, -2 * DAY),
        make_job("load", TB, job_type="LOAD"),
    ]
    columns = (
        "estimated_cost_usd",
        "execution_time_sec",
        "billing_efficiency",
        "cost_flag",
        "cache_status",
    )
    assert collect_sorted_tuples(
        costs.query_audit(spark, append_input_tables(tmp_path, job_log=jobs)),
        "job_id",
        *columns,
    ) == [
        ("a", 12.5, 2, 2, "EXPENSIVE", "No Cache"),
        ("b", 6.25, None, None, "MODERATE", "Cache Hit"),
        ("c", None, None, None, "EFFICIENT", "No Cache"),
    ]


def test_budget_status_compares_current_month_usage_to_per_user_quota(spark, tmp_path):
    jobs = [
        make_job("1", 3 * TB, user_email="a"),
        make_job("2", TB, user_email="a"),
        make_job("3", 5 * TB),
    ]
    jobs += [
        make_job("4", None, user_email="b"),
        make_job("last month", 9 * TB, -20 * DAY, user_email="b"),
    ]
    data_dir = append_input_tables(tmp_path, job_log=jobs)
    actual = collect_sorted_tuples(
        costs.user_budget_status(spark, data_dir, quota_tb=5),
        "user_email",
        "quota_used_pct",
        "status",
    )
    assert actual == [(None, 100, "ALERT"), ("a", 80, "WARNING"), ("b", 0, "HEALTHY")]


def test_cost_anomalies_use_trailing_30_day_baseline_with_idle_days_as_zero(
    spark, tmp_path
):
    jobs = [make_job(f"usual {day}", TB // 10, day * DAY) for day in range(32)] + [
        make_job("one more byte", 1, 31 * DAY)
    ]
    jobs += [
        make_job("b", 30 * TB, 70 * DAY),
        make_job("z", None, 71 * DAY),
        make_job("a", 0, 71 * DAY),
    ]
    *warmup_days, steady_day, extra_byte_day, spike_day, zero_cost_day = (
        collect_records(
            costs.query_cost_anomalies(
                spark, append_input_tables(tmp_path, job_log=jobs)
            ).orderBy("query_date")
        )
    )
    assert [
        day["is_anomaly"]
        for day in (*warmup_days, steady_day, extra_byte_day, spike_day)
    ] == [None] * 30 + [False, True, True]
    expected = {
        "query_count": 2,
        "baseline_tb": 1,
        "baseline_stddev_tb": 30**0.5,
        "is_anomaly": False,
    }
    assert (
        select_expected_fields(zero_cost_day, expected) == pytest.approx(expected)
        and zero_cost_day["top_job_id"] == "a"
    )


def test_storage_costs_and_layout_recommendations_cover_non_empty_tables(
    spark, tmp_path
):
    stats = [
        {
            "table_name": "dimension",
            "row_count": 100_001,
            "size_bytes": 512 * GB,
            "partitioning_type": "",
        },
        {"table_name": "Fact_x", "row_count": 10_000, "partitioning_type": "DAY"},
        {
            "table_name": "fact",
            "row_count": 100_000,
            "size_bytes": 0,
            "clustering_ordinal_positions": [1],
        },
        {
            "table_name": "fact_empty",
            "row_count": 0,
            "size_bytes": GB,
            "partitioning_type": "DAY",
        },
    ]
    data_dir = append_input_tables(tmp_path, table_stats=stats)
    costs_df = costs.storage_costs(spark, data_dir)
    assert collect_as_map(costs_df, "table_name", "table_category") == {
        "dimension": "Dimension",
        "Fact_x": "Other",
        "fact": "Other",
    }
    assert list(collect_single_record(costs_df.filter("size_gb > 0")).values())[
        2:5
    ] == [512, 10.24, 3.125]
    assert collect_sorted_tuples(
        costs.layout_recommendations(spark, data_dir),
        "table_name",
        "recommendation_type",
        "priority",
    ) == [
        ("Fact_x", "PARTITION_FILTER", "LOW"),
        ("dimension", "CLUSTERING", "MEDIUM"),
        ("dimension", "PARTITIONING", "HIGH"),
    ]
