"""Tests for the CLI and the commands that run against a populated warehouse."""

import pyarrow.parquet as pq
import pytest

from pulseloom import commands
from pulseloom.cli import main
from pulseloom.jobs.reports import REPORTS
from tests import awkward_study
from tests.builders import append_input_tables, collect_single_record
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    data_dir = str(data_root / "sf0.001")
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    assert main(["create_star_schema", data_dir, "--warehouse-dir", warehouse_dir]) == 0
    assert main(["rebuild", warehouse_dir]) == 0
    return data_dir, warehouse_dir


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_stored_tables_matches_reference_query(spark, built, name):
    data_dir, warehouse_dir = built
    assert_same_rows(
        commands.report(spark, warehouse_dir, name), run_reference_query(data_dir, name)
    )


def test_sql_resolves_tables_and_view_by_name(spark, built):
    data_dir, warehouse_dir = built
    assert main(["update", warehouse_dir, "--as-of", "2025-02-21"]) == 0
    query_by_relation = {
        "derived_stress_indicators": "stress_indicators",
        "vw_data_quality_report": "data_quality_report",
    }
    for relation, query_name in query_by_relation.items():
        actual_df = commands.sql(
            spark, warehouse_dir, f"SELECT * FROM {relation}"
        ).drop("subject_bucket")
        assert_same_rows(actual_df, run_reference_query(data_dir, query_name))
    assert spark.catalog.currentDatabase() == "default"


def test_default_slice_filters_can_be_overridden(spark, study_dir, tmp_path):
    overrides = [
        "--start=",
        "--subject-id=",
        "--session-type=",
        "--signal-type=EDA",
        "--columns=signal_type,value",
    ]
    assert (
        main(
            [
                "slice_measurements",
                study_dir,
                *overrides,
                "--limit=7",
                f"--output={tmp_path}/slice",
            ]
        )
        == 0
    )
    output = pq.read_table(tmp_path / "slice")
    assert (
        output.column_names == ["signal_type", "value"]
        and output["signal_type"].to_pylist() == ["EDA"] * 7
    )


def test_budget_check_fails_on_alert_or_unreadable_log(spark, study_dir, tmp_path):
    assert main(["check_budget", study_dir, "--quota-tb", "1000"]) == 0
    assert main(["check_budget", study_dir, "--quota-tb", "0.001"]) == 1
    assert main(["check_budget", str(tmp_path)]) == 1
    (tmp_path / "job_log.parquet").write_text("corrupted for the test")
    assert main(["check_budget", str(tmp_path)]) == 1


def test_cost_report_includes_recommendations_and_last_ten_days_of_usage(
    spark, study_dir
):
    report = commands.cost_report(spark, study_dir)
    assert_same_rows(
        report["recommendations"],
        run_reference_query(study_dir, "layout_recommendations"),
    )
    daily_usage = run_reference_query(study_dir, "daily_query_usage").sort_by(
        "query_date"
    )
    assert_same_rows(report["recent_usage"], daily_usage[-10:])


def test_cost_report_handles_missing_job_log(spark, tmp_path):
    summary = collect_single_record(
        commands.cost_report(
            spark,
            append_input_tables(tmp_path, table_stats=awkward_study.table_stats()),
        )["summary"]
    )
    assert summary["recommendation_count"] > 0 and summary["total_storage_gb"] > 0
    assert (summary["total_queries"], summary["avg_cache_hit_rate"]) == (0, None)
