"""Check physical plans for join strategies, shuffles, predicate pushdown and pruning."""

import re

import pytest

from pulseloom.operators import timeseries
from pulseloom.plans.study import Study
from pulseloom.queries import analytics, costs, features, measurements, uploads
from pulseloom.warehouse.base_tables import MEASUREMENTS
from tests.builders import DAY, timestamp_at, make_series, table


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_sessions,
        analytics.segment_distribution,
        analytics.recovery_summary,
        analytics.high_reactors,
        costs.frequent_expensive_queries,
        features.stage_eda_and_movement,
        measurements.flag_outliers,
        measurements.join_signals,
        measurements.signal_histogram,
        uploads.recover_headerless_files,
    ],
)
def test_large_input_plans_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    wide_spark, data_root, capsys, query
):
    plan = get_query_plan(query(wide_spark, str(data_root / "sf0.001")), capsys)
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, study_dir, capsys):
    plan = get_query_plan(Study(spark, study_dir).hrv, capsys)
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: .*", plan)
    assert (
        "EqualTo(signal_type,IBI)" in pushed_filters
        and "GreaterThanOrEqual(measurement_timestamp" in pushed_filters
    )
    assert "measurement_id" not in read_schema and "loaded_at" not in read_schema


def test_beats_are_shuffled_once_by_minute(spark, study_dir, capsys):
    beat_shuffle, minute_shuffle = re.findall(
        r"Arguments: hashpartitioning.*",
        get_query_plan(Study(spark, study_dir).hrv, capsys),
    )
    assert "window_start" in beat_shuffle and "window_start" not in minute_shuffle


def test_small_dimension_is_broadcast_to_avoid_fact_shuffle(spark, study_dir, capsys):
    plan = get_query_plan(Study(spark, study_dir).zones, capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_time_slice_prunes_fact_table_date_partitions(spark, warehouse, capsys):
    warehouse.append(
        MEASUREMENTS,
        table(spark, "measurements", make_series("HR", [1, 2, 3], step=DAY)),
    )
    catalog_df = timeseries.slice_measurements(
        warehouse.scan(MEASUREMENTS), timestamp_at(DAY + 1), "S1"
    )
    path_df = measurements.slice_measurements(
        spark, str(warehouse.root), timestamp_at(DAY + 1), "S1"
    )
    for df in (catalog_df, path_df):
        assert re.search(
            r"PartitionFilters: .*measurement_date#\d+ >= 2025-02-16",
            get_query_plan(df, capsys),
        )
        assert [row.value for row in df.collect()] == [3]
