"""Tests that streams with out-of-order batches and restarts match the reference SQL over the full input."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from pulseloom import commands
from pulseloom.queries import loading, streams
from pulseloom.sources.inputs import stream_table
from pulseloom.sources.literals import create_dataframe
from pulseloom.streaming import budget, effort, hrv, minutes, sensor_load, stress
from pulseloom.warehouse import Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS
from tests import awkward_study
from tests.awkward_study import SECONDS_TO_MIDNIGHT
from tests.builders import (
    DAY,
    EPOCH,
    timestamp_at,
    collect_as_map,
    append_input_tables,
    sample,
    make_series,
    session,
    collect_sorted_tuples,
    make_upload,
)
from tests.comparison import assert_same_rows, run_reference_query

pytestmark = pytest.mark.usefixtures("side_by_side")

# Maps each stream to its source table and the write where a failure is injected in its second batch.
FAILURE_POINTS = {
    "stream_minute_signals": ("measurements", minutes.LIVE_MINUTES.parts, "after"),
    "stream_effort_points": ("measurements", effort.LIVE_EFFORT.parts, "before"),
    "stream_hrv_metrics": ("measurements", hrv.LIVE_HRV.parts, "after"),
    "stream_stress_alerts": ("measurements", stress.LIVE_ALERTS.parts, "before"),
    "stream_budget_status": ("job_log", budget.QUERY_CHARGES, "after"),
    "stream_sensor_load": ("sensor_files", MEASUREMENTS, "after"),
}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return append_input_tables(
        tmp_path_factory.mktemp("whole"), **awkward_study.build_tables()
    )


@pytest.fixture(scope="module")
def fed_in_pieces(spark, whole, stopping, tmp_path_factory):
    """Yield futures for each stream's result after three batches. Streams run concurrently, as in production."""
    baselines = [
        row.values()
        for row in run_reference_query(whole, "subject_baselines").to_pylist()
    ]

    def run_in_batches(name, folder):
        (source, *failure_point), tables = (
            FAILURE_POINTS[name],
            awkward_study.build_tables(),
        )
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        rows = tables.pop(source)
        warehouse.fill_once(
            stress.BASELINES,
            create_dataframe(spark, baselines, stress.BASELINES.columns),
        )
        append_input_tables(folder, **tables)

        def process_batch(batch_rows):
            return getattr(streams, name)(
                spark,
                append_input_tables(folder, **{source: batch_rows}),
                str(warehouse.root),
            )

        process_batch(rows[::3])
        with stopping(warehouse, *failure_point):
            process_batch(rows[1::3])
        commands.compact(spark, str(warehouse.root), tolerated_files=1)
        return process_batch(rows[2::3])

    with ThreadPoolExecutor(len(FAILURE_POINTS)) as pool:
        yield {
            name: pool.submit(run_in_batches, name, tmp_path_factory.mktemp(name))
            for name in FAILURE_POINTS
        }


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_batches_and_restarts_do_not_change_the_result(whole, fed_in_pieces, name):
    assert_same_rows(fed_in_pieces[name].result(), run_reference_query(whole, name))


def test_late_beat_updates_next_non_empty_window_regardless_of_gap(
    spark, warehouse, tmp_path
):
    def ingest_and_get_rmssd(beats):
        hrv_df = streams.stream_hrv_metrics(
            spark,
            append_input_tables(tmp_path, measurements=beats),
            str(warehouse.root),
        )
        return collect_as_map(hrv_df, "window_start", "rmssd")

    start_offsets = [0, 30 * DAY, 60 * DAY]
    assert ingest_and_get_rmssd(
        [
            beat
            for offset in start_offsets
            for beat in make_series("IBI", [1.0] * 5, offset)
        ]
    ) == {
        timestamp_at(30 * DAY): 0,
        timestamp_at(60 * DAY): 0,
    }
    assert ingest_and_get_rmssd(
        [sample("IBI", -DAY, 1.0), sample("IBI", 10 * DAY, 0.5)]
    ) == {
        timestamp_at(0): 0,
        timestamp_at(30 * DAY): pytest.approx(500 / 5**0.5),
        timestamp_at(60 * DAY): 0,
    }


def test_late_rows_merge_split_and_retract_alerts_across_midnight(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(eda_by_minute, **tables):
        rows = [
            sample("EDA", SECONDS_TO_MIDNIGHT + 60 * minute, value)
            for minute, value in eda_by_minute.items()
        ]
        data_dir = append_input_tables(tmp_path, measurements=rows, **tables)
        alerts_df = streams.stream_stress_alerts(spark, data_dir, str(warehouse.root))
        alert_rows = collect_sorted_tuples(alerts_df, "alert_start", "stressed_minutes")
        return [
            ((start - timestamp_at(SECONDS_TO_MIDNIGHT)).total_seconds() / 60, duration)
            for start, duration in alert_rows
        ]

    baseline_eda = {-SECONDS_TO_MIDNIGHT // 60: 2}
    assert ingest_and_get_alerts(
        baseline_eda | {-2: 3, -1: 3, 1: 3}, dim_sessions=[session()]
    ) == [(-2, 2), (1, 1)]
    assert ingest_and_get_alerts({0: 3}) == [(-2, 4)]
    assert ingest_and_get_alerts({-1: 0}) == [(-2, 1), (0, 2)]
    assert ingest_and_get_alerts({0: 0, 1: 0}) == [(-2, 1)]


def test_rejected_files_are_recorded_once_with_their_reason(
    spark, warehouse, tmp_path, stopping
):
    files = [
        make_upload("STRESS/S1/HR.csv", EPOCH, 1, 60),
        make_upload("STRESS/S1/EDA.csv", EPOCH, 0),
    ]
    data_dir = append_input_tables(tmp_path, sensor_files=files, known_issues=[])
    with stopping(warehouse, MEASUREMENTS, "before"):
        streams.stream_sensor_load(spark, data_dir, str(warehouse.root))
    streams.stream_sensor_load(spark, data_dir, str(warehouse.root))
    assert collect_as_map(
        warehouse.read(sensor_load.LIVE_REJECTED_FILES), "path", "status"
    ) == {"STRESS/S1/EDA.csv": "BAD_RATE"}


def test_stream_reads_new_file_with_old_modification_time(spark, warehouse, tmp_path):
    data_dir = append_input_tables(tmp_path, measurements=make_series("HR", [60]))
    streams.stream_minute_signals(spark, data_dir, str(warehouse.root))
    append_input_tables(tmp_path, measurements=make_series("HR", [80]))
    os.utime(max(tmp_path.glob("measurements.parquet/*")), (DAY, DAY))
    assert collect_sorted_tuples(
        streams.stream_minute_signals(spark, data_dir, str(warehouse.root)), "avg_hr"
    ) == [(70,)]


def test_running_stream_processes_newly_arrived_files(spark, warehouse, tmp_path):
    data_dir = append_input_tables(tmp_path, measurements=make_series("HR", [60]))
    query = minutes.stream_minute_signals(
        warehouse, stream_table(spark, data_dir, "measurements"), "1 second"
    )
    try:
        query.processAllAvailable()
        append_input_tables(tmp_path, measurements=make_series("HR", [70, 80]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        minutes.LIVE_MINUTES.read(warehouse), "avg_hr", "hr_std"
    ) == [(70, 10)]
    assert collect_sorted_tuples(
        warehouse.read(minutes.LIVE_MINUTES.parts), "batch_id"
    ) == [(0,), (1,)]


def test_warehouse_stream_reads_new_loads_and_ignores_rewrites(
    spark, warehouse, tmp_path
):
    root = str(warehouse.root)
    for subject in ("a", "b", "c"):
        file = make_upload(f"STRESS/{subject}/HR.csv", EPOCH, 1, 60, 64)
        loading.load_sensor_files(
            spark,
            append_input_tables(tmp_path, sensor_files=[file], known_issues=[]),
            root,
        )
        streams.stream_minute_signals(spark, root, root)
        commands.compact(spark, root, tolerated_files=1)
    live_df = commands.sql(
        spark,
        root,
        "SELECT subject_id, hr_std * hr_std AS variance FROM live_minute_signals",
    )
    assert collect_as_map(live_df, "subject_id", "variance") == pytest.approx(
        {"a": 8, "b": 8, "c": 8}
    )


def test_micro_batch_write_volume_is_independent_of_warehouse_size(
    spark, tmp_path, rows_written
):
    stream_names = (
        "stream_minute_signals",
        "stream_effort_points",
        "stream_hrv_metrics",
        "stream_stress_alerts",
    )

    def generate_measurements(subjects, start):
        signal_values = {"HR": 90 + start, "EDA": 2, "IBI": 1}
        for subject, (signal, value) in product(subjects, signal_values.items()):
            yield from make_series(
                signal, [value] * 6, start, subject=subject, kind="AEROBIC"
            )

    def count_incremental_writes(n_subjects):
        folder = tmp_path / f"of_{n_subjects}"
        subjects = [f"f{number}" for number in range(n_subjects)]
        subject_rows = [{"subject_id": subject, "age": 30} for subject in subjects]
        append_input_tables(
            folder,
            dim_subjects=subject_rows,
            dim_sessions=[session(subject, "AEROBIC") for subject in subjects],
        )

        def process_batch(rows):
            data_dir = append_input_tables(folder, measurements=rows)
            with ThreadPoolExecutor(len(stream_names)) as pool:
                list(
                    pool.map(
                        lambda name: getattr(streams, name)(
                            spark, data_dir, str(folder / name)
                        ),
                        stream_names,
                    )
                )

        process_batch(generate_measurements(subjects, 0))
        with rows_written(tmp_path) as counts:
            process_batch(generate_measurements(subjects[:20], 60))
        return counts

    small_counts = count_incremental_writes(30)
    large_counts = count_incremental_writes(300)
    assert (
        small_counts == large_counts
        and small_counts[stress.LIVE_ALERTS.parts.name] == 20
    )
