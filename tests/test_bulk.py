"""Large loads must limit task size and minimize fact table shuffles. All samples and uploads are synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pulseloom.jobs import loading, refresh
from pulseloom.queries.features import exercise_zones
from pulseloom.queries.loading import compact_measurements, register_sessions
from pulseloom.queries.measurements import reconcile_loads
from pulseloom.sources.inputs import read_table
from pulseloom.sources.paths import unique_name
from pulseloom.warehouse import Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS
from pulseloom.warehouse.base_tables import SUBJECTS as ROSTER
from pulseloom.warehouse.derived_tables import ZONES
from tests.builders import (
    DAY,
    EPOCH,
    START,
    timestamp_at,
    collect_as_map,
    append_input_tables,
    make_series,
    table,
    make_upload,
)

ROWS_PER_TASK = 500
SUBJECTS = [f"S{number}" for number in range(40)]
SAMPLES = [
    row
    for subject in SUBJECTS
    for row in make_series("HR", range(60, 160), subject=subject, kind="AEROBIC")
]


@pytest.fixture
def scaled(spark):
    """Return a Spark session where ``SAMPLES`` spans many tasks but small key sets can still be broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.pulseloom.rowsPerTask", ROWS_PER_TASK)
    return session


@contextmanager
def measured(spark):
    """Collect per-stage row counts on exit: input (``read``), shuffle write (``shuffled``), shuffle read per task (``received``)."""
    context = spark.sparkContext
    job_group = unique_name()
    metrics = SimpleNamespace()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.read = [attempt.inputRecords() for attempt in attempts]
    metrics.shuffled = [attempt.shuffleWriteRecords() for attempt in attempts]
    metrics.received = [
        attempt.shuffleReadRecords() / max(attempt.numTasks(), 1)
        for attempt in attempts
    ]


def create_populated_warehouse(spark, base_dir, uploads=()):
    """Return a warehouse populated with ``SAMPLES`` and a batch prepared from ``uploads``."""
    data_dir = append_input_tables(
        base_dir / "data", measurements=SAMPLES, sensor_files=uploads, known_issues=[]
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    warehouse.fill_once(MEASUREMENTS, read_table(spark, data_dir, "measurements"))
    inputs = (
        read_table(spark, data_dir, name) for name in ("sensor_files", "known_issues")
    )
    return warehouse, loading.prepare_upload_batch(*inputs)


def read_parquet_metadata(base_dir, table=MEASUREMENTS):
    return [
        pq.read_metadata(file)
        for file in base_dir.glob(f"warehouse/{table.name}/*/*.parquet")
    ]


def test_initial_load_splits_large_date_partition_into_delta_encoded_files(
    scaled, tmp_path
):
    original_conf = scaled.conf.getAll
    create_populated_warehouse(scaled, tmp_path)
    rows_per_file = [footer.num_rows for footer in read_parquet_metadata(tmp_path)]
    assert (
        sum(rows_per_file) == len(SAMPLES) and max(rows_per_file) <= 3 * ROWS_PER_TASK
    )
    assert all(
        "DELTA_BYTE_ARRAY" in footer.row_group(0).column(0).encodings
        for footer in read_parquet_metadata(tmp_path)
    )
    assert scaled.conf.getAll == original_conf


def test_upsert_does_not_shuffle_unchanged_series(scaled, tmp_path):
    warehouse, batch = create_populated_warehouse(
        scaled, tmp_path, [make_upload("AEROBIC/S0/HR.csv", EPOCH, 1, 70, 71)]
    )
    with measured(scaled) as metrics:
        counts = collect_as_map(
            loading.upsert_series(warehouse, batch), "session_id", "row_count"
        )
    assert counts == {f"{subject}_AEROBIC": 100 for subject in SUBJECTS} | {
        "S0_AEROBIC": 2
    }
    assert 0 < sum(metrics.shuffled) < len(SAMPLES) / 4


def test_compaction_splits_large_date_partition_across_tasks(scaled, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data", measurements=SAMPLES + SAMPLES[:200]
    )
    compact_measurements(scaled, data_dir, str(tmp_path / "warehouse"))
    rows_per_file = [footer.num_rows for footer in read_parquet_metadata(tmp_path)]
    assert (
        sum(rows_per_file) == len(SAMPLES) and max(rows_per_file) <= 3 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("moved", [3, 3000])
def test_compaction_deduplicates_ids_across_date_partitions(scaled, tmp_path, moved):
    resent_rows = [
        row
        | {
            "measurement_timestamp": timestamp_at(DAY),
            "value": None,
            "loaded_at": timestamp_at(1 if index % 2 else -1),
        }
        for index, row in enumerate(SAMPLES[:moved])
    ]
    compacted_df = compact_measurements(
        scaled,
        append_input_tables(tmp_path, measurements=SAMPLES + resent_rows + resent_rows),
    )
    expected = {
        row["measurement_id"]: row["value"] for row in SAMPLES + resent_rows[1::2]
    }
    assert collect_as_map(compacted_df, "measurement_id", "value") == expected


def test_resume_load_does_not_shuffle_other_sessions_in_same_partition(
    scaled, tmp_path
):
    warehouse, batch = create_populated_warehouse(
        scaled, tmp_path, [make_upload("AEROBIC/S0/EDA.csv", EPOCH, 4, 1, 2, 3)]
    )
    with measured(scaled) as metrics:
        counts = collect_as_map(
            loading.resume_load(warehouse, batch), "session_id", "rows_after"
        )
    assert counts == {f"{subject}_AEROBIC": 100 for subject in SUBJECTS} | {
        "S0_AEROBIC": 3
    }
    assert 0 < sum(metrics.shuffled) < len(SAMPLES) / 4


def test_append_counts_distinct_ids_of_skewed_session_in_small_tasks(scaled, tmp_path):
    warehouse, batch = create_populated_warehouse(
        scaled, tmp_path, [make_upload("AEROBIC/S0/HR.csv", EPOCH, 1, *[70] * 2000)]
    )
    with measured(scaled) as metrics:
        report = loading.append_load(warehouse, batch).collect()
    counts = {
        row.session_id: (row.rows_before, row.rows_after, row.distinct_ids)
        for row in report
    }
    assert counts == {f"{subject}_AEROBIC": (100, 100, 100) for subject in SUBJECTS} | {
        "S0_AEROBIC": (100, 2100, 2000)
    }
    assert 0 < max(metrics.received) <= 1.2 * ROWS_PER_TASK


def test_write_parallelism_for_single_date_scales_with_sample_count(scaled, tmp_path):
    scaled.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    uploads = [
        make_upload(f"STRESS/{subject}/HR.csv", EPOCH, 1, *[70] * 121)
        for subject in SUBJECTS
    ]
    data_dir = append_input_tables(
        tmp_path / "data", sensor_files=uploads, known_issues=[]
    )
    sessions_df = register_sessions(scaled, data_dir, str(tmp_path / "warehouse"))
    assert collect_as_map(
        sessions_df, "subject_id", "duration_minutes"
    ) == dict.fromkeys(SUBJECTS, 2)
    rows_per_file = [footer.num_rows for footer in read_parquet_metadata(tmp_path)]
    assert (
        sum(rows_per_file) == 121 * len(SUBJECTS)
        and max(rows_per_file) <= 3 * ROWS_PER_TASK
    )


def test_skewed_session_is_reconciled_exactly_in_small_tasks(scaled, tmp_path):
    skewed_rows = make_series("HR", [70] * 2000) + make_series(
        "HR", [70] * 30 + [71] * 20 + [None] * 10
    )
    data_dir = append_input_tables(
        tmp_path, measurements=SAMPLES + skewed_rows, dim_subjects=[], dim_sessions=[]
    )
    with measured(scaled) as metrics:
        report = reconcile_loads(scaled, data_dir).collect()
    counts = {
        row.session_id: (row.fact_rows, row.distinct_ids, row.conflicting_ids)
        for row in report
    }
    assert counts == {f"{subject}_AEROBIC": (100, 100, 0) for subject in SUBJECTS} | {
        "S1_STRESS": (2060, 2000, 30)
    }
    assert 0 < max(metrics.received) <= 1.2 * ROWS_PER_TASK


def test_zones_in_large_date_partition_are_sorted_in_small_tasks(scaled, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data",
        dim_subjects=[{"subject_id": subject, "age": 30} for subject in SUBJECTS],
    )
    for offset in range(0, len(SAMPLES), ROWS_PER_TASK):
        append_input_tables(
            tmp_path / "data", measurements=SAMPLES[offset : offset + ROWS_PER_TASK]
        )
    scaled.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    exercise_zones(scaled, data_dir, str(tmp_path / "warehouse"))
    rows_per_file = [
        footer.num_rows for footer in read_parquet_metadata(tmp_path, ZONES)
    ]
    assert (
        sum(rows_per_file) == len(SAMPLES) and max(rows_per_file) <= 3 * ROWS_PER_TASK
    )


def test_summary_refresh_detects_new_files_without_rescanning_existing_samples(
    scaled, tmp_path
):
    warehouse, _ = create_populated_warehouse(scaled, tmp_path)
    refresh.refresh_daily_summaries(warehouse, warehouse.scan(MEASUREMENTS), START)
    warehouse.append(MEASUREMENTS, table(scaled, "measurements", SAMPLES[:2]))
    with measured(scaled) as metrics:
        summaries_df = refresh.refresh_daily_summaries(
            warehouse, warehouse.scan(MEASUREMENTS), START
        )
    assert collect_as_map(
        summaries_df, "subject_id", "measurement_count"
    ) == dict.fromkeys(SUBJECTS, 100) | {"S0": 102}
    assert 0 < sum(metrics.read) < len(SAMPLES) / 4


def test_initial_refresh_scans_samples_at_most_five_times_without_full_shuffle(
    scaled, tmp_path
):
    warehouse, _ = create_populated_warehouse(scaled, tmp_path)
    warehouse.append(
        ROSTER,
        table(
            scaled,
            "dim_subjects",
            [{"subject_id": subject, "age": 30} for subject in SUBJECTS],
        ),
    )
    with measured(scaled) as metrics:
        refresh.refresh_warehouse(warehouse, START)
    zone_table_scans = 3
    assert (
        sum(row_count >= len(SAMPLES) for row_count in metrics.read)
        <= 5 + zone_table_scans
    )
    assert max(metrics.shuffled) < len(SAMPLES)
    rows_per_file = [
        footer.num_rows for footer in read_parquet_metadata(tmp_path, ZONES)
    ]
    assert (
        sum(rows_per_file) == len(SAMPLES) and max(rows_per_file) <= 3 * ROWS_PER_TASK
    )
