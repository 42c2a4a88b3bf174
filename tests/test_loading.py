"""Tests for interrupted and retried loads. The uploads are synthetic, and one is deliberately corrupted."""

import pytest

from pulseloom.jobs import loading
from pulseloom.queries.loading import build_from_raw_files, load_sensor_files
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS
from pulseloom.warehouse.derived_tables import SEGMENTS, ZONE_SUMMARY
from tests.builders import (
    DAY,
    EPOCH,
    collect_as_map,
    append_input_tables,
    sample,
    make_series,
    session,
    table,
    collect_sorted_tuples,
    make_upload,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

UPLOADS = [
    make_upload("STRESS/done/HR.csv", EPOCH, 1, 10),
    make_upload("STRESS/half/HR.csv", EPOCH, 1, 20, 21),
    make_upload("STRESS/half/EDA.csv", EPOCH, 1, "corrupted for the test"),
    make_upload("STRESS/half/TEMP.csv", EPOCH, 1),
    make_upload("AEROBIC/new/HR.csv", EPOCH + 5 * DAY, 1, 30),
]


@pytest.fixture(scope="module")
def delivery(spark):
    return loading.prepare_upload_batch(
        table(spark, "sensor_files", UPLOADS), table(spark, "known_issues")
    )


def seed_warehouse(warehouse):
    spark = warehouse.spark
    rows = [
        sample("HR", 0, 1, "done"),
        sample("EDA", 0, 3, "half"),
        *[sample("HR", 0, 4, "other")] * 2,
    ]
    warehouse.append(
        MEASUREMENTS,
        table(
            spark,
            "measurements",
            rows + make_series("HR", [2, 2], step=-DAY, subject="half"),
        ),
    )
    warehouse.append(SESSIONS, table(spark, "dim_sessions", [session("done")]))
    return warehouse


def values_in(warehouse):
    return [
        value
        for (value,) in collect_sorted_tuples(warehouse.read(MEASUREMENTS), "value")
    ]


@pytest.mark.parametrize(
    ("stopped_table", "moment"),
    [(MEASUREMENTS, "after"), (SESSIONS, "before"), (SESSIONS, "after")],
)
def test_retried_load_matches_uninterrupted_load(
    warehouse, delivery, stopping, stopped_table, moment
):
    seeded_warehouse = seed_warehouse(warehouse)
    with stopping(seeded_warehouse, stopped_table, moment):
        loading.load_sessions(seeded_warehouse, delivery)
    if stopped_table == MEASUREMENTS:
        assert collect_sorted_tuples(seeded_warehouse.read(SESSIONS), "subject_id") == [
            ("done",)
        ]
    loading.load_sessions(seeded_warehouse, delivery)
    assert values_in(seeded_warehouse) == [1, 4, 4, 20, 21, 30]
    assert collect_sorted_tuples(seeded_warehouse.read(SESSIONS), "subject_id") == [
        ("done",),
        ("half",),
        ("new",),
    ]


def test_retried_upsert_replaces_only_series_with_incoming_samples(
    warehouse, delivery, stopping
):
    seeded_warehouse = seed_warehouse(warehouse)
    with stopping(seeded_warehouse, MEASUREMENTS, "after"):
        loading.upsert_series(seeded_warehouse, delivery)
    assert set(values_in(seeded_warehouse)) >= {1, 2, 3, 4}
    loading.upsert_series(seeded_warehouse, delivery)
    assert values_in(seeded_warehouse) == [3, 4, 4, 10, 20, 21, 30]


def test_repeated_append_duplicates_measurements_and_sessions(warehouse, delivery):
    seeded_warehouse = seed_warehouse(warehouse)
    loading.append_sessions(seeded_warehouse, delivery)
    report_df = loading.append_load(seeded_warehouse, delivery)
    assert collect_sorted_tuples(
        report_df.filter("session_id = 'half_STRESS'"), *report_df.columns[1:]
    ) == [(5, 7, 4, 2, 2 / 60)]
    assert values_in(seeded_warehouse) == [
        1,
        2,
        2,
        3,
        4,
        4,
        10,
        10,
        20,
        20,
        21,
        21,
        30,
        30,
    ]


def test_loads_single_subject_and_reports_rejected_files(
    spark, warehouse, tmp_path, caplog
):
    data_dir = append_input_tables(tmp_path, sensor_files=UPLOADS, known_issues=[])
    with caplog.at_level("INFO", "pulseloom"):
        load_sensor_files(spark, data_dir, str(warehouse.root), subjects=["half"])
    assert values_in(warehouse) == [20, 21]
    rejected = collect_as_map(
        warehouse.read(loading.REJECTED_FILES), "signal", "status"
    )
    assert rejected == {
        "EDA": "BAD_DATA",
        "ACC": "MISSING",
        "BVP": "MISSING",
        "IBI": "MISSING",
    }
    assert "STRESS: 1 sessions loaded, 0 skipped" in caplog.text
