"""Tests for sensor file parsing and validation. All contents are synthetic, and some are deliberately malformed."""

from datetime import UTC, datetime

import pytest

from pulseloom.operators import inventory
from pulseloom.operators.samples import expand_samples
from pulseloom.operators.sensor_files import (
    validate_files,
    validate_tag_files,
    event_markers,
    infer_missing_headers,
)
from tests import awkward_study
from tests.builders import (
    DAY,
    EPOCH,
    timestamp_at,
    collect_as_map,
    table,
    collect_sorted_tuples,
    make_upload,
)
from tests.comparison import assert_same_rows


def parse_samples(spark, *uploads, **options):
    samples_df = expand_samples(
        validate_files(table(spark, "sensor_files", uploads)), **options
    )
    return collect_sorted_tuples(
        samples_df, "measurement_timestamp", "measurement_id", "value"
    )


def test_sample_timestamps_use_line_index_and_skip_blank_lines(spark):
    assert parse_samples(
        spark, make_upload("STRESS/S1/BVP.csv", EPOCH, 64, 1, " ", 2, "nan")
    ) == [
        (timestamp_at(0), "S1_STRESS_BVP_0", 1),
        (timestamp_at(0.015625), "S1_STRESS_BVP_1", 2),
        (timestamp_at(0.03125), "S1_STRESS_BVP_2", None),
    ]


def test_acceleration_expands_to_one_row_per_axis_in_g(spark):
    actual = parse_samples(
        spark, make_upload("STRESS/S1/ACC.csv", f"{EPOCH},,", 32, "32,-64")
    )
    assert [(measurement_id[10:], value) for _, measurement_id, value in actual] == [
        ("ACC_X_0", 0.5),
        ("ACC_Y_0", -1),
        ("ACC_Z_0", None),
    ]


def test_ibi_samples_start_at_line_three_and_use_recorded_offsets(spark):
    actual = parse_samples(
        spark, make_upload("STRESS/S1/IBI.csv", f"{EPOCH}, IBI", "0,0.9", "12.5,0.8125")
    )
    assert actual == [(timestamp_at(12.5), "S1_STRESS_IBI_0", 0.8125)]


def test_keep_first_beat_includes_ibi_on_line_two(spark):
    uploads = [
        make_upload("STRESS/S1/IBI.csv", f"{EPOCH}, IBI", "0,0.9", "1,0.8"),
        make_upload("STRESS/S1/HR.csv", EPOCH, 1, 60),
    ]
    validated_df = validate_files(
        table(spark, "sensor_files", uploads), keep_first_beat=True
    )
    assert collect_sorted_tuples(expand_samples(validated_df), "value") == [
        (0.8,),
        (0.9,),
        (60,),
    ]


@pytest.mark.parametrize("lines_per_chunk", [1, 7, 20])
def test_parsed_samples_are_independent_of_chunk_size(spark, lines_per_chunk):
    actual = parse_samples(
        spark,
        make_upload("STRESS/S1/EDA.csv", EPOCH, 3, *range(20)),
        lines_per_chunk=lines_per_chunk,
    )
    assert actual == [(timestamp_at(n / 3), f"S1_STRESS_EDA_{n}", n) for n in range(20)]


def test_timestamps_are_exact_and_out_of_range_files_are_rejected(spark):
    max_offset_seconds = (
        int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp()) - EPOCH
    )
    uploads = [
        make_upload("STRESS/tiny_rate/HR.csv", EPOCH, "1e-320", 60, 61),
        make_upload("STRESS/one_sample/HR.csv", EPOCH, "1e-320", 60),
        make_upload(
            "STRESS/last_second/IBI.csv", f"{EPOCH},", "0,1", f"{max_offset_seconds},1"
        ),
        make_upload(
            "STRESS/beyond/IBI.csv",
            f"{EPOCH},",
            "0,1",
            f"{max_offset_seconds + 1},1",
            "5,1",
        ),
    ]
    statuses = collect_as_map(
        validate_files(table(spark, "sensor_files", uploads)), "subject_id", "status"
    )
    assert statuses == {
        "tiny_rate": "BAD_RATE",
        "one_sample": "OK",
        "last_second": "OK",
        "beyond": "BAD_DATA",
    }
    assert [time for time, *_ in parse_samples(spark, *uploads)] == [
        timestamp_at(0),
        timestamp_at(max_offset_seconds),
    ]


def test_chunked_validation_matches_whole_file_validation(wide_spark):
    files_df = table(wide_spark, "sensor_files", awkward_study.sensor_files())
    assert_same_rows(
        validate_files(files_df, long_file_bytes=0, lines_per_chunk=2),
        validate_files(files_df),
    )


def test_file_status_reports_first_failed_check(spark):
    lines_by_status = {
        "TOO_SHORT": ["later"],
        "BAD_START": ["later", "fast", "abc"],
        "BAD_RATE": [EPOCH, -1, "abc"],
        "BAD_DATA": [EPOCH, 1, 60, "abc"],
        "OK": [EPOCH, 1],
    }
    uploads = [
        make_upload(f"STRESS/{status}/HR.csv", *lines)
        for status, lines in lines_by_status.items()
    ]
    assert collect_as_map(
        validate_files(table(spark, "sensor_files", uploads)), "subject_id", "status"
    ) == {s: s for s in lines_by_status}


def test_markers_are_numbered_in_file_order_and_offset_from_earliest_timestamp(spark):
    files_df = table(
        spark,
        "sensor_files",
        [make_upload("STRESS/S1/tags.csv", EPOCH + 90, EPOCH, EPOCH)],
    )
    markers_df = event_markers(validate_tag_files(files_df))
    assert collect_sorted_tuples(markers_df, "event_number", "minutes_from_start") == [
        (1, 1.5),
        (2, 0),
        (3, 0),
    ]


def test_sessions_are_filtered_by_known_issues(spark):
    issue_codes = {
        "a": "test_not_performed",
        "b": "duplicated_data",
        "c": "loose_strap",
    }
    issues = [
        {"subject_id": subject, "session_type": "STRESS", "issue": code}
        for subject, code in issue_codes.items()
    ]
    folders_df = inventory.session_folders(
        table(spark, "sensor_files", [make_upload(f"STRESS/{s}/x") for s in "abcd"])
    )
    admissions_df = inventory.session_admission(
        folders_df, table(spark, "known_issues", issues)
    )
    assert set(
        collect_as_map(inventory.admitted(admissions_df), "subject_id", "issue")
    ) == {"c", "d"}
    assert set(
        collect_as_map(inventory.admitted(admissions_df, True), "subject_id", "issue")
    ) == {"b", "c", "d"}


def test_headerless_files_parse_all_lines_at_nominal_rate(spark):
    files_df = table(
        spark,
        "sensor_files",
        [
            make_upload("STRESS/a/HR.csv", EPOCH, 1, 60),
            make_upload("STRESS/a/EDA.csv", 1.5, 1.75),
            make_upload("STRESS/a/IBI.csv", "2.5,0.75"),
            make_upload("STRESS/a/TEMP.csv", "clock not set", 4, 30),
            make_upload("STRESS/a/BVP.csv", 1, "ERR"),
            make_upload("STRESS/b/HR.csv", "nan", 71),
            make_upload("STRESS/b/EDA.csv"),
        ],
    )
    samples_df = expand_samples(infer_missing_headers(files_df), keep=["start_source"])
    assert collect_sorted_tuples(
        samples_df, "measurement_id", "measurement_timestamp", "value", "start_source"
    ) == [
        ("a_STRESS_EDA_0", timestamp_at(0), 1.5, "SIBLINGS"),
        ("a_STRESS_EDA_1", timestamp_at(0.25), 1.75, "SIBLINGS"),
        ("a_STRESS_IBI_0", timestamp_at(2.5), 0.75, "SIBLINGS"),
        ("b_STRESS_HR_0", timestamp_at(DAY), None, "ARRIVAL"),
        ("b_STRESS_HR_1", timestamp_at(DAY + 1), 71, "ARRIVAL"),
    ]
    fallback_df = infer_missing_headers(files_df, timestamp_at(5)).filter(
        "subject_id = 'b' AND signal = 'HR'"
    )
    assert collect_sorted_tuples(fallback_df, "start_time", "start_source") == [
        (timestamp_at(5), "FALLBACK")
    ]


def test_header_from_clock_reset_to_1970_is_not_parsed_as_samples(spark):
    uploads = [
        make_upload("STRESS/a/EDA.csv", "3600.000000", "4.000000", 1.5),
        make_upload("STRESS/a/TEMP.csv", "30.000000", "4.000000", 31.5),
        make_upload("STRESS/a/HR.csv", 71, 72),
    ]
    recovered_df = infer_missing_headers(table(spark, "sensor_files", uploads))
    assert collect_sorted_tuples(recovered_df, "signal", "start_source") == [
        ("HR", "ARRIVAL")
    ]
