"""Tests for directory, CSV and JSON sources. All subjects and files are synthetic."""

import json

import pytest

from pulseloom.operators.inventory import dataset_inventory
from pulseloom.operators.roster import clean_roster
from pulseloom.queries import streams, uploads
from pulseloom.sources import inputs
from pulseloom.sources.inventory_json import read_inventory, write_inventory
from pulseloom.sources.roster_csv import read_clean_roster, write_clean_roster
from tests import awkward_study
from tests.builders import (
    collect_as_map,
    append_input_tables,
    table,
    collect_sorted_tuples,
    make_upload,
)
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write the same uploads as a directory tree and as a table, and return both paths."""
    tree_dir = tmp_path_factory.mktemp("uploads") / "STRESS" / "intake 1+é"
    for file in awkward_study.sensor_files():
        (tree_dir / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tree_dir / file["path"]).write_bytes(file["content"].encode())
    issues = [issue for issue in awkward_study.known_issues() if issue["issue"]]
    lines = [",".join(issues[0]), *(",".join(issue.values()) for issue in issues)]
    (tree_dir / "known_issues.csv").write_text("\n".join(lines))
    table_dir = append_input_tables(
        tmp_path_factory.mktemp("packed"),
        sensor_files=awkward_study.sensor_files(),
        known_issues=issues,
    )
    return str(tree_dir), table_dir


def test_directory_source_reads_whole_files_for_known_session_types_including_empty_files(
    spark, folders
):
    tree_dir, _ = folders
    expected = {file["path"]: file["content"] for file in awkward_study.sensor_files()}
    del expected["aerobic/f25/HR.csv"]
    assert (
        collect_as_map(inputs.read_sensor_files(spark, tree_dir), "path", "content")
        == expected
    )


def test_read_sensor_files_filters_by_session_type_and_subject(spark, folders):
    for data_dir in folders:
        files_df = inputs.read_sensor_files(
            spark, data_dir, ["AEROBIC"], ["S 21+é%20", "S01", "f*", "x,f20"]
        )
        assert collect_sorted_tuples(files_df, "path") == [
            ("AEROBIC/S 21+é%20/EDA.csv",),
            ("AEROBIC/S 21+é%20/HR.csv",),
        ]


@pytest.mark.parametrize(
    "query",
    [uploads.dataset_inventory, uploads.sensor_file_status, streams.stream_sensor_load],
)
def test_queries_on_directory_source_match_reference(spark, folders, query):
    tree_dir, table_dir = folders
    assert_same_rows(
        query(spark, tree_dir), run_reference_query(table_dir, query.__name__)
    )


@pytest.mark.parametrize(
    "query", [streams.stream_minute_signals, streams.stream_sensor_load]
)
def test_stream_raises_on_missing_input_directory(spark, tmp_path, query):
    with pytest.raises(FileNotFoundError):
        query(spark, str(tmp_path / "mistyped"))


def test_inventory_json_is_nested_by_type_and_ordered_across_pages(spark, tmp_path):
    files = [
        make_upload(f"{session_type}/f{number}/HR.csv", 1)
        for session_type in ("STRESS", "AEROBIC")
        for number in (3, 1, 4, 2, 5)
    ]
    data_dir = append_input_tables(tmp_path, sensor_files=files)
    inventory_df = dataset_inventory(
        inputs.list_sensor_files(spark, data_dir), table(spark, "known_issues")
    )
    write_inventory(inventory_df, str(tmp_path / "json"), page_size=2)

    lines = [
        line
        for part_file in sorted(tmp_path.glob("json/*.json"))
        for line in part_file.read_text().splitlines()
    ]
    pages = [json.loads(line) for line in lines]
    session_keys = [
        (page["session_type"], folder["subject_id"])
        for page in pages
        for folder in page["subjects"]
    ]
    assert (
        session_keys == sorted(session_keys)
        and max(len(page["subjects"]) for page in pages) == 2
    )
    assert_same_rows(read_inventory(spark, str(tmp_path / "json")), inventory_df)


def test_roster_csv_maps_columns_by_header_and_keeps_last_duplicate(spark, tmp_path):
    csv_lines = [
        "Info, Gender ,Notes,Age,Height (cm) ,Weight (kg)",
        'S1,m,"two\nlines",29,170,60',
        "S1,m,,30,180**,81",
        "f2,f,,21.0,160,50",
    ]
    (tmp_path / "subject-info.csv").write_text("\n".join(csv_lines))
    subjects_df = clean_roster(inputs.read_roster(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        subjects_df, "subject_id", "cohort", "age", "gender", "bmi"
    ) == [("S1", "V1", 30, "M", 25)]


def test_csv_round_trip_preserves_ids_with_special_characters(spark, tmp_path):
    ids = [
        " a",
        "a ",
        "\t",
        '"',
        'a""b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        '\\"',
        "#a",
        "null",
        "é休",
    ]
    ids += ["\N{BYTE ORDER MARK}a", "a\0b", "\0"]
    rows = [
        {"line_no": n, "info": i, "age": "1", "height_cm": "3", "weight_kg": "7"}
        for n, i in enumerate(ids)
    ]
    subjects_df = clean_roster(table(spark, "subject_info", rows))
    write_clean_roster(subjects_df, str(tmp_path / "csv"))
    assert_same_rows(read_clean_roster(spark, str(tmp_path / "csv")), subjects_df)
