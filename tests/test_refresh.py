"""Tests that incremental refreshes match a full recomputation."""

import os
from datetime import timedelta

import pyarrow.compute as pc
import pytest

from pulseloom import commands
from pulseloom.jobs import refresh
from pulseloom.jobs.refresh import refresh_daily_summaries, refresh_stress_indicators
from pulseloom.jobs.rollups import (
    DAILY_SUMMARIES,
    FIRST_VALID_DAY,
    MINUTE_TOTALS,
    SESSION_DAYS,
    catch_up,
)
from pulseloom.operators import stress
from pulseloom.operators.timeseries import daily_summaries
from pulseloom.queries import loading
from pulseloom.warehouse import Warehouse
from pulseloom.warehouse import derived_tables as derived
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS, SUBJECTS
from pulseloom.warehouse.revisions import get_revisions_table
from tests import awkward_study
from tests.builders import (
    DAY,
    START,
    timestamp_at,
    collect_as_map,
    append_input_tables,
    sample,
    make_series,
    session,
    table,
)
from tests.comparison import assert_same_rows, run_reference_query, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

DAILY_PARTS = DAILY_SUMMARIES.table.parts
INITIAL_ROWS = make_series("HR", [1, 2, None, 4], start=-89 * DAY, step=20 * DAY)

DEFINITIONS = {
    derived.HRV: "hrv_metrics",
    derived.STRESS_INDICATORS: "stress_indicators",
    derived.ZONES: "exercise_zones",
    derived.ZONE_SUMMARY: "session_zone_summary",
    derived.RECOVERY: "recovery_time",
    derived.STRESS_PATTERNS: "stress_patterns",
    derived.SEGMENTS: "user_segments",
    derived.COHORTS: "cohort_comparison",
    derived.PERFORMANCE: "session_performance",
}


def append_measurements(warehouse, rows):
    warehouse.append(MEASUREMENTS, table(warehouse.spark, "measurements", rows))
    return warehouse.scan(MEASUREMENTS)


def assert_matches_full_rebuild(warehouse):
    base_tables = {
        "measurements": MEASUREMENTS,
        "dim_subjects": SUBJECTS,
        "dim_sessions": SESSIONS,
    }
    arrow_tables = {
        name: warehouse.read(table_def).toArrow()
        for name, table_def in base_tables.items()
    }
    for table_def, query_name in DEFINITIONS.items():
        assert_same_rows(
            warehouse.read(table_def),
            run_reference_query("", query_name, **arrow_tables),
        )
    assert_same_rows(
        DAILY_SUMMARIES.table.read(warehouse),
        run_reference_query("", "daily_summaries", **arrow_tables),
    )


@pytest.mark.parametrize(
    ("stopped_table", "moment"),
    [
        (DAILY_PARTS, "before"),
        (DAILY_PARTS, "after"),
        (DAILY_SUMMARIES.progress, "before"),
    ],
)
def test_daily_summaries_merge_late_rows_expire_old_days_and_skip_unchanged_partitions(
    warehouse, tmp_path, stopping, stopped_table, moment
):
    refresh_daily_summaries(
        warehouse, append_measurements(warehouse, INITIAL_ROWS), START
    )
    unchanged_glob = (
        f"warehouse/{DAILY_PARTS.name}/*={timestamp_at(-29 * DAY).date()}/*.parquet"
    )
    (file,) = tmp_path.glob(unchanged_glob)

    # The first late batch has the same loaded_at as the rows already processed; the second has an earlier one.
    for as_of, loaded_at in (
        (START, START),
        (START + timedelta(days=5), timestamp_at(-DAY)),
    ):
        fact_df = append_measurements(
            warehouse,
            make_series(
                "HR", [8, 9, 10], start=-89 * DAY, step=20 * DAY, loaded_at=loaded_at
            ),
        )
        with stopping(warehouse, stopped_table, moment):
            refresh_daily_summaries(warehouse, fact_df, as_of)
        for _ in range(2):
            assert_same_rows(
                refresh_daily_summaries(warehouse, fact_df, as_of),
                daily_summaries(fact_df, as_of),
            )
    assert list(tmp_path.glob(unchanged_glob)) == [file]


def test_daily_summaries_detect_deleted_replaced_and_late_committed_rows(
    spark, warehouse, tmp_path
):
    refresh_daily_summaries(
        warehouse, append_measurements(warehouse, INITIAL_ROWS), START
    )
    replacement_df = table(spark, "measurements", [INITIAL_ROWS[1] | {"value": 50}])
    warehouse.rewrite(MEASUREMENTS, replacement_df, [timestamp_at(-89 * DAY).date()])
    existing_files = set(tmp_path.glob("warehouse/*/*/*.parquet"))
    append_measurements(warehouse, [INITIAL_ROWS[3] | {"value": 60}])
    (late_file,) = set(tmp_path.glob("warehouse/*/*/*.parquet")) - existing_files
    os.utime(late_file, (DAY, DAY))
    fact_df = warehouse.scan(MEASUREMENTS)
    assert_same_rows(
        refresh_daily_summaries(warehouse, fact_df, START),
        daily_summaries(fact_df, START),
    )


@pytest.mark.parametrize(
    "stopped_table",
    [MINUTE_TOTALS.table.parts, get_revisions_table(derived.STRESS_INDICATORS)],
)
def test_late_baseline_minute_or_session_recomputes_all_subject_scores(
    spark, warehouse, stopping, stopped_table
):
    subjects = ("late", "new", "same", "gone")
    rows = [
        row
        for subject in subjects
        for row in make_series("EDA", [2, 2], step=DAY, subject=subject)
    ]
    rows += make_series(
        "EDA", [2, 2], step=DAY, subject="sharing", session_id="new_STRESS"
    )
    sessions_df = table(spark, "dim_sessions", map(session, subjects))
    refresh_stress_indicators(
        warehouse,
        append_measurements(warehouse, rows),
        sessions_df.filter("subject_id != 'new'"),
    )

    warehouse.remove(
        MEASUREMENTS, sessions_df.filter("subject_id = 'gone'").select("subject_id")
    )
    fact_df = append_measurements(warehouse, [sample("EDA", 30, 0, "late")])
    with stopping(warehouse, stopped_table, "after"):
        refresh_stress_indicators(warehouse, fact_df, sessions_df)
    scores_df = refresh_stress_indicators(warehouse, fact_df, sessions_df)

    next_day_states = collect_as_map(
        scores_df.filter(scores_df.time_window == timestamp_at(DAY)),
        "subject_id",
        "stress_state",
    )
    assert next_day_states == {
        "late": "STRESSED",
        "new": "CALM",
        "same": "CALM",
        "sharing": "CALM",
    }
    assert_same_rows(
        scores_df, stress.stress_scores(stress.minute_signals(fact_df), sessions_df)
    )


def test_incremental_write_volume_is_independent_of_warehouse_size(
    spark, tmp_path, rows_written
):
    def count_incremental_writes(n_subjects):
        warehouse = Warehouse(spark, str(tmp_path / f"of_{n_subjects}"))
        subjects = [f"f{n}" for n in range(n_subjects)]
        sessions_df = table(spark, "dim_sessions", map(session, subjects))

        def append_and_refresh(rows):
            fact_df = append_measurements(warehouse, rows)
            refresh_daily_summaries(warehouse, fact_df, START)
            refresh_stress_indicators(warehouse, fact_df, sessions_df)

        append_and_refresh(
            [
                row
                for subject in subjects
                for row in make_series("EDA", [2] * 5, step=60, subject=subject)
            ]
        )
        with rows_written(tmp_path) as counts:
            append_and_refresh(
                [sample("EDA", 1, 3, subject) for subject in subjects[:20]]
            )
        return counts

    small_counts = count_incremental_writes(30)
    large_counts = count_incremental_writes(300)
    assert small_counts == large_counts and small_counts[
        get_revisions_table(derived.STRESS_INDICATORS).name
    ] == 20 * (5 + 1)


def test_update_matches_full_rebuild_after_interruption(
    spark, warehouse, tmp_path, stopping
):
    data_dir = append_input_tables(tmp_path / "study", **awkward_study.build_tables())
    root = str(warehouse.root)
    overview_df = loading.refresh_warehouse(spark, data_dir, root)
    assert_matches_full_rebuild(warehouse)
    initial_segments = run_reference_query(data_dir, "user_segments").select(
        ["subject_id", "user_segment"]
    )
    assert_same_rows(
        overview_df.selectExpr(
            "subject_id", "previous_segment AS user_segment"
        ).dropna(),
        initial_segments,
    )
    roster = run_reference_query(data_dir, "prepare_subjects")
    all_subjects_sql = (
        "SELECT subject_id FROM dim_subjects UNION SELECT subject_id FROM roster"
    )
    assert_same_rows(
        overview_df.select("subject_id"),
        run_sql(data_dir, all_subjects_sql, roster=roster),
    )

    append_measurements(
        warehouse, make_series("HR", [190, 150, 80], subject="f24", kind="AEROBIC")
    )
    with stopping(warehouse, get_revisions_table(derived.ZONE_SUMMARY), "after"):
        commands.update(spark, root)
    commands.update(spark, root)
    revision = warehouse.last_revision(refresh.DERIVED_FINGERPRINTS)
    recomputed_df = warehouse.scan(
        get_revisions_table(refresh.DERIVED_FINGERPRINTS), [revision]
    )
    assert {row.subject_id for row in recomputed_df.collect()} == {"f24"}
    commands.update(spark, root)
    assert warehouse.last_revision(refresh.DERIVED_FINGERPRINTS) == revision
    assert_matches_full_rebuild(warehouse)
    assert_same_rows(
        commands.sql(spark, root, f"TABLE {derived.SEGMENTS.name}"),
        warehouse.read(derived.SEGMENTS),
    )


def test_stress_refresh_returns_current_and_previous_scores(spark, study_dir):
    fact_table = run_sql(study_dir, "FROM measurements")
    previous_fact_table = fact_table.filter(
        pc.field("loaded_at") < loading.PREVIOUS_REFRESH
    )
    expected = run_sql(
        study_dir,
        """SELECT subject_id, session_id, session_type, time_window, new.stress_index, new.stress_state,
            old.stress_index AS previous_index, old.stress_state AS previous_state
        FROM new LEFT JOIN old USING (subject_id, session_id, session_type, time_window)""",
        new=run_reference_query(study_dir, "stress_indicators"),
        old=run_reference_query(
            study_dir, "stress_indicators", measurements=previous_fact_table
        ),
    )
    assert_same_rows(loading.refresh_stress_indicators(spark, study_dir), expected)


def test_catch_up_handles_rollups_with_different_backlogs(spark, warehouse):
    start_dates = {
        SESSION_DAYS: FIRST_VALID_DAY,
        DAILY_SUMMARIES: timestamp_at(-90 * DAY).date(),
    }
    catch_up(warehouse, warehouse.scan(MEASUREMENTS), start_dates)
    SESSION_DAYS.catch_up(warehouse, append_measurements(warehouse, INITIAL_ROWS))
    warehouse.rewrite(
        MEASUREMENTS,
        table(spark, "measurements", [INITIAL_ROWS[1] | {"value": 50}] * 2),
    )
    refresh_daily_summaries(
        warehouse, append_measurements(warehouse, INITIAL_ROWS), START
    )
    fact_df = append_measurements(
        warehouse,
        [*INITIAL_ROWS, *make_series("EDA", [1, 2], start=-100 * DAY, step=20 * DAY)],
    )
    catch_up(warehouse, fact_df, start_dates)
    assert_same_rows(
        DAILY_SUMMARIES.table.read(warehouse), daily_summaries(fact_df, START)
    )
    counts = collect_as_map(
        fact_df.groupBy("measurement_date").count(), "measurement_date", "count"
    )
    assert (
        collect_as_map(SESSION_DAYS.table.read(warehouse), "measurement_date", "rows")
        == counts
    )


def test_daily_summaries_handle_special_characters_in_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "50% of a+b"))
    fact_df = append_measurements(warehouse, INITIAL_ROWS)
    assert_same_rows(
        refresh_daily_summaries(warehouse, fact_df, START),
        daily_summaries(fact_df, START),
    )
