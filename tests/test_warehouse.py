"""Tests for warehouse writes, including recovery from interrupted writes."""

import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pulseloom.jobs import maintenance, star_schema
from pulseloom.jobs.rebuild import create_quality_view
from pulseloom.plans.scratch import materialize, scratch_scope, get_scratch_root
from pulseloom.sources.literals import create_dataframe
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse.base_tables import ARCHIVE, BASE_TABLES, MEASUREMENTS
from tests.builders import (
    DAY,
    START,
    timestamp_at,
    collect_as_map,
    collect_single_record,
    sample,
    make_series,
    table,
    collect_sorted_tuples,
)

EXPIRED_OFFSET_SECONDS = -800 * DAY
EFFORT = Table("effort", "Points per subject", "subject_id STRING, points INT")


def values_in(warehouse, table_def=MEASUREMENTS):
    return [
        value for (value,) in collect_sorted_tuples(warehouse.read(table_def), "value")
    ]


def store(warehouse, rows):
    warehouse.append(MEASUREMENTS, table(warehouse.spark, "measurements", rows))


def reattach_warehouse(warehouse, suffix="again"):
    """Open the same warehouse directory under a new database with no existing catalog metadata."""
    return Warehouse(
        warehouse.spark, str(warehouse.root), f"{warehouse.database}_{suffix}"
    )


def test_star_schema_has_table_descriptions_and_seeding_is_idempotent(spark, warehouse):
    for instance in (warehouse, reattach_warehouse(warehouse)):
        star_schema.create_star_schema(instance)
        star_schema.seed_tables(
            instance,
            {MEASUREMENTS: table(spark, "measurements", make_series("HR", [1, 1]))},
        )
    counts = collect_as_map(
        star_schema.count_table_rows(warehouse, BASE_TABLES), "table_name", "row_count"
    )
    assert (len(counts), counts["dim_signal_types"], counts[MEASUREMENTS.name]) == (
        6,
        8,
        2,
    )
    assert all(
        entry.description
        for entry in spark.catalog.listTables(warehouse.database)
        if not entry.isTemporary
    )


def test_fact_table_is_partitioned_by_date_and_sorted_within_files(warehouse, tmp_path):
    store(
        warehouse,
        [
            sample(s, t, 1, subject)
            for t in (DAY, 5, 1)
            for s in ("HR", "EDA")
            for subject in "ba"
        ],
    )
    (file,) = tmp_path.glob(
        f"warehouse/{MEASUREMENTS.name}/measurement_date={START.date()}/*.parquet"
    )
    rows = [
        tuple(row.values())
        for row in pq.read_table(file, columns=list(MEASUREMENTS.sort_by)).to_pylist()
    ]
    assert len(rows) == 8 and rows == sorted(rows)


def test_replace_rejects_null_in_required_column_and_leaves_table_unchanged(
    spark, warehouse
):
    store(warehouse, make_series("HR", [1]))
    with pytest.raises(Exception, match="signal_type is null"):
        warehouse.replace(
            MEASUREMENTS,
            table(spark, "measurements", [sample("HR", 0, 2), sample(None, 0, 3)]),
        )
    assert values_in(warehouse) == [1]


def create_effort_df(spark, *rows):
    return create_dataframe(spark, rows, EFFORT.columns)


def test_replace_preserves_rows_on_query_failure_and_recovers_after_interruption(
    spark, warehouse, stopping
):
    warehouse.replace(EFFORT, create_effort_df(spark, ("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "'b' AS subject_id", "int(raise_error('broken query')) AS points"
    )
    with pytest.raises(Exception, match="broken query"):
        warehouse.replace(EFFORT, failing_df)
    assert collect_sorted_tuples(warehouse.read(EFFORT), "points") == [(1,)]
    with stopping(warehouse, EFFORT, "before"):
        warehouse.replace(EFFORT, create_effort_df(spark, ("c", 3)))
    assert collect_sorted_tuples(
        reattach_warehouse(warehouse).read(EFFORT), "points"
    ) == [(3,)]


def test_revisions_replace_all_rows_per_subject_before_and_after_merge(
    spark, warehouse
):
    warehouse.replace(
        EFFORT, create_effort_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    warehouse.revise(
        EFFORT,
        create_effort_df(spark, ("a", 5), ("d", 6)),
        create_effort_df(spark, ("a", 0), ("b", 0), ("d", 0)),
    )
    reopened = reattach_warehouse(warehouse)
    reopened.revise(
        EFFORT,
        create_effort_df(spark, ("a", 7), ("a", 7)),
        create_effort_df(spark, ("a", 0)),
    )
    expected = [("a", 7), ("a", 7), ("c", 4), ("d", 6)]
    assert (
        collect_sorted_tuples(reopened.read(EFFORT), "subject_id", "points") == expected
    )
    maintenance.merge_revisions(reopened, EFFORT)
    assert reopened.last_revision(EFFORT) == 0
    for df in (
        reopened.scan(EFFORT),
        reattach_warehouse(warehouse, "later").read(EFFORT),
    ):
        assert collect_sorted_tuples(df, "subject_id", "points") == expected


def test_fill_once_retries_interrupted_load_and_skips_populated_table(
    spark, warehouse, stopping
):
    with stopping(warehouse, MEASUREMENTS, "after"):
        warehouse.fill_once(
            MEASUREMENTS, table(spark, "measurements", make_series("HR", [1]))
        )
    warehouse.fill_once(
        MEASUREMENTS, table(spark, "measurements", make_series("HR", [1, 2]))
    )
    warehouse.append(ARCHIVE, table(spark, "measurements", make_series("HR", [3])))
    warehouse.fill_once(ARCHIVE, table(spark, "measurements", make_series("HR", [4])))
    assert (values_in(warehouse), values_in(warehouse, ARCHIVE)) == ([1, 2], [3])


def test_append_does_not_commit_orphaned_output_from_killed_job(warehouse, tmp_path):
    store(warehouse, make_series("HR", [1]))
    fact_dir = tmp_path / "warehouse" / MEASUREMENTS.name
    (partition_dir,) = fact_dir.glob("measurement_date=*")
    # Simulate the staged output of a completed task whose job was killed before the job commit.
    shutil.copytree(
        partition_dir,
        fact_dir / "_temporary/0/task_1_0001_m_000000/measurement_date=2025-01-01",
    )
    store(warehouse, make_series("HR", [2]))
    assert values_in(reattach_warehouse(warehouse)) == [1, 2]


def test_rewrite_interrupted_after_partition_drop_recovers_on_restart(
    spark, warehouse, stopping
):
    store(warehouse, make_series("HR", [1, 2, 3], step=DAY))
    with stopping(warehouse, MEASUREMENTS, "before"):
        warehouse.rewrite(
            MEASUREMENTS,
            table(spark, "measurements", make_series("HR", [9])),
            [timestamp_at(DAY).date()],
        )
    fact_table_name = warehouse.qualified(MEASUREMENTS.name)
    spark.sql(
        f"ALTER TABLE {fact_table_name} DROP PARTITION (measurement_date = '{START.date()}')"
    )

    restarted = reattach_warehouse(warehouse)
    assert values_in(restarted) == [3, 9]
    store(restarted, make_series("HR", [4]))
    assert values_in(reattach_warehouse(warehouse, "later")) == [3, 4, 9]


def test_compaction_keeps_latest_version_and_skips_partitions_without_duplicates(
    warehouse, tmp_path
):
    updated_row = sample(
        "HR", DAY, None, measurement_id="moved", loaded_at=timestamp_at(1)
    )
    store(
        warehouse,
        [
            sample("HR", 0, 5, measurement_id="moved"),
            updated_row,
            updated_row,
            sample("HR", 2 * DAY, 7),
        ],
    )
    clean_partition_glob = (
        f"warehouse/{MEASUREMENTS.name}/*={timestamp_at(2 * DAY).date()}/*.parquet"
    )
    original_files = list(tmp_path.glob(clean_partition_glob))
    for _ in range(2):
        maintenance.compact_fact(warehouse)
        assert values_in(warehouse) == [None, 7]
    assert list(tmp_path.glob(clean_partition_glob)) == original_files and not list(
        tmp_path.glob("warehouse/_rewrites/*/*")
    )


def test_small_files_are_compacted_only_in_partitions_over_file_limit(
    warehouse, tmp_path
):
    for rows in (
        make_series("HR", [1, 2], step=DAY),
        make_series("HR", [1, 3], step=DAY),
        make_series("HR", [4]),
    ):
        store(warehouse, rows)
    maintenance.compact_small_files(warehouse, MEASUREMENTS, tolerated=2)
    partition_dirs = sorted(
        tmp_path.glob(f"warehouse/{MEASUREMENTS.name}/measurement_date=*")
    )
    assert [
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    ] == [1, 2]
    assert values_in(warehouse) == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_archiving_recovers_after_interruption_and_includes_late_arriving_rows(
    warehouse, stopping, moment
):
    store(
        warehouse,
        [
            sample("HR", EXPIRED_OFFSET_SECONDS, 1),
            sample("HR", EXPIRED_OFFSET_SECONDS, 1),
            sample("HR", 0, 2),
        ],
    )
    with stopping(warehouse, ARCHIVE, moment):
        maintenance.archive_old_measurements(warehouse, START)
    assert values_in(warehouse) == [1, 1, 2]

    restarted = reattach_warehouse(warehouse)
    maintenance.archive_old_measurements(restarted, START)
    store(
        restarted,
        [sample("HR", EXPIRED_OFFSET_SECONDS, 1, loaded_at=timestamp_at(DAY))],
    )
    maintenance.archive_old_measurements(restarted, START)
    tiers_df = maintenance.summarize_storage_tiers(
        reattach_warehouse(warehouse, "later")
    )
    assert collect_sorted_tuples(tiers_df, "tier", "measurement_date", "row_count") == [
        ("ARCHIVE", date(2022, 12, 8), 3),
        ("LIVE", START.date(), 1),
    ]


def test_quality_view_reflects_rows_appended_to_fact_table(spark, warehouse):
    store(warehouse, make_series("HR", [60] * 31))
    create_quality_view(warehouse, warehouse.qualified(MEASUREMENTS.name))
    store(warehouse, make_series("HR", [60] * 30, start=31))
    report = collect_single_record(
        spark.table(warehouse.qualified("vw_data_quality_report"))
    )
    assert (report["duration_minutes"], report["data_completeness_pct"]) == (1, 101.67)


def test_read_only_warehouse_does_not_create_missing_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(warehouse.root), reader=True).read(MEASUREMENTS)
    assert not warehouse.exists(MEASUREMENTS)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    scratch_dir = get_scratch_root(spark) / "scratch"
    initial_count = len(scratch_dir.children())
    with scratch_scope():
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert len(scratch_dir.children()) == initial_count


def test_get_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
