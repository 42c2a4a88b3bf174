"""Warehouse setup, ingestion and maintenance jobs.

Jobs that modify a stored fact table first seed the warehouse, if it is empty, from the source tables in
the data directory. They never modify the source tables.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulseloom.domain import EXERCISE_TYPES, STRESS
from pulseloom.jobs import loading, maintenance, rebuild, refresh, star_schema
from pulseloom.operators import samples
from pulseloom.operators.stress import MINUTE_KEY
from pulseloom.operators.timeseries import DAILY_KEY, SAMPLE_COLUMNS
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize, create_scratch_folder
from pulseloom.queries import AS_OF
from pulseloom.sources.inputs import (
    has_table,
    read_known_issues,
    read_roster,
    read_sensor_files,
    read_table,
    sql_identifier,
)
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse.base_tables import (
    BASE_TABLES,
    MEASUREMENTS,
    PROTOCOL_STAGES,
    SESSIONS,
    SUBJECTS,
)
from pulseloom.warehouse.derived_tables import PERFORMANCE, SEGMENTS

PREVIOUS_REFRESH = datetime(2025, 2, 1, tzinfo=UTC)

_INPUT_TABLES = {
    MEASUREMENTS: "measurements",
    SESSIONS: "dim_sessions",
    SUBJECTS: "dim_subjects",
    PROTOCOL_STAGES: "protocol_stages",
}


def _populate_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *tables: Table
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    star_schema.seed_tables(
        warehouse, {t: read_table(spark, data_dir, _INPUT_TABLES[t]) for t in tables}
    )
    return warehouse


def _read_delivery(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] | None = None
) -> loading.UploadBatch:
    return loading.prepare_upload_batch(
        read_sensor_files(spark, data_dir, kinds), read_known_issues(spark, data_dir)
    )


def create_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently create and seed the six base tables, and return their row and period counts."""
    warehouse = _populate_warehouse(spark, data_dir, warehouse_dir, *_INPUT_TABLES)
    star_schema.create_star_schema(warehouse)
    return star_schema.count_table_rows(warehouse, BASE_TABLES)


def prepare_subjects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the roster, export it as CSV and load it as the subject dimension."""
    subjects_df = star_schema.load_roster(
        Warehouse(spark, warehouse_dir), read_roster(spark, data_dir)
    )
    return subjects_df.drop("enrollment_date")


def load_sensor_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    include_problematic: bool = False,
    session_types: Sequence[str] | None = None,
    subjects: Sequence[str] | None = None,
    keep_first_beat: bool = False,
) -> DataFrame:
    """Load and register eligible sessions, optionally filtered by subject, and return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    uploads = read_sensor_files(spark, data_dir, session_types, subjects)
    issues = read_known_issues(spark, data_dir)
    loading.load_sessions(
        warehouse,
        loading.prepare_upload_batch(
            uploads, issues, include_problematic, keep_first_beat
        ),
    )
    return warehouse.read(MEASUREMENTS).select(*SAMPLE_COLUMNS)


def append_sensor_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    include_problematic: bool = False,
    session_types: Sequence[str] | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Append eligible sessions for some or all subjects, even if already loaded, and return row counts per session."""
    existing_tables = [
        table
        for table in (MEASUREMENTS, SESSIONS)
        if has_table(spark, data_dir, _INPUT_TABLES[table])
    ]
    uploads = read_sensor_files(spark, data_dir, session_types, subjects)
    issues = read_known_issues(spark, data_dir)
    warehouse, batch = run_concurrently(
        spark,
        lambda: _populate_warehouse(spark, data_dir, warehouse_dir, *existing_tables),
        lambda: loading.prepare_upload_batch(uploads, issues, include_problematic),
    )
    return loading.append_load(warehouse, batch)


def register_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sensor files, including problematic sessions, and return the session dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_sensor_files(spark, data_dir, str(warehouse.root), include_problematic=True)
    return warehouse.read(SESSIONS)


def session_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive session dimension rows from the stored measurements, to validate or restore the dimension."""
    return samples.session_dimension(
        read_table(spark, data_dir, "measurements"), read_known_issues(spark, data_dir)
    )


def resume_sensor_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load: skip completed sessions, repair partially loaded ones and add new ones."""
    warehouse, batch = run_concurrently(
        spark,
        lambda: _populate_warehouse(
            spark, data_dir, warehouse_dir, MEASUREMENTS, SESSIONS
        ),
        lambda: _read_delivery(spark, data_dir),
    )
    return loading.resume_load(warehouse, batch)


def upsert_sensor_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the fact table, fully replacing each re-uploaded series."""
    warehouse, batch = run_concurrently(
        spark,
        lambda: _populate_warehouse(spark, data_dir, warehouse_dir, MEASUREMENTS),
        lambda: _read_delivery(spark, data_dir),
    )
    return loading.upsert_series(warehouse, batch)


def build_from_raw_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from the roster and sensor files, and return the session performance table."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = (
        reader(spark, data_dir)
        for reader in (read_roster, read_sensor_files, read_known_issues)
    )
    rebuild.build_from_raw_files(warehouse, *inputs)
    return warehouse.read(PERFORMANCE)


def rebuild_derived_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the nine derived tables and the quality view from the data directory, and return their row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    subjects_df, sessions_df = (
        read_table(spark, data_dir, name) for name in ("dim_subjects", "dim_sessions")
    )
    rebuild.rebuild_from_fact(
        warehouse,
        sql_identifier(spark, data_dir, "measurements"),
        subjects_df,
        sessions_df,
    )
    return rebuild.count_derived_rows(warehouse)


def compact_measurements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate measurements to their latest version, during the initial load or in place if already loaded."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.needs_fill(MEASUREMENTS):
        deduplicated_df = maintenance.deduplicate_measurements(
            read_table(spark, data_dir, "measurements")
        )
        warehouse.fill_once(MEASUREMENTS, deduplicated_df, gathered=True)
    else:
        maintenance.compact_fact(warehouse)
    return warehouse.read(MEASUREMENTS)


def archive_old_measurements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Move measurements older than two years to the archive, and return counts by storage tier and date."""
    warehouse = _populate_warehouse(spark, data_dir, warehouse_dir, MEASUREMENTS)
    maintenance.archive_old_measurements(warehouse, as_of)
    return maintenance.summarize_storage_tiers(warehouse)


def _simulate_incremental_loads(
    spark: SparkSession, data_dir: str, cut: datetime
) -> Iterator[DataFrame]:
    """Yield a temporary fact table twice: with the rows loaded before ``cut``, then with the rest appended."""
    scratch_warehouse = Warehouse(spark, str(create_scratch_folder(spark)))
    measurements_df = read_table(spark, data_dir, "measurements")
    for batch_filter in (col("loaded_at") < cut, col("loaded_at") >= cut):
        scratch_warehouse.append(MEASUREMENTS, measurements_df.filter(batch_filter))
        yield scratch_warehouse.scan(MEASUREMENTS)


def refresh_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    previous: datetime = PREVIOUS_REFRESH,
) -> DataFrame:
    """Build the daily summaries as of ``previous``, refresh them, and return the previous and current counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = _simulate_incremental_loads(spark, data_dir, previous)
    initial_df = refresh.refresh_daily_summaries(warehouse, next(snapshots), previous)
    previous_df = materialize(
        initial_df.select(*DAILY_KEY, col("measurement_count").alias("previous_count"))
    )
    return refresh.refresh_daily_summaries(warehouse, next(snapshots), as_of).join(
        previous_df, list(DAILY_KEY), "left"
    )


def refresh_stress_indicators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    previous: datetime = PREVIOUS_REFRESH,
) -> DataFrame:
    """Build the stress scores as of ``previous``, refresh them, and return the previous and current scores."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = _simulate_incremental_loads(spark, data_dir, previous)

    def refresh_from_next_snapshot() -> DataFrame:
        stress_df = refresh.refresh_stress_indicators(
            warehouse, next(snapshots), read_table(spark, data_dir, "dim_sessions")
        )
        return stress_df.select(*MINUTE_KEY, "stress_index", "stress_state")

    previous_df = materialize(
        refresh_from_next_snapshot().toDF(
            *MINUTE_KEY, "previous_index", "previous_state"
        )
    )
    return refresh_from_next_snapshot().join(previous_df, list(MINUTE_KEY), "left")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build a warehouse, ingest the new roster and uploads, and return the refreshed overview of each subject.

    Stress sessions are loaded first and exercise sessions second, with a refresh after each batch.
    """
    warehouse = _populate_warehouse(
        spark, data_dir, warehouse_dir, MEASUREMENTS, SUBJECTS, SESSIONS
    )
    _, *batches = run_concurrently(
        spark,
        lambda: refresh.refresh_warehouse(warehouse, as_of),
        lambda: _read_delivery(spark, data_dir, [STRESS]),
        lambda: _read_delivery(spark, data_dir, EXERCISE_TYPES),
    )
    rebuild.create_quality_view(warehouse, warehouse.qualified(MEASUREMENTS.name))
    previous_df = materialize(
        warehouse.read(SEGMENTS).selectExpr(
            "subject_id", "user_segment AS previous_segment"
        )
    )
    star_schema.upsert_roster(warehouse, read_roster(spark, data_dir))
    for batch in batches:
        loading.append_sessions(warehouse, batch)
        refresh.refresh_warehouse(warehouse, as_of)
    current_df = refresh.subject_overview(warehouse)
    return current_df.join(previous_df, "subject_id", "left").select(
        *current_df.columns[:2], "previous_segment", *current_df.columns[2:]
    )
