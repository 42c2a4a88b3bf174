"""Operational commands for an existing warehouse, and scheduled checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import (
    loading,
    maintenance,
    monitoring,
    refresh,
    reports,
    star_schema,
)
from pulseloom.jobs.rebuild import (
    create_quality_view,
    count_derived_rows,
    rebuild_derived_tables,
)
from pulseloom.jobs.rollups import ROLLUPS
from pulseloom.ml.anomalies import PHYSIOLOGY_BASELINE
from pulseloom.operators.usage import MONTHLY_QUOTA_TB
from pulseloom.queries import AS_OF
from pulseloom.sources.inputs import read_roster
from pulseloom.streaming import budget, effort, hrv, minutes, sensor_load, stress
from pulseloom.warehouse import MergedTable, Table, Warehouse
from pulseloom.warehouse.base_tables import ARCHIVE, BASE_TABLES, MEASUREMENTS, SESSIONS
from pulseloom.warehouse.derived_tables import DERIVED_TABLES, QUALITY_VIEW

PUBLISHED_TABLES = (
    *BASE_TABLES,
    *DERIVED_TABLES,
    ARCHIVE,
    PHYSIOLOGY_BASELINE,
    loading.REJECTED_FILES,
    monitoring.RECOMMENDATIONS,
    monitoring.DAILY_USAGE,
    budget.LIVE_BUDGET,
    sensor_load.LIVE_REJECTED_FILES,
    stress.BASELINES,
)

MERGED_TABLES = (
    *(rollup.table for rollup in ROLLUPS),
    budget.CHARGE_BLOCKS,
    effort.LIVE_EFFORT,
    hrv.BEAT_BLOCKS,
    hrv.LIVE_HRV,
    minutes.LIVE_MINUTES,
    stress.ALERT_MINUTES,
    stress.LIVE_ALERTS,
    stress.SCORE_MINUTES,
    stress.LIVE_SCORES,
)


def rebuild(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the derived tables and the quality view from the warehouse's star schema."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_derived_tables(warehouse)
    return count_derived_rows(warehouse)


def update(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: datetime = AS_OF,
    stress_only: bool = False,
) -> None:
    """Incrementally refresh the daily summaries and derived tables, or only the stress scores."""
    warehouse = Warehouse(spark, warehouse_dir)
    if stress_only:
        refresh.refresh_stress_indicators(
            warehouse, warehouse.scan(MEASUREMENTS), warehouse.read(SESSIONS)
        )
    else:
        refresh.refresh_warehouse(warehouse, as_of)


def merge_roster(spark: SparkSession, warehouse_dir: str, data_dir: str) -> None:
    """Upsert the roster in ``data_dir`` into the subject dimension by subject id."""
    star_schema.upsert_roster(
        Warehouse(spark, warehouse_dir), read_roster(spark, data_dir)
    )


def compact(spark: SparkSession, warehouse_dir: str, tolerated_files: int = 8) -> None:
    """Deduplicate the fact table and compact the data appended by incremental updates and streams."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.exists(MEASUREMENTS):
        maintenance.compact_fact(warehouse)
    for table in filter(
        warehouse.exists, (MEASUREMENTS, SESSIONS, hrv.BEATS, budget.QUERY_CHARGES)
    ):
        maintenance.compact_small_files(warehouse, table, tolerated_files)
    for merged_table in MERGED_TABLES:
        if warehouse.exists(merged_table.parts):
            maintenance.merge_partial_aggregates(
                warehouse, merged_table, tolerated_files
            )
    for table in (
        *DERIVED_TABLES,
        refresh.DERIVED_FINGERPRINTS,
        refresh.STRESS_FINGERPRINTS,
    ):
        maintenance.merge_revisions(warehouse, table)


def archive(
    spark: SparkSession, warehouse_dir: str, as_of: datetime = AS_OF, years: int = 2
) -> DataFrame:
    """Move old measurements from the fact table to the archive table."""
    warehouse = Warehouse(spark, warehouse_dir)
    maintenance.archive_old_measurements(warehouse, as_of, years)
    return maintenance.summarize_storage_tiers(warehouse)


def report(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a report, such as top_sessions, from the stored tables."""
    return reports.read_report(Warehouse(spark, warehouse_dir, reader=True), name)


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL with the warehouse as the current database."""

    def is_used(table: Table | MergedTable) -> bool:
        return table.name in statement.lower()

    warehouse = Warehouse(spark, warehouse_dir, reader=True)
    for table in filter(warehouse.exists, PUBLISHED_TABLES):
        warehouse.create(table)
    if warehouse.exists(MEASUREMENTS) and QUALITY_VIEW in statement.lower():
        create_quality_view(warehouse, warehouse.qualified(MEASUREMENTS.name))
    # Expose merge-on-read tables as temp views of the same name while the statement is resolved.
    views = {
        t.name: t.read(warehouse)
        for t in filter(is_used, MERGED_TABLES)
        if warehouse.exists(t.parts)
    }
    views |= {
        t.name: t.conform(warehouse.read(t))
        for t in filter(is_used, DERIVED_TABLES)
        if warehouse.last_revision(t)
    }
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
        for name in views:
            spark.catalog.dropTempView(name)


def cost_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> dict[str, DataFrame]:
    """Build the optimization report: a summary, layout recommendations and the latest ten days of usage."""
    return monitoring.build_optimization_report(
        Warehouse(spark, warehouse_dir), data_dir, as_of
    )._asdict()


def check_budget(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quota_tb: float = MONTHLY_QUOTA_TB,
) -> None:
    """Log the monthly budget status, and fail if the quota is exhausted or the job log is unreadable."""
    monitoring.check_budget(spark, data_dir, as_of, quota_tb)
